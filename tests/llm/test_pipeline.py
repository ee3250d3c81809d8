"""The whole pipeline on made-up documents: each stage's decisions reach the tokens."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from dayclose.llm import bpe
from texts import documents, prose


def test_stages_drop_and_mask_what_they_should(spark, scratch):
    rng = random.Random(5)
    texts = {1000 + i: prose(rng, 150) for i in range(12)}
    item = prose(rng, 12)
    texts |= {1100: texts[1003], 1101: prose(rng, 80) + " " + item + " " + prose(rng, 80),
              1102: "buy now " * 200,
              # The address is invented for the test.
              1103: prose(rng, 80) + " ask mara.lind@mail.example.org soon " + prose(rng, 60)}
    odd = documents(spark)
    docs = odd.unionByName(spark.createDataFrame([(i, t, len(t), "s9", "w", 1) for i, t in texts.items()], odd.schema))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (None, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    tokens = corpus_pipeline.run(spark, scratch)
    tokenizer = Tokenizer.from_file(bpe.tokenizer_file("word_bpe_49k.json"))
    kept = {r.doc_id: tokenizer.decode(np.frombuffer(r.token_ids, "<u4").tolist()) for r in tokens.where("doc_id >= 1000").collect()}
    assert set(kept) == set(texts) - {1100, 1101, 1102}
    assert "mara.lind" not in kept[1103] and "ask" in kept[1103]


def test_no_documents_give_no_tokens(spark, scratch):
    documents(spark).limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
