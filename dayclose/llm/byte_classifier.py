"""Text quality by a convolutional network over bytes, in numpy.

Learned filters slide over the UTF-8 bytes of a text. Each filter's strongest answer is taken in every
chunk of 512 bytes; chunks overlap and cover the whole text. The strongest and the mean answer over
all chunks go through a small dense layer to one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayclose.llm.frames import read_documents, slices, texts_of

FILTERS = 16
FILTER_BYTES = 4
HIDDEN = 16

# Answers are first reduced in blocks; a chunk is eight blocks and shares one with the next.
BLOCK = 64
CHUNK_BLOCKS = 8
CHUNK_STEP = 7

# The network is fitted on at most so many labelled texts, none longer than so many bytes.
FIT_TEXTS = 2_000
FIT_BYTES = 32_768

EPOCHS = 10
BATCH = 64
RATE = 0.01

# Bytes of a text worked on at a time.
SEGMENT = BLOCK * 1024


@dataclass
class Network:
    """``filters``: what each byte adds to each filter at each place; then the dense layer and the output."""

    filters: np.ndarray  # FILTER_BYTES x 256 x FILTERS
    bias: np.ndarray
    dense: np.ndarray  # 2 FILTERS x HIDDEN
    dense_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 7) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype("f4")
        return cls(draw(0.3, FILTER_BYTES, 256, FILTERS), np.zeros(FILTERS, "f4"), draw(0.2, 2 * FILTERS, HIDDEN),
                   np.zeros(HIDDEN, "f4"), draw(0.2, HIDDEN), np.zeros(1, "f4"))

    def answers(self, data: np.ndarray) -> np.ndarray:
        """Each filter's answer from each byte on; past the end, bytes add nothing."""
        total = self.filters[0][data]
        for k in range(1, min(FILTER_BYTES, len(data))):
            total[:-k] += self.filters[k][data[k:]]
        return total

    def chunks(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answers in each chunk of a text and the bytes where they begin."""
        values, places = [], []
        for at in range(0, len(data), SEGMENT):
            found = self.answers(data[at:at + SEGMENT + FILTER_BYTES - 1])[:SEGMENT]
            n = len(found)
            padded = np.full((-(-n // BLOCK) * BLOCK, FILTERS), -np.inf, "f4")
            padded[:n] = found
            blocks = padded.reshape(-1, BLOCK, FILTERS)
            best = blocks.argmax(1)
            values.append(np.take_along_axis(blocks, best[:, None], 1)[:, 0])
            places.append(best + at + np.arange(len(best))[:, None] * BLOCK)
        value, place = np.concatenate(values), np.concatenate(places)
        starts = np.arange(0, max(1, len(value) - CHUNK_BLOCKS + CHUNK_STEP), CHUNK_STEP)
        inside = np.minimum(starts[:, None] + np.arange(CHUNK_BLOCKS), len(value) - 1)
        best = value[inside].argmax(1)
        rows = np.take_along_axis(inside, best, 1)
        columns = np.arange(FILTERS)
        return np.maximum(value[rows, columns] + self.bias, 0), place[rows, columns]

    def pooled(self, chunks: np.ndarray) -> np.ndarray:
        return np.concatenate([chunks.max(0), chunks.mean(0)])

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        hidden = np.maximum(pooled @ self.dense + self.dense_bias, 0)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.out + self.out_bias, -30, 30)))

    def score(self, text: str) -> float:
        """The probability that ``text`` is good; an empty text has no answers at all."""
        data = np.frombuffer(text.encode(), np.uint8)
        pooled = self.pooled(self.chunks(data)[0]) if len(data) else np.zeros(2 * FILTERS, "f4")
        return float(self.probability(pooled)[0])


def gradients(net: Network, texts: list[np.ndarray], labels: np.ndarray) -> Network:
    """How the mean log loss of a batch changes with each weight."""
    grad = Network(*[np.zeros_like(getattr(net, f.name)) for f in fields(net)])
    found = [net.chunks(data) for data in texts]
    pooled = np.stack([net.pooled(values) for values, _ in found])
    hidden = np.maximum(pooled @ net.dense + net.dense_bias, 0)
    error = ((net.probability(pooled) - labels) / len(labels)).astype("f4")
    grad.out[:], grad.out_bias[:] = error @ hidden, error.sum()
    to_hidden = error[:, None] * net.out * (hidden > 0)
    grad.dense[:], grad.dense_bias[:] = pooled.T @ to_hidden, to_hidden.sum(0)
    columns = np.arange(FILTERS)
    for data, (values, places), to_pooled in zip(texts, found, to_hidden @ net.dense.T):
        to_chunk = np.tile(to_pooled[FILTERS:] / len(values), (len(values), 1))
        to_chunk[values.argmax(0), columns] += to_pooled[:FILTERS]
        to_chunk *= values > 0
        grad.bias += to_chunk.sum(0)
        for k in range(FILTER_BYTES):
            inside = places + k < len(data)
            np.add.at(grad.filters[k], (data[np.minimum(places + k, len(data) - 1)], columns), to_chunk * inside)
    return grad


def fit(texts: list[str], labels: list[int], seed: int = 7) -> Network:
    """A network fitted to labelled texts by Adam. Empty texts teach nothing; without any text it stays untrained."""
    rows = [(np.frombuffer(t.encode(), np.uint8), y) for t, y in zip(texts, labels) if t]
    net, rng, step = Network.fresh(seed), np.random.default_rng(seed), 0
    moments = {f.name: [np.zeros_like(getattr(net, f.name)) for _ in range(2)] for f in fields(net)}
    for epoch in range(EPOCHS):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), BATCH):
            batch = [rows[i] for i in order[at:at + BATCH]]
            grad = gradients(net, [data for data, _ in batch], np.array([y for _, y in batch], "f4"))
            step += 1
            for name, (mean, square) in moments.items():
                g = getattr(grad, name)
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                rate = RATE * (1 - epoch / EPOCHS)
                getattr(net, name)[...] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from fitting: a third of them, chosen by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, texts: int = FIT_TEXTS) -> Network:
    """Fit a network on up to ``texts`` labelled documents, drawn by a hash of the id, that are not held out."""
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "quality").dropDuplicates(["doc_id"])
    drawn = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)
    short = docs.select("doc_id", "text").where(F.octet_length("text").between(1, FIT_BYTES))
    rows = short.join(F.broadcast(drawn), "doc_id").orderBy("doc_id", "text").limit(texts).collect()
    return fit([row["text"] for row in rows], [row["quality"] for row in rows])


def score_documents(docs: DataFrame, net: Network) -> DataFrame:
    """Each row's ``doc_id`` and ``score``, from the text alone; a null text is the empty one."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(net)  # a fixed number of weights

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch([batch.column(0), pa.array(map(shared.value.score, texts_of(batch.column(1))), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of all documents by a network fitted on part of the labelled ones."""
    docs = read_documents(spark, sf_dir)
    net = fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_documents(docs, net).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
