"""CSV loading in the seed dialect on small made-up files, and where tables are read from."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dayclose.sources.csv import fields_cross_lines, load_csv

# Made-up seller rows: a name with a comma, quotes and a line break, a
# business number with leading zeros and padding, an empty name.
SELLERS = (
    'SELLER_ID,NAME,BIZ,DELIVERY,RATE,CREATED,UPDATED\n'
    '1,"shop, ""one""\nsecond line",0012345678,3000.00,2.5,2024-01-01 10:00:00,2024-01-02 10:00:00.123456\n'
    '2,"",  00042  ,,0.1,,\n'
)

CLAIMS = (
    'a,b,c,d,e,f,g,h,i,j\n'
    '1,7,11,REFUND,COMPLETED,SELLER,reason,2025-01-10 12:00:00,,\n'
    '2,7,12,RETURN,RECEIVED,CUSTOMER,reason,null,,\n'
    '3,7,13,RETURN,RECEIVED,CUSTOMER,reason,NULL,,\n'
)


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return folder


def test_quoted_fields_padding_and_leading_zeros_survive(spark, scratch):
    rows = {r["seller_id"]: r for r in load_csv(spark, _write(f"{scratch}/seller", "part.csv", SELLERS),
                                                "seller").collect()}
    assert rows[1]["seller_name"] == 'shop, "one"\nsecond line'
    assert rows[1]["business_no"] == "0012345678"
    assert rows[1]["default_delivery_amount"] == Decimal("3000.00")
    assert rows[1]["updated_at"] == dt.datetime(2024, 1, 2, 10, 0, 0, 123456)
    assert rows[2]["seller_name"] == "" and rows[2]["business_no"] == "  00042  "
    assert rows[2]["default_delivery_amount"] is None and rows[2]["created_at"] is None


def test_null_tokens_in_time_columns_become_null(spark, scratch):
    rows = {r["claim_id"]: r["completed_at"] for r in load_csv(
        spark, _write(f"{scratch}/claim", "part.csv", CLAIMS), "claim").collect()}
    assert rows == {1: dt.datetime(2025, 1, 10, 12, 0, 0), 2: None, 3: None}


@pytest.mark.parametrize("bad_row", [
    "4,7,14,RETURN,RECEIVED,CUSTOMER,reason,not a time,,\n",     # unparsable time
    "5,7,15,RETURN,RECEIVED,CUSTOMER,reason,,,,extra\n",          # one field too many
    "x,7,16,RETURN,RECEIVED,CUSTOMER,reason,,,\n",                # key is not a number
])
def test_malformed_row_fails_the_load(spark, scratch, bad_row):
    folder = _write(f"{scratch}/bad", "part.csv", CLAIMS + bad_row)
    with pytest.raises(Exception):
        load_csv(spark, folder, "claim").collect()


def test_a_run_tells_which_tables_it_reads_from_a_folder(spark, sf001, scratch):
    from dayclose.sources.tables import Tables, reads_under

    t = Tables(spark, sf001)
    assert reads_under(t, "order_product", sf001)
    assert reads_under(t, "order_product", f"file:{sf001}/")
    assert not reads_under(t, "order_product", f"{sf001}/order_product")
    assert not reads_under(t, "order_product", scratch)
    assert reads_under(t, "order_product", os.path.relpath(sf001))
    stored = f"{scratch}/store/daily_settlement"
    spark.read.parquet(t.path("daily_settlement")).write.parquet(stored)
    taken = t.take(Tables(spark, f"{scratch}/store", suffix=""), "daily_settlement")
    assert reads_under(taken, "daily_settlement", f"{scratch}/store")
    assert not reads_under(taken, "order_product", f"{scratch}/store")
    # A frame given without its location is checked by the files it reads.
    given = t.override("daily_settlement", spark.read.parquet(stored))
    assert given.source("daily_settlement") is None
    assert reads_under(given, "daily_settlement", f"{scratch}/store")
    assert not reads_under(given, "daily_settlement", f"{scratch}/elsewhere")


def test_a_local_folder_is_shared_only_in_local_mode():
    from dayclose.session import machine_local

    assert machine_local("file:/srv/spark-warehouse", "spark://head:7077")
    assert machine_local("file:/srv/spark-warehouse", "yarn")
    assert not machine_local("file:/srv/spark-warehouse", "local[8]")
    assert not machine_local("s3a://bucket/warehouse", "yarn")


def test_large_files_are_split_unless_a_field_crosses_lines(spark, scratch):
    plain = _write(f"{scratch}/plain", "part.csv", CLAIMS + '4,7,14,REFUND,COMPLETED,SELLER,"a, ""quoted"" reason",null,,\n' * 200)
    crossing = _write(f"{scratch}/crossing", "part.csv", SELLERS)
    assert fields_cross_lines(spark, crossing) and not fields_cross_lines(spark, plain)
    whole = sorted(load_csv(spark, plain, "claim", multi_line=True).collect())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        split = load_csv(spark, plain, "claim")
        assert split.select(F.spark_partition_id()).distinct().count() > 1
        assert sorted(split.collect()) == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
