"""CSV files with made-up values that need quotes, read in blocks that end anywhere."""

import random

import pytest
from pyspark.sql import types as T

from riskmart.sources import csv_files
from riskmart.sources.feeds import FEED_SCHEMAS, read_feed

from .conftest import data_dir

ODD = ["plain", " spaced ", 'say "so"', '"', '""', "a,b", "two\nlines", "\n\n", '",\n"', "back\\slash", "\\", "NULL", "nan", "007", "\r", "a\r\nb", "#1", "é 日本 😀", "\t", None, ""]


@pytest.mark.parametrize("size", [200, 4096, 1 << 27])
def test_values_survive_whatever_the_blocks(spark, scratch_dir, size):
    pick = random.Random(size)
    rows = [(pick.choice(ODD), i, pick.choice(ODD), pick.choice([0.1, -1e300, None])) for i in range(2000)]
    schema = T.StructType.fromDDL("a string, n long, b string, x double")
    csv_files.write_csv(spark.createDataFrame(rows, schema).coalesce(2), f"{scratch_dir}/rows")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        found = csv_files.read_csv(spark, f"{scratch_dir}/rows", schema)
        if size == 4096:
            assert spark.read.text(f"{scratch_dir}/rows").select("_metadata.file_block_start").distinct().count() > 5
        got = sorted(map(tuple, found.collect()), key=lambda r: r[1])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(a or None, n, b or None, x) for a, n, b, x in rows]


@pytest.mark.parametrize("feed", ["loan_ledger", "customer_attributes", "customer_financials", "clickstream"])
def test_feeds_arrive_unchanged(spark, scratch_dir, feed):
    rows = read_feed(spark, data_dir("odd"), feed)
    csv_files.write_csv(rows, f"{scratch_dir}/feed")
    back = csv_files.read_csv(spark, f"{scratch_dir}/feed", FEED_SCHEMAS[feed])
    assert back.schema == rows.schema
    text = [f.name for f in rows.schema if f.dataType == T.StringType()]
    rows = rows.replace("", None, text)
    assert back.exceptAll(rows).isEmpty() and rows.exceptAll(back).isEmpty()
