"""A refreshed datamart against full builds of what had landed."""

import datetime as dt

from pyspark.sql import functions as F

from riskmart.plans import refresh
from riskmart.plans.datamart import Datamart

from .conftest import data_dir

TABLES = {
    "bronze": ["loan_ledger", "clickstream", "customer_attributes", "customer_financials"],
    "silver": ["loan_daily", "loan_prod", "loan_dim", "customer_attributes", "customer_financials", "clickstream"],
    "gold": ["loan_prod", "loan_dim", "label_store", "customer_attributes", "customer_financials", "clickstream", "feature_store"],
}


def day(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_every_table_equals_a_full_build(spark, scratch_dir):
    src = data_dir("sf0.001")
    root = f"{scratch_dir}/standing"
    refresh.build(Datamart(spark, src, root, day(2024, 3, 1)))
    other = spark.read.parquet(f"{root}/silver/loan_daily").select(F.input_file_name().alias("file"), "snapshot_date")
    before = {r.file for r in other.distinct().collect()}
    for until in (day(2024, 4, 1), day(2024, 11, 1)):
        refresh.refresh(Datamart(spark, src, root, until))
    standing, full = Datamart(spark, src, root, until), Datamart(spark, src, f"{scratch_dir}/full", until)
    full.build()
    for layer, names in TABLES.items():
        for name in names:
            assert same(standing.read(layer, name), full.read(layer, name)), (layer, name)
    assert refresh.taken_up_to(standing) == until
    kept = {r.file for r in spark.read.parquet(f"{root}/silver/loan_daily").select(F.input_file_name().alias("file")).distinct().collect()}
    assert kept & before  # months without new rows keep their files

    features = standing.read("gold", "feature_store").inputFiles()
    refresh.refresh(standing)
    assert standing.read("gold", "feature_store").inputFiles() == features
