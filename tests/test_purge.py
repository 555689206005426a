"""A purged datamart against full builds from feeds that never held the erased customers."""

import datetime as dt
import os

from pyspark.sql import functions as F

from riskmart.plans import purge
from riskmart.plans.datamart import Datamart

from .conftest import data_dir
from .test_refresh import same

CUTOFF = dt.date(2024, 1, 1)


def test_every_table_equals_a_build_without_the_customers(spark, scratch_dir):
    src, remaining = data_dir("sf0.001"), f"{scratch_dir}/feeds"
    mart = Datamart(spark, src, f"{scratch_dir}/purged")
    gone = {r.customer for r in purge.expired_customers(mart.feed("loan_ledger"), CUTOFF).collect()}
    assert gone
    for name in purge.TABLES["bronze"]:
        key = F.lower(F.trim("Customer_ID"))
        mart.feed(name).where(key.isNull() | ~key.isin(*gone)).write.parquet(f"{remaining}/{name}.parquet")

    mart.build()
    customers = mart.read("gold", "feature_store").select("Customer_ID", "snapshot_date").distinct()
    scores = f"{mart.path('gold', 'model_predictions')}/v1"
    customers.withColumn("model_name", F.lit("m")).write.partitionBy("model_name", "snapshot_date").parquet(scores)
    assert purge.purge(mart, CUTOFF) == []

    full = Datamart(spark, remaining, f"{scratch_dir}/full")
    full.build()
    for layer, names in purge.TABLES.items():
        for name in names:
            assert same(mart.read(layer, name), full.read(layer, name)), (layer, name)
    assert same(spark.read.parquet(scores).drop("model_name"), full.read("gold", "feature_store").select("Customer_ID", "snapshot_date").distinct())
    erased = {r.table_name: r.erased_rows for r in mart.read("audit", "purges").collect()}
    assert erased["bronze.loan_ledger"] > 0 and erased["gold.model_predictions"] > 0
    assert len([v for v in os.listdir(mart.path("gold", "feature_store")) if v.startswith("v-")]) == 1

    features = mart.read("gold", "feature_store").inputFiles()
    purge.purge(mart, CUTOFF)
    assert mart.read("gold", "feature_store").inputFiles() == features


def test_versions_of_other_runs_are_named_and_kept(spark, scratch_dir):
    Datamart(spark, data_dir("sf0.001"), scratch_dir).build()
    left = purge.purge(Datamart(spark, data_dir("sf0.001"), scratch_dir), CUTOFF)
    assert left and all(os.path.exists(path) for path in left)
