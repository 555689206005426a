"""Sinks and the staged build: months are replaced, empty requested months are cleared, reruns and
resumed builds give the same tables."""

import datetime as dt
import os

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from riskmart import catalog
from riskmart.plans.datamart import Datamart
from riskmart.plans.training import ModelBank
from riskmart.sources.tables import month_spine, month_spine_df, state_of, write_table

from .conftest import data_dir

D = dt.date


def test_month_spine(spark):
    assert month_spine(D(2023, 1, 15), D(2023, 3, 1)) == [D(2023, 1, 1), D(2023, 2, 1), D(2023, 3, 1)]
    assert month_spine(D(2023, 4, 1), D(2023, 3, 1)) == []
    assert [r[0] for r in month_spine_df(spark, D(2023, 1, 15), D(2023, 3, 1)).collect()] == month_spine(D(2023, 1, 1), D(2023, 3, 1))
    assert month_spine_df(spark, D(2023, 4, 1), D(2023, 3, 1)).count() == 0


def test_replacing_months(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    schema = "v int, snapshot_date date"
    write_table(spark.createDataFrame([(1, D(2023, 1, 1)), (2, D(2023, 2, 1))], schema), path, "snapshot_date")
    # Rewrite February only; January must stay, a requested empty March must exist and be empty.
    write_table(spark.createDataFrame([(3, D(2023, 2, 1))], schema), path, "snapshot_date", [D(2023, 2, 1), D(2023, 3, 1)])
    rows = sorted((r.v, r.snapshot_date) for r in spark.read.parquet(path).collect())
    assert rows == [(1, D(2023, 1, 1)), (3, D(2023, 2, 1))]
    write_table(spark.createDataFrame([], schema), path, "snapshot_date", [D(2023, 1, 1)])
    assert sorted(r.v for r in spark.read.parquet(path).collect()) == [3]


def test_build_is_idempotent_and_resumable(spark, scratch_dir):
    src = data_dir("sf0.001")
    mart = Datamart(spark, src, root=os.path.join(scratch_dir, "mart"))
    mart.build(run_id="r1", stop_after="silver_financials")
    assert not mart.exists("gold", "feature_store")
    resumed = mart.build(run_id="r1")
    first = sorted(map(tuple, resumed.collect()), key=repr)
    again = sorted(map(tuple, mart.build().collect()), key=repr)
    assert first == again
    # Reruns replace tables: no stage has appended its rows twice.
    assert mart.read("gold", "label_store").count() == mart.read("silver", "loan_daily").where("mob = 6").count()
    assert mart.read("silver", "loan_daily").count() == mart.read("bronze", "loan_ledger").count()
    for feed in ("loan_ledger", "clickstream", "customer_attributes", "customer_financials"):
        assert mart.read("audit", feed).agg(F.sum("row_count")).first()[0] == mart.read("bronze", feed).count()


def test_monthly_writes_bring_a_month_together(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    rows = spark.range(4000).repartition(16).select("id", F.expr("date_add(date'2023-01-01', int(id % 3))").alias("day"))
    write_table(rows, path, "day")
    assert spark.read.parquet(path).count() == 4000
    assert len(spark.read.parquet(path).inputFiles()) <= 6


def test_a_cohort_without_scores_loses_its_metrics(spark, scratch_dir):
    mart = Datamart(spark, data_dir("sf0.001"), root=scratch_dir)
    rows = [(D(2023, 1, 1), "m", 0.7, 0.4, 0.1), (D(2023, 2, 1), "m", 0.6, 0.3, 0.2)]
    metrics = spark.createDataFrame(rows, "snapshot_date date, model_name string, roc_auc double, f2_score double, psi double")
    both = [D(2023, 1, 1), D(2023, 2, 1)]
    assert catalog._write_metrics(mart, metrics, "m", both).count() == 2
    catalog._write_metrics(mart, metrics.withColumn("model_name", F.lit("n")), "n", both)
    left = catalog._write_metrics(mart, metrics.where("psi < 0.15"), "m", both)
    assert sorted((r.model_name, r.snapshot_date) for r in left.collect()) == [("m", both[0]), ("n", both[0]), ("n", both[1])]


def test_edges_follow_changed_scores_of_the_same_number(spark, scratch_dir):
    mart = Datamart(spark, data_dir("sf0.001"), root=scratch_dir)
    scores = spark.range(100).select(
        F.lit("m").alias("model_name"), F.lit(D(2023, 1, 1)).alias("snapshot_date"), (F.col("id") / 200).alias("model_predictions")
    )
    highest = lambda df: catalog.baseline_edges(mart, df).first().edges[-1]
    assert highest(scores) == highest(scores) == 99 / 200
    assert highest(scores.withColumn("model_predictions", F.col("model_predictions") * 2)) == 99 / 100


def test_state_sees_changes_within_partitions(spark, scratch_dir):
    path = f"{scratch_dir}/feed"
    rows = spark.range(4).selectExpr("id", "id % 2 as part")
    rows.write.partitionBy("part").parquet(path)
    before = state_of(spark, [path])
    assert state_of(spark, [path]) == before
    rows.limit(1).drop("part").write.mode("append").parquet(f"{path}/part=1")
    assert state_of(spark, [path]) != before


def test_registry_keeps_the_newest_row_of_each_model(spark, scratch_dir):
    bank = ModelBank(spark, f"{scratch_dir}/bank")
    model = PipelineModel([VectorAssembler(inputCols=["a"], outputCol="v"), VectorAssembler(inputCols=["v"], outputCol="w")])
    for name, rows in (("one", 5), ("two", 6), ("one", 7)):
        bank.save(name, "boosted", model, [{"split": "train", "rows": rows, "bad_rate": 0.5, "roc_auc": None, "gini": None}], {})
    assert sorted((r.model_name, r.rows["train"]) for r in bank.registry().collect()) == [("one", 7), ("two", 6)]
