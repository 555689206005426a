"""Model jobs with a two-point, five-tree grid: banked scores reproduce, scores are probabilities,
and incremental scoring never adds a row twice."""

import threading

from pyspark.sql import functions as F

from riskmart import catalog
from riskmart.operators import metrics
from riskmart.plans import training
from riskmart.plans.datamart import Datamart

from .conftest import data_dir

POINTS = [
    {"n_estimators": 5, "max_depth": depth, "learning_rate": 0.3, "subsample": 0.8, "colsample_bytree": 0.8, "gamma": 0.0, "min_child_weight": 5, "reg_lambda": 10}
    for depth in (2, 3)
]


def test_boosted_model_bank_and_scoring(spark):
    src = data_dir("sf0.01")
    out = catalog.train_boosted_model(spark, src, points=POINTS)
    mart = Datamart(spark, src)
    ts = catalog.training_rows(mart)
    assert out.count() == ts.count()
    bounds = out.agg(F.min("score").alias("lo"), F.max("score").alias("hi")).first()
    assert 0.0 <= bounds.lo <= bounds.hi <= 1.0
    train_auc = metrics.roc_auc(out.where("split = 'train'"), "label", "score").first().roc_auc
    assert train_auc > 0.7

    record = catalog.search_candidates(spark, src, points=POINTS).collect()
    assert [r.candidate for r in record] == [1, 2] and min(r["rank"] for r in record) == 1
    best = next(r for r in record if r["rank"] == 1)
    folds = [best[f"fold_{i}_score"] for i in range(5)]
    assert abs(best.mean_score - sum(folds) / 5) < 1e-12

    # The reloaded banked pipeline reproduces the banked scores exactly.
    a = sorted((r.Customer_ID, r.snapshot_date, r.score) for r in out.collect())
    model = catalog.model_bank(mart).load(catalog.model_name("boosted"))
    again = catalog.training_scores(mart, model, "boosted", ts)
    b = sorted((r.Customer_ID, r.snapshot_date, r.score) for r in again.collect())
    assert a == b

    registry = catalog.model_bank(mart).registry().where(F.col("model_name") == catalog.model_name("boosted")).first()
    assert set(registry.rows) == {"train", "test", "oot"}

    first = catalog.score_backfill(spark, src).count()
    second = catalog.score_backfill(spark, src).count()
    features = catalog.feature_store_table(mart).where(
        F.col("snapshot_date").between(F.lit("2023-01-01").cast("date"), F.lit("2024-08-01").cast("date"))
    )
    assert first == second == features.count()

    cohort = catalog.score_cohort(spark, src)
    assert cohort.count() == features.where(F.col("snapshot_date") == F.lit("2024-06-01").cast("date")).count()


def test_contributions_add_up_to_the_score(spark):
    src = data_dir("sf0.01")
    found = catalog.explain_cohort_scores(spark, src)
    total = found.groupBy("Customer_ID", "score", "base").agg(F.sum("contribution").alias("sum"), F.count("*").alias("n"))
    off = F.abs(F.col("base") + F.col("sum") - F.ln(F.col("score") / (1 - F.col("score"))))
    worst = total.where("n = 60").agg(F.max(off).alias("off"), F.count("*").alias("n")).first()
    assert worst.off < 1e-6 and worst.n > 20

    # over the rows that the model learned from, a feature contributes nothing on average
    mart = Datamart(spark, src)
    train = catalog.training_rows(mart).where("split = 'train'")
    means = training.explain(catalog.banked_model(mart, "logistic"), train).groupBy("feature").agg(F.avg("contribution").alias("mean"))
    assert means.agg(F.max(F.abs("mean"))).first()[0] < 1e-6


def test_backtest_scores_only_months_that_a_model_never_saw(spark):
    src = data_dir("sf0.01")
    scores = catalog.rolling_backtest(spark, src, points=POINTS)
    late = F.months_between("train_date", "snapshot_date")
    seen = scores.agg(F.min(late).alias("a"), F.max(late).alias("b"), F.count_distinct("train_date").alias("n")).first()
    assert (seen.a, seen.b, seen.n) == (1, 5, 6)
    assert metrics.roc_auc(scores, "label", "score").first().roc_auc > 0.55


def test_backtest_fits_its_models_side_by_side(spark, monkeypatch):
    """Each fit waits until all have begun."""
    begun = threading.Barrier(len(catalog.BACKTEST_DATES), timeout=120)
    monkeypatch.setattr(catalog, "search_result", lambda *asked: {"best": POINTS[0]})
    monkeypatch.setattr(training, "fit_model", lambda rows, *given: begun.wait())
    monkeypatch.setattr(training, "score_rows", lambda model, rows, keep: rows.select(*keep, F.lit(0.5).alias("score")))
    found = catalog.rolling_backtest(spark, data_dir("sf0.001")).select("train_date").distinct().collect()
    assert {r.train_date for r in found} == set(catalog.BACKTEST_DATES)
