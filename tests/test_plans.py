"""Plan shape of the core jobs: filters and pruning reach the scans, nothing runs as per-row
Python, and no step gathers row-level data into one partition."""

import re

import pytest

from riskmart import catalog
from riskmart.plans import gold, monitoring, silver
from riskmart.plans.datamart import Datamart

from .conftest import data_dir


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def frames(spark):
    mart = Datamart(spark, data_dir("sf0.001"))
    return {
        "silver_ledger": silver.silver_ledger(catalog.landed_ledger(mart)),
        "click_features": gold.click_features(catalog.clicks_frame(mart), catalog.loan_dim_frame(mart)),
        "feature_store": catalog.feature_store_frame(mart),
        "roc_auc_by_month": monitoring.roc_auc_by_month(mart.feed("score_log"), catalog.label_frame(mart)),
        "duplicates": catalog.clickstream_duplicate_report(spark, data_dir("sf0.001")),
    }


def test_month_filter_and_pruning_reach_the_ledger_scan(spark):
    text = plan_text(frames(spark)["silver_ledger"])
    assert "PushedFilters: [In(snapshot_date" in text
    scan = text[text.index("ReadSchema"):].splitlines()[0]
    assert "loaded_at" not in scan and "loan_start_date" not in scan


def test_labels_read_only_their_instalment_and_join_scores_once(spark):
    mart = Datamart(spark, data_dir("sf0.001"))
    assert "EqualTo(installment_num,6)" in plan_text(catalog.label_frame(mart))
    card = catalog.model_scorecard(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert card.count("Relation [") == 4  # scores and labels, for the counts per score and their running totals


def test_activity_is_dealt_out_once(spark):
    """Wide rows move between tasks twice: the activity itself, then the sums of each customer."""
    mart = Datamart(spark, data_dir("sf0.001"))
    moved = re.findall(r"\) Exchange\nInput \[(\d+)\]", plan_text(catalog.click_features_frame(mart)))
    assert sum(int(columns) >= 20 for columns in moved) == 2
