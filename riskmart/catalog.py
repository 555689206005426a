"""Runnable jobs and reports, each a function of ``(spark, source_dir)`` returning a DataFrame.

``source_dir`` is the folder holding the raw feeds as ``<name>.parquet``.  Jobs that maintain a
table write it under the datamart of that folder (see ``riskmart.sources.tables.datamart_root``)
and return the table as written; reports return a lazy DataFrame computed from the feeds in one
plan.  Every job derives its inputs from the feeds itself, so each can run on its own.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import json
import operator
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart import credit
from riskmart.functions import arrears
from riskmart.functions.text import DATE_SUFFIX, entity_from_id, has_suffix, null_if_in
from riskmart.operators import histograms, metrics, profiling
from riskmart.operators.cleaning import fence_stats, stack_columns, token_vocabulary
from riskmart.operators.preprocessing import Impute, OneHot, Standardize, one_hot_name
from riskmart.plans import bronze, gold, history, monitoring, purge, refresh, scoring, silver, training
from riskmart.plans.datamart import CLICKSTREAM_MONTH_LIST, FEEDS, LANDED_FEEDS, LEDGER_MONTH_LIST, Datamart, label_months
from riskmart.sources.tables import datamart_root, in_months, local_frame, month_spine, read_marker, state_of, write_marker, write_table

# -- shared plan fragments ----------------------------------------------------------------------


def landed_ledger(mart: Datamart) -> DataFrame:
    return bronze.land_months(mart.feed("loan_ledger"), LEDGER_MONTH_LIST)


def landed_clickstream(mart: Datamart) -> DataFrame:
    return bronze.land_months(mart.feed("clickstream"), CLICKSTREAM_MONTH_LIST)


def ledger_frame(mart: Datamart) -> DataFrame:
    return silver.ledger_with_arrears(landed_ledger(mart))


def label_frame(mart: Datamart) -> DataFrame:
    # on the raw column, so the scan skips the other instalments
    due = landed_ledger(mart).where(F.col("installment_num") == credit.LABEL_MOB)
    return gold.label_store(silver.silver_ledger(due))


def clicks_frame(mart: Datamart) -> DataFrame:
    return silver.silver_clickstream(landed_clickstream(mart))


def loan_dim_frame(mart: Datamart) -> DataFrame:
    return silver.loan_dim(landed_ledger(mart))


def click_features_frame(mart: Datamart, per_loan: bool = False) -> DataFrame:
    return gold.click_features(silver.typed_clickstream(landed_clickstream(mart)), loan_dim_frame(mart), per_loan, repeats=True)


def feature_store_frame(mart: Datamart) -> DataFrame:
    attr = gold.gold_attributes(silver.silver_attributes(mart.feed("customer_attributes")))
    fin = gold.gold_financials(silver.silver_financials(mart.feed("customer_financials")))
    return gold.feature_store(attr, fin, click_features_frame(mart))


def feature_store_table(mart: Datamart) -> DataFrame:
    """The stored feature store, built first if the feeds have changed since.

    Scoring adds a long projection of fitted preprocessing; starting it from the stored table
    keeps each scoring plan short instead of re-planning the whole feature build beneath it.
    """
    return mart.once("gold", "feature_store", lambda: feature_store_frame(mart))


# -- bronze -------------------------------------------------------------------------------------


def bronze_ledger_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the ledger's first-of-month snapshots unchanged, partitioned by month."""
    return Datamart(spark, source_dir).bronze_ledger()


def bronze_clickstream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the clickstream's monthly snapshots unchanged, partitioned by month."""
    return Datamart(spark, source_dir).bronze_clickstream()


def bronze_attributes_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the whole attributes feed, text kept as text."""
    return Datamart(spark, source_dir).bronze_attributes()


def bronze_financials_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the whole financials feed, numbers kept as their text."""
    return Datamart(spark, source_dir).bronze_financials()


def land_csv_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the four feeds from ``<name>.csv`` files with a header line as bronze tables; returns the attributes."""
    mart = Datamart(spark, source_dir, csv=True)
    mart.bronze_ledger()
    mart.bronze_clickstream()
    mart.bronze_financials()
    return mart.bronze_attributes()


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns each feed contributes per snapshot month when landed."""
    mart = Datamart(spark, source_dir)
    parts = [
        profiling.audit(landed_ledger(mart), "loan_ledger"),
        profiling.audit(landed_clickstream(mart), "clickstream"),
        profiling.audit(mart.feed("customer_attributes"), "customer_attributes"),
        profiling.audit(mart.feed("customer_financials"), "customer_financials"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- silver -------------------------------------------------------------------------------------


def silver_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed ledger with arrears columns, written partitioned by month."""
    mart = Datamart(spark, source_dir)
    return mart.write(silver.silver_ledger(landed_ledger(mart)), "silver", "loan_daily", "snapshot_date", LEDGER_MONTH_LIST)


def ledger_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every state reported for a loan and month, and the time during which it was the latest."""
    mart = Datamart(spark, source_dir)
    out = history.take_in(mart, landed_ledger(mart))
    return out.select(*mart.feed("loan_ledger").drop("loaded_at").columns, "version", "valid_from", "valid_to")


def silver_loan_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct loan products with a positive instalment; copied unchanged to gold."""
    mart = Datamart(spark, source_dir)
    out = mart.write(silver.loan_products(landed_ledger(mart)), "silver", "loan_prod")
    mart.write(out, "gold", "loan_prod")
    return out


def silver_loan_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct loan ids with their start dates; copied unchanged to gold."""
    mart = Datamart(spark, source_dir)
    out = mart.write(loan_dim_frame(mart), "silver", "loan_dim")
    mart.write(out, "gold", "loan_dim")
    return out


def silver_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean customer attributes."""
    mart = Datamart(spark, source_dir)
    return mart.write(silver.silver_attributes(mart.feed("customer_attributes")), "silver", "customer_attributes")


def silver_financials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean financials with loan-type counts and the behaviour split."""
    mart = Datamart(spark, source_dir)
    return mart.write(silver.silver_financials(mart.feed("customer_financials")), "silver", "customer_financials")


def silver_clickstream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed clickstream without exact repeats, partitioned by month."""
    mart = Datamart(spark, source_dir)
    return mart.write(clicks_frame(mart), "silver", "clickstream", "snapshot_date", CLICKSTREAM_MONTH_LIST)


def reprocess_month_as_of(
    spark: SparkSession,
    source_dir: str,
    month: dt.date = dt.date(2024, 6, 1),
    cutoff: dt.datetime = dt.datetime(2024, 7, 2, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Rebuild one silver ledger month from the rows landed by ``cutoff``; other months untouched."""
    mart = Datamart(spark, source_dir)
    rows = mart.feed("loan_ledger").where(
        (F.col("snapshot_date") == F.lit(month)) & (F.col("loaded_at") <= F.lit(cutoff))
    )
    mart.write(silver.silver_ledger(rows), "silver", "loan_daily", "snapshot_date", [month])
    return mart.read("silver", "loan_daily", silver.SILVER_LEDGER_COLUMNS, months=[month])


# -- gold ---------------------------------------------------------------------------------------


def gold_label_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default label per loan at month on book six, written by observation month."""
    mart = Datamart(spark, source_dir)
    return mart.write(label_frame(mart), "gold", "label_store", "snapshot_date", label_months())


def gold_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute features without personal data."""
    mart = Datamart(spark, source_dir)
    df = gold.gold_attributes(silver.silver_attributes(mart.feed("customer_attributes")))
    return mart.write(df, "gold", "customer_attributes")


def gold_financials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Financial features: fills, ratios and log-scale money."""
    mart = Datamart(spark, source_dir)
    df = gold.gold_financials(silver.silver_financials(mart.feed("customer_financials")))
    return mart.write(df, "gold", "customer_financials")


def gold_clickstream_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer behaviour over activity strictly before loan start."""
    mart = Datamart(spark, source_dir)
    return mart.write(click_features_frame(mart), "gold", "clickstream")


def leak_free_clickstream_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-loan behaviour: no loan sees activity from after its own start."""
    mart = Datamart(spark, source_dir)
    return click_features_frame(mart, per_loan=True)


def gold_feature_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 59-column feature store."""
    mart = Datamart(spark, source_dir)
    return mart.once("gold", "feature_store", lambda: feature_store_frame(mart))


def incremental_datamart_refresh(
    spark: SparkSession,
    source_dir: str,
    standing: dt.datetime = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc),
    until: dt.datetime = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Bring a datamart that stands as of ``standing`` up to ``until``, rebuilding only what newly landed rows affect.

    It lies beside the datamart of all landed rows. Returns its feature store.
    """
    feeds = state_of(spark, [f"{source_dir}/{feed}.parquet" for feed in LANDED_FEEDS])
    root = os.path.join(datamart_root(spark, source_dir), "standing", feeds)
    if refresh.taken_up_to(Datamart(spark, source_dir, root)) is None:
        refresh.build(Datamart(spark, source_dir, root, standing))
    return refresh.refresh(Datamart(spark, source_dir, root, until))


def retention_purge(spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Erase customers without a ledger row since ``cutoff`` from a datamart, as if they had never been in it.

    It lies beside the datamart of all customers. Returns its feature store.
    """
    root = os.path.join(datamart_root(spark, source_dir), "retained", state_of(spark, [f"{source_dir}/{feed}.parquet" for feed in FEEDS]))
    mart = Datamart(spark, source_dir, root)
    if not mart.exists("gold", "feature_store"):
        mart.build()
    purge.purge(mart, cutoff)
    return mart.read("gold", "feature_store", gold.FEATURE_STORE_COLUMNS)


def datamart_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every data stage in order, from the raw feeds to the feature and label stores."""
    return Datamart(spark, source_dir).build()


# -- data quality reports -----------------------------------------------------------------------


def loan_type_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct loan-type tokens of the financials feed with their frequencies."""
    mart = Datamart(spark, source_dir)
    return token_vocabulary(mart.feed("customer_financials"), "Type_of_Loan", credit.LOAN_TYPES)


def outlier_fences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact quartiles and upper fences of the six fenced count columns."""
    mart = Datamart(spark, source_dir)
    parsed = silver.parse_financials(mart.feed("customer_financials"))
    stats = fence_stats(parsed, credit.IQR_FENCED)
    above = _above_fence(parsed, stats)
    return stats.join(above, "column_name", "left").select(
        "column_name", "q1", "q3", "upper_fence", "non_null",
        F.coalesce("above_fence", F.lit(0)).cast("bigint").alias("above_fence"),
    )


def approx_outlier_fences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles and fences from a mergeable quantile sketch (rank error below 0.01 n)."""
    mart = Datamart(spark, source_dir)
    parsed = silver.parse_financials(mart.feed("customer_financials"))
    return fence_stats(parsed, credit.IQR_FENCED, approx_accuracy=10_000)


def _above_fence(parsed: DataFrame, stats: DataFrame) -> DataFrame:
    stacked = stack_columns(parsed, credit.IQR_FENCED).where(F.col("value") >= 0)
    joined = stacked.join(F.broadcast(stats.select("column_name", "upper_fence")), "column_name")
    return joined.groupBy("column_name").agg(
        F.count_if(F.col("value") > F.col("upper_fence")).alias("above_fence")
    )


def cleaning_null_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cleaned column: raw values present and how many the cleaning turned into NULL."""
    mart = Datamart(spark, source_dir)
    attr_raw = mart.feed("customer_attributes")
    fin_raw = mart.feed("customer_financials")
    attr_cols = ["Age", "SSN", "Occupation"]
    fin_cols = [
        c for c in silver.SILVER_FINANCIAL_COLUMNS if c in fin_raw.columns and c not in ("Customer_ID", "snapshot_date")
    ]
    a = profiling.nulled_by_cleaning(attr_raw, silver.silver_attributes, attr_cols, "customer_attributes")
    f = profiling.nulled_by_cleaning(fin_raw, silver.silver_financials, fin_cols, "customer_financials")
    return a.unionByName(f)


def loan_id_customer_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger loans whose id lacks the date suffix, misspells the start, or names another customer."""
    mart = Datamart(spark, source_dir)
    df = landed_ledger(mart)
    derived = entity_from_id("loan_id")
    suffix = has_suffix("loan_id")
    spelled = F.regexp_extract("loan_id", f"({DATE_SUFFIX})", 1)
    grouped = df.groupBy("loan_id", "Customer_ID", "loan_start_date").agg(F.count(F.lit(1)).alias("rows"))
    out = grouped.select(
        "loan_id",
        "Customer_ID",
        "loan_start_date",
        derived.alias("derived_customer"),
        suffix.alias("has_date_suffix"),
        (suffix & (spelled == F.concat(F.lit("_"), F.date_format("loan_start_date", "yyyy_MM_dd")))).alias(
            "suffix_matches_start"
        ),
        "rows",
    )
    return out.where(
        ~F.col("has_date_suffix") | ~F.col("suffix_matches_start") | (F.col("derived_customer") != F.col("Customer_ID"))
    )


def clickstream_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: exact repeats and customers with more than one distinct row."""
    mart = Datamart(spark, source_dir)
    return profiling.duplicate_report(landed_clickstream(mart), silver.CLICKSTREAM_COLUMNS, "Customer_ID")


def label_definition_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default counts per observation month for dpd 30/60/90 at month on book 3/6/9."""
    mart = Datamart(spark, source_dir)
    ledger = silver.silver_ledger(landed_ledger(mart))
    return profiling.label_grid(ledger, [30, 60, 90], [3, 6, 9])


# -- portfolio reports --------------------------------------------------------------------------


def cohort_default_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each monthly cohort 30+ days past due at month on book six."""
    mart = Datamart(spark, source_dir)
    return profiling.cohort_default_rate(label_frame(mart), credit.LABEL_MOB)


def vintage_default_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of loans 30+ days past due per start month and month on book."""
    mart = Datamart(spark, source_dir)
    return profiling.vintage_curve(ledger_frame(mart), credit.LABEL_DPD, 1, 10)


def arrears_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger rows and overdue amount per month and days-past-due bucket."""
    mart = Datamart(spark, source_dir)
    ledger = silver.silver_ledger(landed_ledger(mart))
    return ledger.groupBy("snapshot_date", arrears.dpd_bucket("dpd").alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("overdue_amt").cast("double")).alias("overdue")
    )


def delinquency_roll_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How loans move between days-past-due buckets from one month to the next."""
    return profiling.roll_rates(ledger_frame(Datamart(spark, source_dir)))


def cohort_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature-store rows and customers per application month, in date order."""
    mart = Datamart(spark, source_dir)
    return profiling.rows_by(feature_store_table(mart), "snapshot_date", "Customer_ID")


def pre_application_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loan start month: loans, and loans with any activity before their start."""
    mart = Datamart(spark, source_dir)
    return profiling.prior_activity(loan_dim_frame(mart), clicks_frame(mart))


def clickstream_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of each behaviour mean per application month."""
    mart = Datamart(spark, source_dir)
    return profiling.null_counts(feature_store_table(mart), "snapshot_date", credit.FE_MEAN_COLUMNS, share=True)


def clickstream_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Application month against whether the customer had pre-application activity."""
    mart = Datamart(spark, source_dir)
    return profiling.crosstab(
        feature_store_table(mart), "snapshot_date", "has_clickstream", [0, 1], ["without_clickstream", "with_clickstream"]
    )


def feature_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completeness of every feature-store column per application month."""
    mart = Datamart(spark, source_dir)
    cols = [c for c in gold.FEATURE_STORE_COLUMNS if c not in ("Customer_ID", "snapshot_date")]
    return profiling.null_counts(feature_store_table(mart), "snapshot_date", cols, share=False)


def training_label_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature rows per month that find a label when joined on customer."""
    mart = Datamart(spark, source_dir)
    return profiling.label_coverage(feature_store_table(mart), label_frame(mart), "Customer_ID")




# -- monitoring ---------------------------------------------------------------------------------

COHORTS = month_spine(*credit.SCORED_COHORTS)


def baseline_edges(mart: Datamart, scores: DataFrame) -> DataFrame:
    """Each model's PSI edges over its fit-window baseline, stored once and reused.

    Stored edges are reused while the baseline still holds the same scores per model, by their
    number and the sum of their hashes; otherwise they are recomputed and replaced.
    """
    spark = mart.spark
    base = monitoring.baseline_scores(scores, *monitoring.FIT_WINDOW)
    content = F.sum(F.xxhash64("model_predictions").cast("decimal(38,0)")).cast("string")
    now = [tuple(r) for r in base.groupBy("model_name").agg(F.count(F.lit(1)), content).collect()]
    if mart.exists("gold", "score_baseline_edges"):
        stored = mart.read("gold", "score_baseline_edges")
        state = ["model_name", "baseline_n", "baseline_content"]
        if set(state) <= set(stored.columns) and {tuple(r) for r in stored.select(*state).distinct().collect()} == set(now):
            return stored.groupBy("model_name").agg(
                F.array_sort(F.collect_list("edge")).alias("edges"), F.max("baseline_n").alias("baseline_n")
            )
    edges = monitoring.score_edges(scores)
    state = local_frame(spark, now, "model_name string, baseline_n bigint, baseline_content string")
    table = metrics.edge_table(base, "model_predictions", edges, ["model_name"]).join(state, "model_name")
    mart.write(table, "gold", "score_baseline_edges")
    return edges


def score_baseline_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """PSI bin edges of each model's fit-window score baseline with the baseline count per bin."""
    mart = Datamart(spark, source_dir)
    baseline_edges(mart, mart.feed("score_log"))
    return mart.read("gold", "score_baseline_edges").select("model_name", "edge_index", "edge", "baseline_count")


def score_psi_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """PSI of each model's cohort scores against its fit-window baseline."""
    mart = Datamart(spark, source_dir)
    scores = mart.feed("score_log")
    return monitoring.score_psi_by_month(scores, edges=baseline_edges(mart, scores))


def approx_score_psi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score PSI with baseline edges from a quantile sketch (rank error below 0.001 n)."""
    mart = Datamart(spark, source_dir)
    return monitoring.score_psi_by_month(mart.feed("score_log"), approx_accuracy=10_000)


def roc_auc_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC AUC and F2 per model and cohort against six-month-later labels."""
    mart = Datamart(spark, source_dir)
    return monitoring.roc_auc_by_month(mart.feed("score_log"), label_frame(mart))


def approx_roc_auc_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC AUC per model and cohort from binned score counts."""
    mart = Datamart(spark, source_dir)
    out = monitoring.roc_auc_by_month(mart.feed("score_log"), label_frame(mart), approx=True)
    return out.select("model_name", "snapshot_date", "pairs", "positives", "roc_auc")


def _write_metrics(mart: Datamart, rows: DataFrame, name: str, cohorts, table: str = "model_monitoring") -> DataFrame:
    """Replace a model's metrics of ``cohorts``, also of those that have none now; returns the whole table."""
    path = os.path.join(mart.path("gold", table), f"model_name={name}")
    write_table(rows.drop("model_name"), path, "snapshot_date", cohorts)
    return mart.read("gold", table)


def monitor_month(
    spark: SparkSession,
    source_dir: str,
    model_name: str = credit.CHAMPION,
    cohort: dt.date = dt.date(2024, 6, 1),
) -> DataFrame:
    """One monitoring run: the metrics row of one model and cohort, replacing any earlier one."""
    mart = Datamart(spark, source_dir)
    scores = mart.feed("score_log")
    rows = monitoring.monitor(scores, label_frame(mart), model_name, [cohort], edges=baseline_edges(mart, scores))
    return _write_metrics(mart, rows, model_name, [cohort]).where(
        (F.col("model_name") == model_name) & (F.col("snapshot_date") == F.lit(cohort))
    ).select(*monitoring.METRIC_COLUMNS)


def monitoring_backfill(spark: SparkSession, source_dir: str, model_name: str = credit.CHAMPION) -> DataFrame:
    """Metrics of every scored cohort of a model in one run, written by model and month."""
    mart = Datamart(spark, source_dir)
    scores = mart.feed("score_log")
    rows = monitoring.monitor(scores, label_frame(mart), model_name, COHORTS, edges=baseline_edges(mart, scores))
    return _write_metrics(mart, rows, model_name, COHORTS).where(
        (F.col("model_name") == model_name) & in_months("snapshot_date", COHORTS)
    ).select(*monitoring.METRIC_COLUMNS)


def monitoring_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metric history in date order with PSI bands and the F2 baseline flag."""
    return monitoring.flag(monitoring_backfill(spark, source_dir))


def model_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """AUC, Gini and F2 per deployed model over the fit, out-of-time and recent windows."""
    mart = Datamart(spark, source_dir)
    return monitoring.scorecard(mart.feed("score_log"), label_frame(mart))


def champion_challenger_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Difference in AUC of champion and challenger on the same loans per cohort window, with its error."""
    mart = Datamart(spark, source_dir)
    cases = monitoring.comparison_cases(mart.feed("score_log"), label_frame(mart), credit.CHAMPION, credit.CHALLENGER)
    return monitoring.compare_models(mart.write(cases, "gold", "comparison_cases"))


def score_band_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calibration and gains per score band: default rate beside mean score, and defaults caught from there up."""
    mart = Datamart(spark, source_dir)
    scores = mart.feed("score_log")
    return monitoring.band_performance(scores, label_frame(mart), baseline_edges(mart, scores))


def score_drift_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score PSI per cohort within each occupation and credit mix, to see which segment drives drift."""
    mart = Datamart(spark, source_dir)
    scores = mart.feed("score_log")
    mix = mart.feed("customer_financials").withColumn("Credit_Mix", null_if_in("Credit_Mix", ["_"]))
    tables = {
        "Occupation": gold.gold_attributes(silver.silver_attributes(mart.feed("customer_attributes"))),
        "Credit_Mix": mix,
    }
    # repeated applications are one
    segments = {c: df.groupBy("Customer_ID", "snapshot_date").agg(F.min(c).alias(c)) for c, df in tables.items()}
    return monitoring.drift_by_segment(scores, segments, baseline_edges(mart, scores))


def hard_label_auc_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced accuracy of hard predictions per model and cohort on matured labels."""
    mart = Datamart(spark, source_dir)
    return monitoring.hard_label_auc_by_month(mart.feed("score_log"), label_frame(mart))


def score_summary_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, missing scores, customers, mean score and share flagged per model and cohort."""
    mart = Datamart(spark, source_dir)
    return monitoring.score_summary(mart.feed("score_log"))


def unscored_applications(
    spark: SparkSession,
    source_dir: str,
    models=(credit.CHAMPION, credit.CHALLENGER, "risk_gbt_2025_02_01"),
) -> DataFrame:
    """Feature-store applications still waiting for a committed score from each model."""
    mart = Datamart(spark, source_dir)
    return monitoring.unscored(feature_store_table(mart), mart.feed("score_log"), list(models), COHORTS)


# -- training set and fitted statistics ---------------------------------------------------------

FIT_WINDOW_MONTHS = month_spine(*monitoring.FIT_WINDOW)
BACKFILL_MONTHS = month_spine(dt.date(2023, 1, 1), dt.date(2024, 8, 1))


def model_name(family: str, train_date: dt.date = credit.TRAIN_DATE) -> str:
    prefix = "risk_gbt" if family == "boosted" else "risk_logit"
    return f"{prefix}_{train_date.strftime('%Y_%m_%d')}"


def training_rows(mart: Datamart) -> DataFrame:
    """The stored training set, built first if the feeds have changed since.

    It is built from the stored feature store, so the feature build runs once even though the
    split first counts the classes and then writes the rows.
    """
    return mart.once("gold", "training_set", lambda: training.training_set(feature_store_table(mart), label_frame(mart)))


def training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled feature rows of the fit and out-of-time windows with split and search fold."""
    return training_rows(Datamart(spark, source_dir))


def split_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, defaults and bad rate of the train, test and out-of-time splits."""
    ts = training_rows(Datamart(spark, source_dir))
    out = ts.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("positives")
    )
    return out.withColumn("bad_rate", F.col("positives") / F.col("rows"))


def _fit_rows(mart: Datamart) -> DataFrame:
    return training_rows(mart).where(in_months("snapshot_date", FIT_WINDOW_MONTHS))


def _stats_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return local_frame(spark, rows, schema)


def imputation_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean fills of five count columns and median fills of four others over fit-window rows."""
    fit = _fit_rows(Datamart(spark, source_dir))
    means = Impute(inputCols=credit.MEAN_IMPUTED, strategy="mean").fit_stats(fit)
    medians = Impute(inputCols=credit.MEDIAN_IMPUTED, strategy="median").fit_stats(fit)
    rows = [(c, "mean", v["value"], int(v["n"])) for c, v in means.items()]
    rows += [(c, "median", v["value"], int(v["n"])) for c, v in medians.items()]
    return _stats_rows(spark, rows, "column_name string, statistic string, value double, non_null bigint")


def approx_median_impute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median fills from a quantile sketch (rank error below 0.01 n)."""
    fit = _fit_rows(Datamart(spark, source_dir))
    medians = Impute(inputCols=credit.MEDIAN_IMPUTED, strategy="median", approxAccuracy=10_000).fit_stats(fit)
    rows = [(c, v["value"], int(v["n"])) for c, v in medians.items()]
    return _stats_rows(spark, rows, "column_name string, value double, non_null bigint")


def scaling_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and population deviation of the 32 scaled features, after the nine fills."""
    fit = _fit_rows(Datamart(spark, source_dir))
    filled = Impute(inputCols=credit.MEAN_IMPUTED, strategy="mean").fit(fit).transform(fit)
    filled = Impute(inputCols=credit.MEDIAN_IMPUTED, strategy="median").fit(filled).transform(filled)
    st = Standardize(inputCols=training.SCALED).fit_stats(filled)
    rows = [(c, v["mean"], float(v["scale"]), int(v["n"])) for c, v in st.items()]
    return _stats_rows(spark, rows, "column_name string, mean double, scale double, non_null bigint")


def one_hot_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category layout of the five one-hot columns, first sorted category dropped."""
    fit = _fit_rows(Datamart(spark, source_dir))
    layout = OneHot(inputCols=credit.ONE_HOT).fit_stats(fit)
    rows = [
        (c, v, i, one_hot_name(c, v), i == 0) for c in credit.ONE_HOT for i, v in enumerate(layout[c])
    ]
    return _stats_rows(
        spark, rows, "column_name string, category string, position int, output_column string, dropped boolean"
    )


def logistic_conditional_impute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behaviour-mean fills of the logistic model: means over fit rows with activity."""
    fit = _fit_rows(Datamart(spark, source_dir))
    st = Impute(inputCols=credit.FE_MEAN_COLUMNS, strategy="mean", whereCol="has_clickstream").fit_stats(fit)
    rows = [(c, v["value"], int(v["n"])) for c, v in st.items()]
    return _stats_rows(spark, rows, "column_name string, value double, non_null bigint")


# -- models, scoring and the scheduled run ------------------------------------------------------


def model_bank(mart: Datamart) -> training.ModelBank:
    return training.ModelBank(mart.spark, os.path.join(mart.root, "models"))


def _train_rows(ts: DataFrame) -> DataFrame:
    return ts.where(F.col("split") == "train")


def search_result(mart: Datamart, ts: DataFrame, family: str = "boosted", points: list[dict] | None = None) -> dict:
    """The stored search of a model family for this training set, run when there is none.

    ``points`` replaces the preset grid."""
    bank = model_bank(mart)
    train = _train_rows(ts)
    rows = F.sum(F.xxhash64(*ts.columns).cast("decimal(38,0)")).cast("string")
    asked = f"{train.agg(rows).head()[0]}:{json.dumps(points, sort_keys=True)}"
    path = os.path.join(bank.root, "_search", f"{model_name(family)}-{hashlib.sha1(asked.encode()).hexdigest()[:12]}.json")
    text = read_marker(mart.spark, path)
    if text:
        return json.loads(text)
    result = training.search(train, family, scratch(mart), points)
    write_marker(mart.spark, path, json.dumps(result))
    return result


def scratch(mart: Datamart) -> str:
    """A folder for what one training run writes on the way."""
    return os.path.join(model_bank(mart).root, "_training", uuid.uuid4().hex)


def search_candidates(spark: SparkSession, source_dir: str, points: list[dict] | None = None) -> DataFrame:
    """The stored record of the boosting search: every sampled point with its score on each fold, their mean and rank."""
    mart = Datamart(spark, source_dir)
    found = search_result(mart, training_rows(mart), "boosted", points)["candidates"]
    types = {name: "int" if isinstance(values[0], int) and name != "reg_lambda" else "double" for name, values in credit.BOOSTED_GRID.items()}
    types |= {f"fold_{i}_score": "double" for i in range(credit.SEARCH_FOLDS)} | {"mean_score": "double", "rank": "int"}
    rows = [(i, *[None if c[n] is None else float(c[n]) if t == "double" else int(c[n]) for n, t in types.items()]) for i, c in enumerate(found, 1)]
    schema = "candidate int, " + ", ".join(f"{n} {t}" for n, t in types.items())
    return mart.write(local_frame(spark, rows, schema), "gold", "search_candidates")


def hyperparameter_search(spark: SparkSession, source_dir: str, points: list[dict] | None = None) -> DataFrame:
    """Search the boosting grid on five stratified folds, fit the best point to all train rows and bank it.

    Returns the record of the search; ``chosen`` marks the point of the banked model.
    """
    found = search_candidates(spark, source_dir, points)
    mart = Datamart(spark, source_dir)
    train_and_bank(mart, "boosted", points)
    best = search_result(mart, training_rows(mart), "boosted", points)["best"]
    same = [F.col(name) == value for name, value in best.items()]
    return found.withColumn("chosen", functools.reduce(operator.and_, same))


def banked_model(mart: Datamart, family: str = "boosted", points: list[dict] | None = None):
    """The banked model of a family, trained and banked first when the bank has none."""
    bank = model_bank(mart)
    name = model_name(family)
    if not bank.has(name):
        train_and_bank(mart, family, points)
    return bank.load(name)


def training_scores(mart: Datamart, model: PipelineModel, family: str, ts: DataFrame) -> DataFrame:
    """Scores of a model on every training-set row, written and read back before evaluation."""
    scored = training.score_rows(model, ts, keep=("Customer_ID", "snapshot_date", "split", "label"))
    return mart.write(scored, "gold", f"training_scores_{model_name(family)}")


def train_and_bank(mart: Datamart, family: str, points: list[dict] | None = None) -> DataFrame:
    """Fit the point that the search chose on the train split and bank the pipeline with its registry row; returns the training set."""
    ts = training_rows(mart)
    point = search_result(mart, ts, family, points)["best"]
    model = training.fit_model(_train_rows(ts), family, point, scratch(mart))
    summary = training.evaluate(training_scores(mart, model, family, ts)).collect()
    model_bank(mart).save(model_name(family), family, model, summary, point)
    return ts


def _bank_and_score(mart: Datamart, family: str, points: list[dict] | None = None) -> DataFrame:
    ts = train_and_bank(mart, family, points)
    reloaded = model_bank(mart).load(model_name(family))
    return training_scores(mart, reloaded, family, ts)


def predictions_path(mart: Datamart, family: str = "boosted") -> str:
    """Where the predictions of the banked model lie; a model trained anew has its own."""
    return os.path.join(mart.path("gold", "model_predictions"), model_bank(mart).version(model_name(family)))


def train_boosted_model(spark: SparkSession, source_dir: str, points: list[dict] | None = None) -> DataFrame:
    """Fit the boosted default model, bank it, backfill its scores; returns training-set scores."""
    mart = Datamart(spark, source_dir)
    out = _bank_and_score(mart, "boosted", points)
    name = model_name("boosted")
    scoring.score_months(spark, model_bank(mart).load(name), name, feature_store_table(mart), BACKFILL_MONTHS, predictions_path(mart))
    return out


def train_logistic_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the challenger logistic model with balanced class weights and bank it."""
    return _bank_and_score(Datamart(spark, source_dir), "logistic")


def model_experiments(spark: SparkSession, source_dir: str) -> DataFrame:
    """AUC, Gini and F2 of the boosted and logistic models on train, test and out-of-time rows."""
    mart = Datamart(spark, source_dir)
    ts = training_rows(mart)
    parts = []
    for family in ("boosted", "logistic"):
        scored = training_scores(mart, banked_model(mart, family), family, ts)
        parts.append(training.evaluate(scored).withColumn("model_family", F.lit(family)))
    ev = parts[0].unionByName(parts[1])
    wide = ev.groupBy("model_family").pivot("split", ["train", "test", "oot"]).agg(
        F.first("roc_auc").alias("auc"), F.first("gini").alias("gini"), F.first("f2").alias("f2")
    )
    cols = [f"{s}_{m}" for m in ("auc", "gini", "f2") for s in ("train", "test", "oot")]
    return wide.select("model_family", *cols)


def assemble_feature_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows as the boosted model's numeric input vectors, in its stored column order."""
    mart = Datamart(spark, source_dir)
    model = banked_model(mart, "boosted")
    prep = PipelineModel(stages=model.stages[:-1])
    out = prep.transform(training_rows(mart))
    return out.select("Customer_ID", "snapshot_date", "split", "label", vector_to_array("features").alias("features"))


def score_cohort(
    spark: SparkSession,
    source_dir: str,
    cohort: dt.date = dt.date(2024, 6, 1),
    family: str = "boosted",
    force: bool = False,
) -> DataFrame:
    """Score the applications of one cohort that have no committed score of the banked model yet, or all if forced."""
    mart = Datamart(spark, source_dir)
    name = model_name(family)
    model = banked_model(mart, family)
    path = predictions_path(mart, family)
    if force:
        scoring.replace_month(spark, model, name, feature_store_table(mart), cohort, path)
    return scoring.score_months(spark, model, name, feature_store_table(mart), [cohort], path)


def explain_cohort_scores(spark: SparkSession, source_dir: str, cohort: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    """How much each feature raised or lowered every applicant's log-odds of default in the logistic model."""
    mart = Datamart(spark, source_dir)
    rows = feature_store_table(mart).where(F.col("snapshot_date") == F.lit(cohort))
    return training.explain(banked_model(mart, "logistic"), rows)


BACKTEST_DATES = month_spine(dt.date(2024, 9, 1), dt.date(2025, 2, 1))


def rolling_backtest(spark: SparkSession, source_dir: str, points: list[dict] | None = None) -> DataFrame:
    """Scores that models of six successive train dates give to the five months before each, which they never saw.

    All use the parameters that the boosting search chose. The AUC by train date and cohort is stored beside the scores.
    """
    mart = Datamart(spark, source_dir)
    point = search_result(mart, training_rows(mart), "boosted", points)["best"]
    features, labels = feature_store_table(mart), mart.write(label_frame(mart), "gold", "backtest_labels")

    def unseen_scores(date: dt.date) -> DataFrame:
        rows = mart.write(training.training_set(features, labels, date), "gold", f"backtest_rows_{date:%Y_%m}")
        model = training.fit_model(_train_rows(rows), "boosted", point, scratch(mart))
        unseen = training.score_rows(model, rows.where("split = 'oot'"), keep=("Customer_ID", "snapshot_date", "label"))
        return unseen.select(F.lit(date).alias("train_date"), "Customer_ID", "snapshot_date", "label", "score")

    # side by side, as a single forest keeps only one task busy
    with ThreadPoolExecutor(len(BACKTEST_DATES)) as pool:
        scored = list(pool.map(unseen_scores, BACKTEST_DATES))
    out = mart.write(functools.reduce(DataFrame.unionByName, scored), "gold", "backtest_scores")
    mart.write(metrics.roc_auc(out, "label", "score", ["train_date", "snapshot_date"]), "gold", "backtest_auc")
    return out


def score_backfill(spark: SparkSession, source_dir: str, family: str = "boosted") -> DataFrame:
    """Score every month from training start to out-of-time end, skipping committed rows."""
    mart = Datamart(spark, source_dir)
    name = model_name(family)
    model = banked_model(mart, family)
    return scoring.score_months(spark, model, name, feature_store_table(mart), BACKFILL_MONTHS, predictions_path(mart, family))


def dag_catchup_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly schedule with catch-up for cohorts 2023-01 to 2025-01: score each due cohort
    with the banked model, then monitor it.

    Each month's result depends only on its own cohort, its matured labels and the fixed baseline,
    so all due months are processed together: one scoring pass over the pending cohorts, then one
    monitoring pass, giving the same tables as running the months one after another.
    """
    mart = Datamart(spark, source_dir)
    name = model_name("boosted")
    model = banked_model(mart, "boosted")
    path = predictions_path(mart)
    scoring.score_months(spark, model, name, feature_store_table(mart), COHORTS, path)
    scores = scoring.predictions(spark, path)
    rows = monitoring.monitor(scores, label_frame(mart), name, COHORTS)
    written = _write_metrics(mart, rows, name, COHORTS, "scheduled_monitoring")
    return written.where(F.col("model_name") == name).select(*monitoring.METRIC_COLUMNS)


FEATURE_PSI_COLUMNS = [
    c for c in training.NUMERIC if c not in ("has_clickstream",) and c not in training.CALENDAR
]


def feature_psi_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """PSI of every numeric feature per application month against the fit-window baseline."""
    mart = Datamart(spark, source_dir)
    fs = feature_store_table(mart)
    fit = F.col("snapshot_date").isin(FIT_WINDOW_MONTHS)
    edges = histograms.quantile_edges(fs.where(fit), FEATURE_PSI_COLUMNS, credit.PSI_BINS)
    out = histograms.stability(histograms.bin_counts(fs, edges, ["snapshot_date"]), "snapshot_date", fit, credit.PSI_FLOOR)
    return out.select("feature", "snapshot_date", "values", "psi")


def feature_information_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each feature alone separates defaults from good loans, and in which of its ranges."""
    rows = _fit_rows(Datamart(spark, source_dir))
    edges = histograms.quantile_edges(rows, FEATURE_PSI_COLUMNS, credit.PSI_BINS)
    return histograms.information_value(rows, edges, credit.ONE_HOT, floor=credit.PSI_FLOOR)
