"""Erase customers whose retention period is over from a standing datamart.

Rows go from the bronze tables first, and only from months that hold some. What is made from those is then made again:
monthly tables for the same months, and tables that depend on all rows, such as fences against outliers, as a whole. Each
table so equals a full build from the remaining rows. After an interrupted purge the next one makes all tables again.
The feeds are left as they are: their owner has to erase the customers there, or a later landing brings them back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.operators import profiling
from riskmart.plans.datamart import CLICKSTREAM_MONTH_LIST, LEDGER_MONTH_LIST, Datamart, label_months
from riskmart.sources.tables import folders, local_frame, read_marker, read_month_table, remove, versions, write_marker, write_table

#: The tables of a datamart, by layer.
TABLES = {
    "bronze": ("loan_ledger", "clickstream", "customer_attributes", "customer_financials"),
    "silver": ("loan_daily", "loan_prod", "loan_dim", "customer_attributes", "customer_financials", "clickstream"),
    "gold": ("loan_prod", "loan_dim", "label_store", "customer_attributes", "customer_financials", "clickstream", "feature_store"),
}


def customer_key(column: str = "Customer_ID") -> Column:
    """What ids of one customer share, however they were keyed in: case and outer spaces don't count."""
    return F.lower(F.trim(column))


def expired_customers(ledger: DataFrame, cutoff: dt.date) -> DataFrame:
    """Keys of the customers with ledger rows, none of them of ``cutoff`` or later. Rows without an id name nobody."""
    latest = ledger.where("Customer_ID is not null").groupBy(customer_key().alias("customer")).agg(F.max("snapshot_date").alias("latest"))
    return latest.where(F.coalesce(F.col("latest") < F.lit(cutoff), F.lit(True))).select("customer")


def _of(rows: DataFrame, customers: DataFrame, how: str) -> DataFrame:
    return rows.join(customers, customer_key() == F.col("customer"), how).select(*rows.columns)


def _erase_months(path: str, customers: DataFrame) -> list[dt.date]:
    """Erase the customers' rows from a monthly table; returns the months that had some."""
    spark = customers.sparkSession
    theirs = _of(read_month_table(spark, path), customers, "left_semi")
    months = sorted(r.snapshot_date for r in theirs.select("snapshot_date").distinct().collect())
    if months:
        # Spark writes the kept rows aside and swaps the months in at the end, so they can be read from the same table.
        write_table(_of(read_month_table(spark, path, months), customers, "left_anti"), path, "snapshot_date", months)
    return months


def _prediction_tables(mart: Datamart) -> list[str]:
    """The monthly table of each model version's predictions."""
    found = [model for version in folders(mart.spark, mart.path("gold", "model_predictions")) for model in folders(mart.spark, version)]
    return [path for path in found if os.path.basename(path).startswith("model_name=")]


def _row_counts(mart: Datamart) -> dict[str, int]:
    counts = {f"{layer}.{name}": mart.read(layer, name).count() for layer, names in TABLES.items() for name in names}
    return counts | {"gold.model_predictions": sum(read_month_table(mart.spark, path).count() for path in _prediction_tables(mart))}


def purge(mart: Datamart, cutoff: dt.date) -> list[str]:
    """Erase customers whose last ledger row is from before ``cutoff`` from every table and from stored predictions.

    The rows erased per table are added to the table ``purges`` of the layer ``audit``. Older versions of the tables still
    hold the customers. Those that ``mart`` wrote itself are removed; the paths of all others are returned, for whoever
    keeps the datamart to remove once nobody reads them. With nobody to erase, no table is written.
    """
    customers = mart.write(expired_customers(mart.feed("loan_ledger"), cutoff), "audit", "customers_to_erase")
    marker = os.path.join(mart.root, "_purge", "under_way")
    interrupted = bool(read_marker(mart.spark, marker))
    write_marker(mart.spark, marker, cutoff.isoformat())
    before = _row_counts(mart)
    ledger_months, click_months = (_erase_months(mart.path("bronze", name), customers) for name in ("loan_ledger", "clickstream"))
    for path in _prediction_tables(mart):
        _erase_months(path, customers)
    if interrupted:
        ledger_months, click_months = LEDGER_MONTH_LIST, CLICKSTREAM_MONTH_LIST

    if ledger_months:
        profiling.record_audit(mart, "loan_ledger", mart.read("bronze", "loan_ledger"))
        mart.silver_ledger(ledger_months)
        mart.silver_loan_products()
        mart.silver_loan_dim()
        if due := [month for month in ledger_months if month in label_months()]:
            mart.gold_label_store(due)
    if click_months:
        profiling.record_audit(mart, "clickstream", mart.read("bronze", "clickstream"))
        mart.silver_clickstream(click_months)
    changed = bool(ledger_months or click_months)
    for name, stages in {
        "customer_attributes": (mart.silver_attributes, mart.gold_attributes),
        "customer_financials": (mart.silver_financials, mart.gold_financials),
    }.items():
        rows = mart.read("bronze", name)
        if interrupted or not _of(rows, customers, "left_semi").isEmpty():
            changed = True
            mart.land(name, _of(rows, customers, "left_anti"))
            for stage in stages:
                stage()
    if changed:
        mart.gold_clickstream()
        mart.gold_feature_store()
        _record(mart, cutoff, before)
    write_marker(mart.spark, marker)
    return _remove_older(mart)


def _record(mart: Datamart, cutoff: dt.date, before: dict[str, int]) -> None:
    after = _row_counts(mart)
    rows = local_frame(mart.spark, [(cutoff, name, before[name] - after[name]) for name in before], "cutoff date, table_name string, erased_rows long")
    if mart.exists("audit", "purges"):
        rows = mart.read("audit", "purges").unionByName(rows)
    mart.write(rows, "audit", "purges")


def _remove_older(mart: Datamart) -> list[str]:
    """Remove the versions that are no longer current and the list of customers; returns those that ``mart`` didn't write."""
    older = versions(mart.spark, mart.path("audit", "customers_to_erase"))
    for layer, names in TABLES.items():
        for name in names:
            older += versions(mart.spark, mart.path(layer, name))[:-1]
    for path in older:
        if path in mart.written:
            remove(mart.spark, path)
    return [path for path in older if path not in mart.written]
