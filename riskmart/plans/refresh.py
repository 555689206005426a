"""Keep a standing datamart current: follow newly landed rows to what they affect, and rebuild only that.

Late and restated ledger and activity rows belong to any month. So the months that gained rows are rebuilt in the monthly
tables. Features depend on a customer's whole activity and loans, so they are worked out anew for the customers of the new
rows, and carried over for all others. The time up to which landed rows were taken in is recorded last: a refresh that
was interrupted starts again from the same rows and ends in the same tables.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.functions.text import entity_from_id
from riskmart.plans import gold, silver
from riskmart.plans.datamart import CLICKSTREAM_MONTH_LIST, LEDGER_MONTH_LIST, Datamart, label_months
from riskmart.sources.tables import in_months, read_marker, state_of, write_marker

WHOLE_FEEDS = ("customer_attributes", "customer_financials")


def _marker(mart: Datamart, name: str) -> str:
    return os.path.join(mart.root, "_refresh", name)


def _whole_state(mart: Datamart) -> str:
    return state_of(mart.spark, [f"{mart.source_dir}/{feed}.parquet" for feed in WHOLE_FEEDS])


def taken_up_to(mart: Datamart) -> dt.datetime | None:
    """The time up to which the datamart holds landed rows; None if it doesn't stand yet."""
    text = read_marker(mart.spark, _marker(mart, "taken_up_to"))
    return dt.datetime.fromisoformat(text) if text else None


def _record(mart: Datamart) -> None:
    write_marker(mart.spark, _marker(mart, "whole_feeds"), _whole_state(mart))
    write_marker(mart.spark, _marker(mart, "taken_up_to"), mart.until.isoformat())


def build(mart: Datamart) -> DataFrame:
    """Build the whole datamart from what had landed by ``mart.until``."""
    out = mart.build()
    _record(mart)
    return out


def _months(rows: DataFrame, known: list[dt.date]) -> list[dt.date]:
    """The landing months that ``rows`` belong to, a fixed calendar at most."""
    found = {r.snapshot_date for r in rows.where(in_months("snapshot_date", known)).select("snapshot_date").distinct().collect()}
    return sorted(found)


def _grown(mart: Datamart, name: str, more: DataFrame) -> None:
    """Add what is new in ``more`` to a table of distinct rows, in silver and in gold."""
    table = mart.read("silver", name)
    mart.write(mart.write(table.unionByName(more).distinct(), "silver", name), "gold", name)


def refresh(mart: Datamart) -> DataFrame:
    """Take in the rows that landed since the last run, up to ``mart.until``; returns the feature store.

    Every table then equals a full build up to that time. With nothing new, no table is written.
    """
    since = taken_up_to(mart)
    if since is None:
        return build(mart)
    landed = lambda feed: mart.feed(feed).where(F.col("loaded_at") > F.lit(since))
    ledger, clicks = landed("loan_ledger"), landed("clickstream")
    ledger_months, click_months = _months(ledger, LEDGER_MONTH_LIST), _months(clicks, CLICKSTREAM_MONTH_LIST)
    whole = read_marker(mart.spark, _marker(mart, "whole_feeds")) != _whole_state(mart)
    ledger, clicks = ledger.where(in_months("snapshot_date", LEDGER_MONTH_LIST)), clicks.where(in_months("snapshot_date", CLICKSTREAM_MONTH_LIST))

    if ledger_months:
        mart.bronze_ledger(ledger_months)
        mart.silver_ledger(ledger_months)
        _grown(mart, "loan_prod", silver.loan_products(ledger))
        _grown(mart, "loan_dim", silver.loan_dim(ledger))
        if due := [m for m in ledger_months if m in label_months()]:
            mart.gold_label_store(due)
    if click_months:
        mart.bronze_clickstream(click_months)
        mart.silver_clickstream(click_months)
    if whole:
        for stage in (mart.bronze_attributes, mart.bronze_financials, mart.silver_attributes, mart.silver_financials, mart.gold_attributes, mart.gold_financials):
            stage()
    if ledger_months or click_months:
        _refresh_features(mart, ledger, clicks)
    if whole:
        mart.gold_feature_store()
    if ledger_months or click_months or whole or since != mart.until:
        _record(mart)
    return mart.read("gold", "feature_store", gold.FEATURE_STORE_COLUMNS)


def _refresh_features(mart: Datamart, ledger: DataFrame, clicks: DataFrame) -> None:
    """Behaviour and feature rows of the customers that new activity or ledger rows name; the others' are carried over."""
    named = clicks.select("Customer_ID").union(ledger.select(entity_from_id("loan_id"))).distinct()
    named = mart.write(named.where("Customer_ID is not null"), "gold", "refreshed_customers")
    theirs = lambda rows: rows.join(named, "Customer_ID", "left_semi").select(*rows.columns)
    others = lambda rows: rows.join(named, "Customer_ID", "left_anti").select(*rows.columns)

    loans = mart.read("gold", "loan_dim").withColumn("Customer_ID", entity_from_id("loan_id"))
    activity = theirs(mart.read("silver", "clickstream", columns=silver.CLICKSTREAM_COLUMNS))
    behaviour = gold.click_features(activity, theirs(loans).drop("Customer_ID"))
    behaviour = mart.write(others(mart.read("gold", "clickstream")).unionByName(behaviour), "gold", "clickstream")

    groups = [theirs(t) for t in (mart.read("gold", "customer_attributes"), mart.read("gold", "customer_financials"), behaviour)]
    kept = others(mart.read("gold", "feature_store", gold.FEATURE_STORE_COLUMNS))
    mart.write(kept.unionByName(gold.feature_store(*groups)), "gold", "feature_store")
