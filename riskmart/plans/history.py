"""Version history of the loan ledger: every state reported for a loan and month, and while it was the latest."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.plans.datamart import Datamart
from riskmart.sources.tables import in_months, read_marker, write_marker

LOAN_MONTH = ["loan_id", "snapshot_date"]


def versions(rows: DataFrame) -> DataFrame:
    """One row per version of a loan and month, in the order of ``loaded_at``.

    A row opens a version if any other column differs from the row before. Rows with equal ``loaded_at`` are copies.
    """
    columns = [c for c in rows.columns if c != "loaded_at"]
    order = Window.partitionBy(*LOAN_MONTH).orderBy("loaded_at")
    state = F.struct(*columns)
    opened = rows.dropDuplicates([*LOAN_MONTH, "loaded_at"]).withColumn("_before", F.lag(state).over(order))
    opened = opened.where(~F.col("_before").eqNullSafe(state))
    return opened.select(
        *columns, F.row_number().over(order).alias("version"), F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(order).alias("valid_to"),
    )


def take_in(mart: Datamart, landed: DataFrame) -> DataFrame:
    """Bring the stored history up to date with the landed ledger rows, and return it.

    Months are rebuilt if their rows differ from those the history was built from, whenever these were delivered. So a
    late delivery finds its place between existing versions, and a rerun changes nothing. What a month was built from is
    recorded after it is written: an interrupted run is made good by the next one.
    """
    marker = os.path.join(mart.path("silver", "_state"), "ledger_history")
    content = F.sum(F.xxhash64(*landed.columns).cast("decimal(38,0)")).cast("string")
    now = {str(r[0]): [r[1], r[2]] for r in landed.groupBy("snapshot_date").agg(F.count(F.lit(1)), content).collect()}
    built = json.loads(read_marker(mart.spark, marker) or "{}")
    changed = [dt.date.fromisoformat(m) for m in sorted({*now, *built}) if now.get(m) != built.get(m)]
    if changed:
        rows = versions(landed.where(in_months("snapshot_date", changed)))
        mart.write(rows, "silver", "ledger_history", "snapshot_date", changed)
        write_marker(mart.spark, marker, json.dumps(now))
    return mart.read("silver", "ledger_history")
