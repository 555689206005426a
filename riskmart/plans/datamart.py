"""The datamart: folder layout of the bronze, silver and gold tables and the staged build.

Each stage reads what the stage before it wrote, writes its own table with overwrite semantics and
records a completion marker for the run.  Rerunning a build therefore replaces tables instead of
appending to them, and a build resumed under the same run id skips stages that already finished.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart import credit
from riskmart.operators import profiling
from riskmart.plans import bronze, gold, silver
from riskmart.sources.csv_files import read_csv
from riskmart.sources.feeds import FEED_SCHEMAS, read_feed
from riskmart.sources.tables import (
    add_months,
    datamart_root,
    latest_version,
    month_spine,
    new_version,
    path_exists,
    read_marker,
    read_month_table,
    state_of,
    write_marker,
    write_table,
)

LEDGER_MONTH_LIST = month_spine(*credit.LEDGER_MONTHS)
CLICKSTREAM_MONTH_LIST = month_spine(*credit.CLICKSTREAM_MONTHS)

#: Feeds that the feature store and the training set are made from.
FEEDS = ("loan_ledger", "clickstream", "customer_attributes", "customer_financials")


#: Feeds whose rows carry the time at which they landed.
LANDED_FEEDS = ("loan_ledger", "clickstream")


class Datamart:
    """Tables of one set of source feeds under one root folder.

    With ``until``, rows that landed later are not seen. Feeds are Parquet files, or CSV files with ``csv``.
    """

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None, until: dt.datetime | None = None, csv: bool = False):
        self.spark = spark
        self.source_dir = source_dir
        self.root = root or datamart_root(spark, source_dir)
        self.until = until
        self.csv = csv
        self.written: set[str] = set()  # table versions that this object wrote

    def path(self, layer: str, name: str) -> str:
        return os.path.join(self.root, layer, name)

    def feed(self, name: str) -> DataFrame:
        if self.csv:
            rows = read_csv(self.spark, f"{self.source_dir}/{name}.csv", FEED_SCHEMAS[name])
        else:
            rows = read_feed(self.spark, self.source_dir, name)
        return rows.where(F.col("loaded_at") <= F.lit(self.until)) if self.until and name in LANDED_FEEDS else rows

    def exists(self, layer: str, name: str) -> bool:
        return path_exists(self.spark, os.path.join(self.path(layer, name), "_SUCCESS")) or path_exists(
            self.spark, self.path(layer, name)
        )

    def read(self, layer: str, name: str, columns: list[str] | None = None, months=None) -> DataFrame:
        path = latest_version(self.spark, self.path(layer, name)) or self.path(layer, name)
        df = read_month_table(self.spark, path, months) if months is not None else self.spark.read.parquet(path)
        return df.select(*columns) if columns else df

    def write(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: str | None = None,
        months=None,
        tag: str = "",
    ) -> DataFrame:
        """Write a table (a new version of it, or only the requested months) and return it read back.

        Versions leave earlier ones as they are, so jobs that read a table never lose its files.
        """
        columns = df.columns
        if partition_by is None:
            path = new_version(self.path(layer, name), tag)
            df.write.parquet(path)
            self.written.add(path)
            return self.spark.read.parquet(path).select(*columns)
        write_table(df, self.path(layer, name), partition_by=partition_by, months=months)
        return self.read(layer, name, columns)

    def once(self, layer: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored table if it was built from the feeds as they are now, else built and stored."""
        tag = state_of(self.spark, [f"{self.source_dir}/{feed}.parquet" for feed in FEEDS])
        path = latest_version(self.spark, self.path(layer, name), tag)
        return self.spark.read.parquet(path) if path else self.write(build(), layer, name, tag=tag)

    # -- bronze -----------------------------------------------------------------------------
    def land(self, name: str, rows: DataFrame, partition_by: str | None = None, months=None) -> DataFrame:
        """Write a feed's rows to its bronze table and record how many each month has."""
        out = self.write(rows, "bronze", name, partition_by, months)
        profiling.record_audit(self, name, out)
        return out

    def bronze_ledger(self, months=LEDGER_MONTH_LIST) -> DataFrame:
        return self.land("loan_ledger", bronze.land_months(self.feed("loan_ledger"), months), "snapshot_date", months)

    def bronze_clickstream(self, months=CLICKSTREAM_MONTH_LIST) -> DataFrame:
        return self.land("clickstream", bronze.land_months(self.feed("clickstream"), months), "snapshot_date", months)

    def bronze_attributes(self) -> DataFrame:
        return self.land("customer_attributes", bronze.land_whole(self.feed("customer_attributes")))

    def bronze_financials(self) -> DataFrame:
        return self.land("customer_financials", bronze.land_whole(self.feed("customer_financials")))

    # -- silver -----------------------------------------------------------------------------
    def silver_ledger(self, months=LEDGER_MONTH_LIST) -> DataFrame:
        src = self.read("bronze", "loan_ledger", months=months)
        return self.write(silver.silver_ledger(src), "silver", "loan_daily", "snapshot_date", months)

    def silver_loan_products(self) -> DataFrame:
        out = self.write(silver.loan_products(self.read("bronze", "loan_ledger")), "silver", "loan_prod")
        self.write(out, "gold", "loan_prod")
        return out

    def silver_loan_dim(self) -> DataFrame:
        out = self.write(silver.loan_dim(self.read("bronze", "loan_ledger")), "silver", "loan_dim")
        self.write(out, "gold", "loan_dim")
        return out

    def silver_attributes(self) -> DataFrame:
        return self.write(silver.silver_attributes(self.read("bronze", "customer_attributes")), "silver", "customer_attributes")

    def silver_financials(self) -> DataFrame:
        return self.write(silver.silver_financials(self.read("bronze", "customer_financials")), "silver", "customer_financials")

    def silver_clickstream(self, months=CLICKSTREAM_MONTH_LIST) -> DataFrame:
        src = self.read("bronze", "clickstream", months=months)
        return self.write(silver.silver_clickstream(src), "silver", "clickstream", "snapshot_date", months)

    # -- gold -------------------------------------------------------------------------------
    def gold_label_store(self, months=None) -> DataFrame:
        ledger = self.read("silver", "loan_daily", months=months)
        labels = gold.label_store(ledger)
        if months is None:
            months = label_months()
        return self.write(labels, "gold", "label_store", "snapshot_date", months)

    def gold_attributes(self) -> DataFrame:
        return self.write(gold.gold_attributes(self.read("silver", "customer_attributes")), "gold", "customer_attributes")

    def gold_financials(self) -> DataFrame:
        return self.write(gold.gold_financials(self.read("silver", "customer_financials")), "gold", "customer_financials")

    def gold_clickstream(self) -> DataFrame:
        clicks = self.read("silver", "clickstream", columns=silver.CLICKSTREAM_COLUMNS)
        return self.write(gold.click_features(clicks, self.read("gold", "loan_dim")), "gold", "clickstream")

    def gold_feature_store(self) -> DataFrame:
        fs = gold.feature_store(
            self.read("gold", "customer_attributes"),
            self.read("gold", "customer_financials"),
            self.read("gold", "clickstream"),
        )
        return self.write(fs, "gold", "feature_store")

    # -- the staged build ---------------------------------------------------------------------
    def stages(self) -> list[tuple[str, Callable[[], DataFrame]]]:
        return [
            ("bronze_ledger", self.bronze_ledger),
            ("bronze_clickstream", self.bronze_clickstream),
            ("bronze_attributes", self.bronze_attributes),
            ("bronze_financials", self.bronze_financials),
            ("silver_ledger", self.silver_ledger),
            ("silver_loan_products", self.silver_loan_products),
            ("silver_loan_dim", self.silver_loan_dim),
            ("silver_attributes", self.silver_attributes),
            ("silver_financials", self.silver_financials),
            ("silver_clickstream", self.silver_clickstream),
            ("gold_label_store", self.gold_label_store),
            ("gold_attributes", self.gold_attributes),
            ("gold_financials", self.gold_financials),
            ("gold_clickstream", self.gold_clickstream),
            ("gold_feature_store", self.gold_feature_store),
        ]

    def build(self, run_id: str | None = None, stop_after: str | None = None) -> DataFrame:
        """Run every stage in order and return the feature store.

        With the ``run_id`` of an interrupted build, stages that finished under it are skipped;
        every stage overwrites its own table, so the final tables equal those of one clean run.
        ``stop_after`` ends the build after the named stage (used to exercise resumption).
        """
        run_id = run_id or uuid.uuid4().hex
        for name, stage in self.stages():
            marker = os.path.join(self.root, "_build", run_id, name)
            if read_marker(self.spark, marker) is None:
                stage()
                write_marker(self.spark, marker, dt.datetime.now(dt.timezone.utc).isoformat())
            if name == stop_after:
                return self.read("gold", "feature_store") if self.exists("gold", "feature_store") else None
        return self.read("gold", "feature_store", gold.FEATURE_STORE_COLUMNS)


def label_months() -> list[dt.date]:
    """Observation months of the label store: ledger months from month on book six onwards."""
    first = LEDGER_MONTH_LIST[0]
    return [m for m in LEDGER_MONTH_LIST if m >= add_months(first, credit.LABEL_MOB)]
