"""Profiling and portfolio-report operators: counts, missingness, cross-tabs, cohorts and vintages.

All are grouped aggregates with partial (map-side) aggregation; where a report needs per-entity
facts first (distinct rows, a loan's worst state, a customer's first activity), that step is its own
partial aggregate, so a hot key is collapsed before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskmart.functions import arrears
from riskmart.functions.text import entity_from_id


def audit(df: DataFrame, feed_name: str, by: str = "snapshot_date") -> DataFrame:
    """Row count per ``by`` value and the column count of a landed feed."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(feed_name).alias("feed_name"),
        F.col(by).alias("snapshot_date"),
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def record_audit(mart, feed_name: str, written: DataFrame) -> DataFrame:
    """Store the load audit of a table just written (one row per month) beside the datamart."""
    rows = audit(written, feed_name)
    return mart.write(rows, "audit", feed_name)


def nulled_by_cleaning(
    raw: DataFrame, clean: Callable[..., DataFrame], cols: Sequence[str], table_name: str
) -> DataFrame:
    """For each column: raw values present, and how many of them the cleaning made NULL.

    The raw values travel with each row through the cleaning (``keep``), so the comparison is row
    by row in one pass, repeats counting each time.
    """
    tagged = raw.withColumns({f"_raw_{c}": F.col(c) for c in cols})
    cleaned = clean(tagged, keep=[f"_raw_{c}" for c in cols])
    aggs = []
    for c in cols:
        aggs.append(F.count(F.col(f"_raw_{c}")).alias(f"_n_{c}"))
        aggs.append(F.count_if(F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull()).alias(f"_z_{c}"))
    wide = cleaned.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").alias("raw_non_null"), F.col(f"_z_{c}").alias("nulled"))
            for c in cols
        ]
    )
    return wide.select(F.inline(pairs)).select(
        F.lit(table_name).alias("table_name"), "column_name", "raw_non_null", "nulled"
    )


def duplicate_report(df: DataFrame, cols: Sequence[str], key: str, by: str = "snapshot_date") -> DataFrame:
    """Per ``by``: rows, distinct rows, repeats, distinct keys and keys with several distinct rows."""
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
    per_key = distinct_rows.groupBy(by, key).agg(
        F.count(F.lit(1)).alias("_distinct"), F.sum("_k").alias("_rows")
    )
    out = per_key.groupBy(by).agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_distinct").cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_distinct") >= 2).alias("multi_row_customers"),
    )
    return out.select(
        by, "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "customers", "multi_row_customers",
    )


def label_grid(ledger: DataFrame, dpds: Sequence[int], mobs: Sequence[int]) -> DataFrame:
    """Rows, defaults and default rate per label definition and observation month."""
    at_mob = ledger.where(F.col("mob").isin(list(mobs))).select(
        "snapshot_date", "mob", "dpd", F.explode(F.array(*[F.lit(d) for d in dpds])).alias("_threshold")
    )
    flagged = at_mob.select(
        F.concat(F.col("_threshold").cast("string"), F.lit("dpd_"), F.col("mob").cast("string"), F.lit("mob")).alias(
            "label_def"
        ),
        "snapshot_date",
        F.when(F.col("dpd") >= F.col("_threshold"), 1).otherwise(0).alias("_label"),
    )
    out = flagged.groupBy("label_def", "snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_label").cast("bigint").alias("defaults")
    )
    return out.withColumn("default_rate", F.col("defaults") / F.col("rows"))


def cohort_default_rate(labels: DataFrame, lag_months: int) -> DataFrame:
    """Loans, defaults and default rate per observation month, with the cohort's start month."""
    out = labels.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("label").cast("bigint").alias("defaults")
    )
    return out.select(
        "snapshot_date",
        F.add_months("snapshot_date", -lag_months).alias("cohort_start"),
        "loans",
        "defaults",
        (F.col("defaults") / F.col("loans")).alias("default_rate"),
    )


def vintage_curve(ledger: DataFrame, dpd: int, mob_lo: int, mob_hi: int) -> DataFrame:
    """Per start month and month on book: distinct loans, delinquent loans and their share."""
    per_loan = ledger.where(F.col("mob").between(mob_lo, mob_hi)).groupBy("loan_start_date", "mob", "loan_id").agg(
        F.max(F.when(F.col("dpd") >= dpd, 1).otherwise(0)).alias("_bad")
    )
    out = per_loan.groupBy("loan_start_date", "mob").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("_bad").cast("bigint").alias("delinquent")
    )
    return out.withColumn("rate", F.col("delinquent") / F.col("loans"))


def rows_by(df: DataFrame, period: str, key: str) -> DataFrame:
    """Rows and distinct keys per period, in period order."""
    per_key = df.groupBy(period, key).agg(F.count(F.lit(1)).alias("_n"))
    out = per_key.groupBy(period).agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.col(key)).alias("customers")
    )
    return out.orderBy(period)


def prior_activity(loan_dim: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per loan start month: loans and loans whose customer had activity before the start."""
    first = clicks.groupBy("Customer_ID").agg(F.min("snapshot_date").alias("_first"))
    loans = loan_dim.select(entity_from_id("loan_id").alias("Customer_ID"), "loan_start_date")
    joined = loans.join(first, "Customer_ID", "left")
    out = joined.groupBy("loan_start_date").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("_first") < F.col("loan_start_date")).alias("loans_with_activity"),
    )
    return out.withColumn("share", F.col("loans_with_activity") / F.col("loans"))


def _is_missing(df: DataFrame, c: str):
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_counts(df: DataFrame, by: str, cols: Sequence[str], share: bool = False) -> DataFrame:
    """Rows and NULL (or NaN) count per ``by`` value and column, from one aggregate."""
    wide = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(_is_missing(df, c)).alias(f"_z_{i}") for i, c in enumerate(cols)]
    )
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_z_{i}").alias("null_count")) for i, c in enumerate(cols)]
    )
    out = wide.select(by, "_rows", F.inline(pairs)).select(
        by, "column_name", F.col("_rows").alias("rows"), "null_count"
    )
    if share:
        out = out.withColumn("null_share", F.col("null_count") / F.col("rows"))
    return out


def crosstab(df: DataFrame, row: str, col: str, values: Sequence, names: Sequence[str]) -> DataFrame:
    """Counts of ``row`` against the given ``col`` values; an absent cell is NULL."""
    out = df.groupBy(row).pivot(col, list(values)).count()
    return out.select(row, *[F.col(str(v)).cast("bigint").alias(n) for v, n in zip(values, names)])


def label_coverage(features: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Per feature month: rows, rows with at least one label, and rows the key join yields."""
    per_key = labels.groupBy(key).agg(F.count(F.lit(1)).alias("_labels"))
    joined = features.select(key, "snapshot_date").join(per_key, key, "left")
    out = joined.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("feature_rows"),
        F.count(F.col("_labels")).alias("labelled_rows"),
        F.sum(F.coalesce(F.col("_labels"), F.lit(1))).cast("bigint").alias("joined_rows"),
    )
    return out.select(
        "snapshot_date", "feature_rows", "labelled_rows",
        (F.col("feature_rows") - F.col("labelled_rows")).alias("unlabelled_rows"), "joined_rows",
    )


def roll_rates(ledger: DataFrame, latest: str = "loaded_at") -> DataFrame:
    """How loans move between days-past-due buckets from one month to the next.

    Of several rows of a loan and month the one with the last ``latest`` counts. A loan without a row in the next
    calendar month moves to 'none'. ``share`` is the part of the month's loans in ``from_bucket``.
    """
    states = ledger.groupBy("loan_id", "snapshot_date").agg(F.max_by(arrears.dpd_bucket("dpd"), latest).alias("from_bucket"))
    history = Window.partitionBy("loan_id").orderBy("snapshot_date")
    follows = F.lead("snapshot_date").over(history) == F.add_months("snapshot_date", 1)
    moves = states.withColumn("to_bucket", F.when(follows, F.lead("from_bucket").over(history)).otherwise("none"))
    counts = moves.groupBy("snapshot_date", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loans"))
    start = Window.partitionBy("snapshot_date", "from_bucket")
    return counts.withColumn("share", F.col("loans") / F.sum("loans").over(start))
