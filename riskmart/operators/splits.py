"""Out-of-time and stratified splits and cross-validation folds, exact and partition-independent.

Rows are ordered within each class by a seeded 64-bit hash of their content.  The exact rank of a
row in that order is found without a window over a whole class: rows are counted per (class, top
16 bits of the hash) — a table of at most 2 x 65,536 rows whatever the data size — running totals
of that table give each bucket's offset, and a window partitioned by (class, bucket) ranks rows
inside a bucket.  The first ``quota`` ranks of a class form the test split; the remaining ranks are
dealt round-robin into folds, so folds are stratified too.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.sources.tables import add_months

BUCKET_BITS = 16


def temporal_split(
    df: DataFrame, train_date: dt.date, fit_months: int, oot_months: int, date_col: str = "snapshot_date"
) -> DataFrame:
    """Keep the fit window and the out-of-time window before ``train_date`` and tag them.

    Out-of-time is the ``oot_months`` months before the train date; the fit window is the
    ``fit_months`` months before that.  Other rows are dropped.  Adds ``window`` ('fit' or 'oot').
    """
    oot_start = add_months(train_date, -oot_months)
    fit_start = add_months(oot_start, -fit_months)
    d = F.col(date_col)
    tagged = df.where((d >= F.lit(fit_start)) & (d < F.lit(train_date)))
    return tagged.withColumn("window", F.when(d >= F.lit(oot_start), "oot").otherwise("fit"))


def _order_hash(seed: int, cols: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def class_ranks(df: DataFrame, label: str, cols: Sequence[str], seed: int) -> tuple[DataFrame, dict]:
    """Add ``_rank``: the row's position (from 0) within its class in seeded hash order.

    Returns the ranked frame and the class sizes.  Ties of the hash fall back to a second hash,
    then to any order; rows equal in ``cols`` are interchangeable.
    """
    h = _order_hash(seed, cols)
    h2 = _order_hash(seed + 1, cols)
    tagged = df.withColumns({"_h": h, "_h2": h2}).withColumn(
        "_bucket", F.shiftrightunsigned(F.col("_h"), 64 - BUCKET_BITS).cast("int")
    )
    counts = tagged.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, "_bucket", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    sizes = {r[label]: r["n"] for r in counts.groupBy(label).agg(F.sum("_n").alias("n")).collect()}
    # The offsets table has at most (classes x 2^16) rows, independent of the data size.
    ranked = tagged.join(F.broadcast(offsets), [label, "_bucket"])
    wr = Window.partitionBy(label, "_bucket").orderBy("_h", "_h2")
    ranked = ranked.withColumn("_rank", F.col("_offset") + F.row_number().over(wr) - F.lit(1))
    return ranked.drop("_h", "_h2", "_bucket", "_offset"), sizes


def class_quotas(sizes: dict, share: float) -> dict:
    """Test rows per class: ceil(share * n) in total, shared by largest remainder."""
    n = sum(sizes.values())
    total = math.ceil(share * n - 1e-9)
    exact = {k: total * v / n for k, v in sizes.items()} if n else {}
    quota = {k: math.floor(x) for k, x in exact.items()}
    left = total - sum(quota.values())
    order = sorted(exact, key=lambda k: (-(exact[k] - quota[k]), -sizes[k], str(k)))
    for k in order[:left]:
        quota[k] += 1
    return quota


def stratified_split(
    df: DataFrame,
    label: str,
    cols: Sequence[str],
    test_share: float = 0.2,
    seed: int = 55,
    folds: int = 0,
) -> DataFrame:
    """Seeded split that keeps the class ratio: adds ``split`` ('train'/'test') and, when
    ``folds`` > 0, ``fold`` (0..folds-1 for train rows, NULL for test rows)."""
    ranked, sizes = class_ranks(df, label, cols, seed)
    quota = class_quotas(sizes, test_share)
    q = F.lit(0)
    for k, v in quota.items():
        q = F.when(F.col(label) == F.lit(k), F.lit(v)).otherwise(q)
    out = ranked.withColumn("_quota", q).withColumn(
        "split", F.when(F.col("_rank") < F.col("_quota"), "test").otherwise("train")
    )
    if folds:
        out = out.withColumn(
            "fold", F.when(F.col("split") == "train", ((F.col("_rank") - F.col("_quota")) % folds).cast("int"))
        )
    return out.drop("_rank", "_quota")


def stratified_folds(df: DataFrame, label: str, cols: Sequence[str], folds: int, seed: int) -> DataFrame:
    """Assign every row to one of ``folds`` folds, each holding an equal share of each class."""
    ranked, _ = class_ranks(df, label, cols, seed)
    return ranked.withColumn("fold", (F.col("_rank") % folds).cast("int")).drop("_rank")
