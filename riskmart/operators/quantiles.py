"""Exact and approximate quantiles of grouped columns, computed without one-task bottlenecks.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation buffer, which
does not survive a continuous column over billions of rows.  ``exact_quantiles`` instead selects
order statistics by histogram refinement: each pass counts the values of every still-open value
range in a few thousand equal-width buckets (a distributed, partially aggregated group-by that
returns a handful of rows per target to the driver), keeps only the bucket that holds each target
rank, and narrows the range to the observed minimum and maximum of that bucket.  A range that holds
a single distinct value is resolved at once; a range small enough is ranked exactly by a window
partitioned by range, so no task ever sees more than ``final_rows`` values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskmart.sources.tables import local_frame

LINEAR = "linear"  # interpolate at position p * (n - 1) of the sorted values
LOWER_RANK = "lower_rank"  # smallest value whose cumulative share reaches p


def _targets(n: int, probs: Sequence[float], method: str) -> list[tuple[int, int, float]]:
    """For each probability: (rank_a, rank_b, weight of b), ranks from 0."""
    out = []
    for p in probs:
        if method == LINEAR:
            pos = p * (n - 1)
            r0 = int(math.floor(pos))
            r1 = min(r0 + 1, n - 1)
            out.append((r0, r1, pos - r0))
        elif method == LOWER_RANK:
            r = max(int(math.ceil(p * n)), 1) - 1
            out.append((r, r, 0.0))
        else:
            raise ValueError(f"unknown quantile method {method!r}")
    return out


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    method: str = LINEAR,
    buckets: int = 4096,
    final_rows: int = 200_000,
    max_passes: int = 12,
) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``by``.

    Returns one row per group and probability: the ``by`` columns, ``prob``, ``quantile`` (double)
    and ``n`` (non-NULL values of the group).  NULL and NaN values are ignored; groups without any
    value are absent.
    """
    spark = df.sparkSession
    by = list(by)
    data = df.select(*by, F.col(value).cast("double").alias("_x")).where(
        F.col("_x").isNotNull() & ~F.isnan("_x")
    )
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = data.groupBy(*by).agg(
            F.count(F.lit(1)).alias("_n"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi")
        ).collect()
        key_types = [data.schema[c].dataType for c in by]

        # Target ranks per group; ranges map a range id to (group key, lo, hi, base rank, count).
        wanted: dict[tuple, list[tuple[int, int, float]]] = {}
        resolved: dict[tuple, float] = {}  # (group key, rank) -> value
        pending: dict[tuple, int] = {}  # (group key, rank) -> range id
        ranges: dict[int, tuple] = {}
        for row in stats:
            g = tuple(row[c] for c in by)
            n = row["_n"]
            wanted[g] = _targets(n, probs, method)
            rid = len(ranges)
            ranges[rid] = (g, row["_lo"], row["_hi"], 0, n)
            for ra, rb, _ in wanted[g]:
                for r in (ra, rb):
                    pending[(g, r)] = rid

        passes = 0
        while pending:
            _resolve_constant(ranges, pending, resolved)
            if not pending:
                break
            open_ids = sorted({rid for rid in pending.values()})
            force = passes >= max_passes
            small = [rid for rid in open_ids if force or ranges[rid][4] <= final_rows]
            large = [rid for rid in open_ids if rid not in set(small)]
            if small:
                _final_pass(spark, data, by, key_types, ranges, small, pending, resolved)
            if large:
                _histogram_pass(spark, data, by, key_types, ranges, large, pending, buckets)
            passes += 1

        rows = []
        for g, specs in wanted.items():
            for p, (ra, rb, w) in zip(probs, specs):
                a = resolved[(g, ra)]
                b = resolved[(g, rb)]
                q = a if w == 0.0 or a == b else a + (b - a) * w
                rows.append((*g, float(p), float(q)))
        counts = {tuple(r[c] for c in by): r["_n"] for r in stats}
        rows = [(*r, int(counts[tuple(r[: len(by)])])) for r in rows]
        schema = T.StructType(
            [T.StructField(c, t, True) for c, t in zip(by, key_types)]
            + [
                T.StructField("prob", T.DoubleType(), False),
                T.StructField("quantile", T.DoubleType(), True),
                T.StructField("n", T.LongType(), False),
            ]
        )
        return local_frame(spark, rows, schema)
    finally:
        data.unpersist()


def _resolve_constant(ranges, pending, resolved) -> None:
    for key, rid in list(pending.items()):
        _, lo, hi, _, _ = ranges[rid]
        if lo == hi:
            resolved[key] = lo
            del pending[key]


def _ranges_frame(spark, by, key_types, ranges, ids):
    schema = T.StructType(
        [T.StructField(c, t, True) for c, t in zip(by, key_types)]
        + [
            T.StructField("_rid", T.IntegerType(), False),
            T.StructField("_lo", T.DoubleType(), False),
            T.StructField("_hi", T.DoubleType(), False),
        ]
    )
    rows = [(*ranges[i][0], i, float(ranges[i][1]), float(ranges[i][2])) for i in ids]
    return F.broadcast(local_frame(spark, rows, schema))


def _targets_frame(spark, pending, ranges, ids):
    idset = set(ids)
    rows = []
    for (g, r), rid in pending.items():
        if rid in idset:
            rows.append((rid, r - ranges[rid][3], r))
    schema = T.StructType(
        [
            T.StructField("_rid", T.IntegerType(), False),
            T.StructField("_local", T.LongType(), False),
            T.StructField("_rank", T.LongType(), False),
        ]
    )
    return F.broadcast(local_frame(spark, rows, schema))


def _in_ranges(data, by, rframe):
    cond = [data[c].eqNullSafe(rframe[c]) for c in by]
    cond.append(data["_x"].between(rframe["_lo"], rframe["_hi"]))
    joined = data.join(rframe, on=cond, how="inner")
    return joined.select("_rid", "_lo", "_hi", data["_x"])


def _histogram_pass(spark, data, by, key_types, ranges, ids, pending, buckets) -> None:
    rframe = _ranges_frame(spark, by, key_types, ranges, ids)
    rows = _in_ranges(data, by, rframe)
    bucket = F.least(
        F.floor((F.col("_x") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * F.lit(buckets)),
        F.lit(buckets - 1),
    ).cast("int")
    hist = rows.groupBy("_rid", bucket.alias("_b")).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_x").alias("_bmin"), F.max("_x").alias("_bmax")
    )
    w = Window.partitionBy("_rid").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_cnt").over(w))
    targets = _targets_frame(spark, pending, ranges, ids)
    hit = hist.join(targets, "_rid").where(
        (F.col("_local") >= F.col("_cum") - F.col("_cnt")) & (F.col("_local") < F.col("_cum"))
    )
    found = hit.select("_rid", "_rank", "_b", "_cnt", "_bmin", "_bmax", (F.col("_cum") - F.col("_cnt")).alias("_before")).collect()
    new_ids: dict[tuple, int] = {}
    for row in found:
        g, _, _, base, _ = ranges[row["_rid"]]
        key = (row["_rid"], row["_b"])
        if key not in new_ids:
            nid = max(ranges) + 1
            ranges[nid] = (g, row["_bmin"], row["_bmax"], base + row["_before"], row["_cnt"])
            new_ids[key] = nid
        pending[(g, row["_rank"])] = new_ids[key]


def _final_pass(spark, data, by, key_types, ranges, ids, pending, resolved) -> None:
    rframe = _ranges_frame(spark, by, key_types, ranges, ids)
    rows = _in_ranges(data, by, rframe)
    ranked = rows.withColumn(
        "_i", F.row_number().over(Window.partitionBy("_rid").orderBy("_x")) - F.lit(1)
    )
    targets = _targets_frame(spark, pending, ranges, ids)
    hit = ranked.join(targets, (ranked["_rid"] == targets["_rid"]) & (ranked["_i"] == targets["_local"]))
    for row in hit.select(ranked["_rid"], "_rank", "_x").collect():
        g = ranges[row["_rid"]][0]
        resolved[(g, row["_rank"])] = row["_x"]
        pending.pop((g, row["_rank"]), None)


def approx_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (), accuracy: int = 10_000
) -> DataFrame:
    """Quantiles from Spark's mergeable sketch, with rank error at most n / ``accuracy``.

    Same output shape as ``exact_quantiles``; every quantile is an observed value.
    """
    by = list(by)
    x = F.col(value).cast("double")
    clean = df.select(*by, x.alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    agg = clean.groupBy(*by).agg(
        F.percentile_approx("_x", list(probs), accuracy).alias("_q"), F.count(F.lit(1)).alias("n")
    )
    prob_arr = F.array(*[F.lit(float(p)) for p in probs])
    return agg.select(
        *by,
        F.explode(F.arrays_zip(prob_arr.alias("prob"), F.col("_q").alias("quantile"))).alias("_z"),
        "n",
    ).select(*by, F.col("_z.prob").alias("prob"), F.col("_z.quantile").alias("quantile"), "n")
