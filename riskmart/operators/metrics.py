"""Model-quality and drift metrics as grouped Spark aggregates.

Every metric takes ``by`` columns, so one job evaluates all models, splits or months at once.

ROC AUC is computed exactly from rank sums without a global sort: score ranges taken from a quantile
sketch hold about equally many distinct scores, wherever those lie.  Each range is ranked by itself,
and a window over the small table of ranges adds what lies below.  PSI bins comparison values on quantile edges of a baseline; the edges are a few values per
group and travel as a broadcast table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.operators.quantiles import LINEAR, approx_quantiles, exact_quantiles


def _bucket(score: Column, edges: Column, buckets: int) -> Column:
    """Number of the ``buckets - 1`` sorted edges at or below the score, found by way of every few of them."""
    step = math.isqrt(buckets - 1) + 1
    jumps = F.array(*[F.lit(i) for i in range(step, buckets, step)]).cast("array<int>")
    near = F.size(F.filter(jumps, lambda i: F.element_at(edges, i) <= score)) * step
    return near + F.size(F.filter(F.slice(edges, near + 1, step), lambda e: e <= score))


def _flagged(label: str, score: str, threshold: float | None) -> list[Column]:
    """Counts of true and false positives of ``score >= threshold``; none without a threshold."""
    if threshold is None:
        return []
    high = F.col(score) >= F.lit(threshold)
    return [F.count_if(high & (F.col(label) == y)).alias(name) for y, name in ((1, "tp"), (0, "fp"))]


def roc_auc(
    df: DataFrame, label: str, score: str, by: Sequence[str] = (), buckets: int = 1024, threshold: float | None = None
) -> DataFrame:
    """Exact area under the ROC curve per group, ties counting half.

    Returns ``by``, ``n`` (labelled rows), ``positives``, ``negatives`` and ``roc_auc`` (NULL when
    either class is absent).  Rows whose label is neither 0 nor 1 or whose score is NULL are ignored.
    With a ``threshold``, also ``tp`` and ``fp``: positives and negatives that score at least that.
    """
    by = list(by)
    rows = df.where(F.col(label).isin(0, 1) & F.col(score).isNotNull())
    flagged = _flagged(label, score, threshold)
    flagged_names = ["tp", "fp"] if flagged else []
    s = F.col(score).cast("double")
    edges = rows.agg(F.percentile_approx(s, [i / buckets for i in range(1, buckets)], 10 * buckets)).scalar()
    per_score = rows.groupBy(*by, s.alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"), *flagged
    ).withColumn("_edges", edges)
    per_score = per_score.withColumn("_b", _bucket(F.col("_s"), F.col("_edges"), buckets)).drop("_edges")
    inside = Window.partitionBy(*by, "_b").orderBy("_s")
    per_bucket = per_score.withColumn("_u", _won(inside)).groupBy(*by, "_b").agg(
        *[F.sum(c).alias(c) for c in ("_u", "_pos", "_neg", *flagged_names)]
    )
    below = F.coalesce(F.sum("_neg").over(Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    out = per_bucket.withColumn("_u", F.col("_u") + F.col("_pos").cast("double") * below).groupBy(*by).agg(
        F.sum("_u").alias("_u"), F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"),
        *[F.sum(c).alias(c) for c in flagged_names],
    )
    return out.select(*by, *_auc_columns(flagged_names))


def _auc_columns(more: Sequence[str]) -> list[str | Column]:
    auc = F.try_divide("_u", F.col("positives").cast("double") * F.col("negatives")).alias("roc_auc")
    return [(F.col("positives") + F.col("negatives")).alias("n"), "positives", "negatives", auc, *more]


def _won(order: Window) -> Column:
    """Pairs that the positives of a score win against negatives in the window, ties counting half."""
    below = F.coalesce(F.sum("_neg").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return F.col("_pos").cast("double") * (below + F.col("_neg") * F.lit(0.5))


def approx_roc_auc(
    df: DataFrame, label: str, score: str, by: Sequence[str] = (), ranges: int = 1000, threshold: float | None = None
) -> DataFrame:
    """ROC AUC from counts per score range; scores inside one range count as ties.

    A quantile sketch gives each group its own ranges, and a score on a limit has a range to itself.  So a range
    holds one score or at most 1.2 / ``ranges`` of the group's rows, and the error is at most 1.2 / ``ranges``
    for scores of any size and spread; groups of few scores are exact.  The limits of all groups go to every
    task: use it for groups as few as models and cohorts.  Same columns as ``roc_auc``.
    """
    by = list(by)
    s = F.col(score).cast("double")
    rows = df.where(F.col(label).isin(0, 1) & F.col(score).isNotNull()).withColumn("_s", s)
    flagged = _flagged(label, score, threshold)
    kept = ["tp", "fp"] if flagged else []
    edges = rows.groupBy(*by).agg(F.percentile_approx("_s", [i / ranges for i in range(1, ranges)], 10 * ranges).alias("_edges"))
    rows = rows.join(F.broadcast(edges), by or None).withColumn("_b", _bucket(F.col("_s"), F.col("_edges"), ranges))
    on_limit = F.coalesce(F.try_element_at("_edges", F.nullif(F.col("_b"), F.lit(0))) == F.col("_s"), F.lit(False))
    per_range = rows.groupBy(*by, (F.col("_b") * 2 - on_limit.cast("int")).alias("_b")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"), *flagged
    )
    out = per_range.withColumn("_u", _won(Window.partitionBy(*by).orderBy("_b"))).groupBy(*by).agg(
        *[F.sum(c).alias(name) for c, name in (("_u", "_u"), ("_pos", "positives"), ("_neg", "negatives"), *zip(kept, kept))]
    )
    return out.select(*by, *_auc_columns(kept))


def placements(df: DataFrame, label: str, score: str, by: Sequence[str], weight: str, buckets: int = 1024) -> DataFrame:
    """Per group and score: the share of negatives that a positive of this score beats (``as_positive``), and the
    share of positives that beat a negative of this score (``as_negative``), ties counting half.

    A row counts ``weight`` times.
    """
    by = list(by)
    # Two branches below use the edges, so they are fixed first.
    edges = df.agg(F.percentile_approx(score, [i / buckets for i in range(1, buckets)], 10 * buckets)).first()[0]
    count = lambda y: F.sum(F.when(F.col(label) == y, F.col(weight)).otherwise(0))
    per_score = df.groupBy(*by, score).agg(count(1).alias("_pos"), count(0).alias("_neg"))
    per_score = per_score.withColumn("_b", _bucket(F.col(score), F.lit(edges or [0.0]), buckets))
    group = Window.partitionBy(*by)
    upto = lambda c, w, order: F.sum(c).over(w.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_bucket = per_score.groupBy(*by, "_b").agg(F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n")).select(
        *by, "_b", (upto("_n", group, "_b") - F.col("_n")).alias("_neg_before"), (upto("_p", group, "_b") - F.col("_p")).alias("_pos_before"),
        F.sum("_p").over(group).alias("_positives"), F.sum("_n").over(group).alias("_negatives"),
    )
    inside = Window.partitionBy(*by, "_b")
    ranked = per_score.withColumns({"_neg_upto": upto("_neg", inside, score), "_pos_upto": upto("_pos", inside, score)})
    ranked = ranked.join(per_bucket, [*by, "_b"])
    beaten = F.col("_neg_before") + F.col("_neg_upto") - F.col("_neg") / 2
    beating = F.col("_positives") - F.col("_pos_before") - F.col("_pos_upto") + F.col("_pos") / 2
    return ranked.select(
        *by, score, F.try_divide(beaten, "_negatives").alias("as_positive"), F.try_divide(beating, "_positives").alias("as_negative")
    )


def gini(auc: str | Column, digits: int = 3) -> Column:
    """Gini coefficient ``2 AUC - 1``, rounded half-even to ``digits``."""
    a = F.col(auc) if isinstance(auc, str) else auc
    return F.bround(F.lit(2.0) * a - F.lit(1.0), digits)


def f_score(tp: Column, fn: Column, fp: Column, beta: float) -> Column:
    """F-beta from its counts; 0 when its denominator is 0."""
    num = F.lit(1.0 + beta * beta) * tp
    den = num + F.lit(beta * beta) * fn + fp
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def f_beta(
    df: DataFrame, label: str, score: str, beta: float = 2.0, threshold: float = 0.5, by: Sequence[str] = ()
) -> DataFrame:
    """F-beta of the prediction ``score >= threshold`` per group; 0 when its denominator is 0."""
    by = list(by)
    rows = df.where(F.col(label).isin(0, 1) & F.col(score).isNotNull())
    pred = F.col(score) >= F.lit(threshold)
    out = rows.groupBy(*by).agg(
        F.count_if((F.col(label) == 1) & pred).alias("tp"),
        F.count_if((F.col(label) == 1) & ~pred).alias("fn"),
        F.count_if((F.col(label) == 0) & pred).alias("fp"),
    )
    return out.select(*by, "tp", "fn", "fp", f_score(F.col("tp"), F.col("fn"), F.col("fp"), beta).alias("f_beta"))


def hard_label_auc(df: DataFrame, label: str, score: str, threshold: float = 0.5, by: Sequence[str] = ()) -> DataFrame:
    """AUC of hard predictions ``score > threshold``: (TPR + TNR) / 2, NULL if a class is absent."""
    by = list(by)
    rows = df.where(F.col(label).isin(0, 1) & F.col(score).isNotNull())
    pred = F.col(score) > F.lit(threshold)
    out = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 1).alias("_p"),
        F.count_if(F.col(label) == 0).alias("_q"),
        F.count_if((F.col(label) == 1) & pred).alias("_tp"),
        F.count_if((F.col(label) == 0) & ~pred).alias("_tn"),
    )
    return out.select(
        *by,
        "n",
        F.when(
            (F.col("_p") > 0) & (F.col("_q") > 0), (F.col("_tp") / F.col("_p") + F.col("_tn") / F.col("_q")) / 2.0
        ).alias("hard_auc"),
    )


def psi_edges(
    baseline: DataFrame,
    value: str,
    by: Sequence[str] = (),
    bins: int = 10,
    approx_accuracy: int | None = None,
) -> DataFrame:
    """Bin edges of a baseline per group: quantiles at 0, 1/bins, ..., 1, duplicates removed.

    Exact quantiles interpolate linearly at position p (n - 1) of the sorted values; with
    ``approx_accuracy`` they come from Spark's sketch (rank error at most n / accuracy).  Returns
    ``by``, ``edges`` (ascending array) and ``baseline_n``.
    """
    by = list(by)
    probs = [i / bins for i in range(bins + 1)]
    if approx_accuracy:
        q = approx_quantiles(baseline, value, probs, by, accuracy=approx_accuracy)
    else:
        q = exact_quantiles(baseline, value, probs, by, method=LINEAR)
    return q.groupBy(*by).agg(
        F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("edges"), F.max("n").alias("baseline_n")
    )


def bin_index(x: Column, edges: Column) -> Column:
    """Bin of ``x`` among ``edges``: the number of interior edges at or below it.

    Bins are [a, b) with the last one closed; values outside the edges fall into the end bins.
    """
    interior = F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0)))
    return F.size(F.filter(interior, lambda e: e <= x))


def psi(
    baseline: DataFrame,
    comparison: DataFrame,
    value: str,
    by: Sequence[str],
    period: Sequence[str],
    edges: DataFrame | None = None,
    bins: int = 10,
    floor: float = 1e-4,
) -> DataFrame:
    """Population stability index of each comparison period against its group's baseline.

    ``baseline`` and ``comparison`` hold ``value`` per row with ``by`` columns; the comparison also
    has ``period`` columns.  Shares are bin counts over side totals; a share of exactly 0 becomes
    ``floor``; psi = sum((c - r) ln(c / r)).  A single edge gives 0; an empty side gives NULL.
    One row per ``by`` and ``period`` present in ``comparison`` (NULL values included), with
    ``values`` = its non-NULL count.
    """
    by, period = list(by), list(period)
    if edges is None:
        edges = psi_edges(baseline, value, by, bins)
    e = F.broadcast(edges.select(*by, "edges"))
    x = F.col(value).cast("double")

    base = baseline.where(x.isNotNull() & ~F.isnan(x)).join(e, by)
    base_counts = base.groupBy(*by, bin_index(x, F.col("edges")).alias("_bin")).agg(F.count(F.lit(1)).alias("_r"))
    base_tot = base_counts.groupBy(*by).agg(F.sum("_r").alias("_rt"))

    groups = comparison.groupBy(*by, *period).agg(F.count(x).alias("values"))
    comp = comparison.where(x.isNotNull() & ~F.isnan(x)).join(e, by)
    comp_counts = comp.groupBy(*by, *period, bin_index(x, F.col("edges")).alias("_bin")).agg(
        F.count(F.lit(1)).alias("_c")
    )

    grid = groups.where(F.col("values") > 0).join(e, by).select(
        *by, *period, "values", F.explode(F.sequence(F.lit(0), F.greatest(F.size("edges") - 2, F.lit(0)))).alias("_bin"),
        F.size("edges").alias("_edges"),
    )
    cells = (
        grid.join(comp_counts, by + period + ["_bin"], "left")
        .join(base_counts, by + ["_bin"], "left")
        .join(F.broadcast(base_tot), by, "left")
    )
    r = F.coalesce(F.col("_r"), F.lit(0)) / F.col("_rt")
    c = F.coalesce(F.col("_c"), F.lit(0)) / F.col("values")
    r = F.when(r == 0, F.lit(floor)).otherwise(r)
    c = F.when(c == 0, F.lit(floor)).otherwise(c)
    term = (c - r) * F.log(c / r)
    per = cells.groupBy(*by, *period).agg(
        F.sum(term).alias("_psi"), F.max("_edges").alias("_edges"), F.max("_rt").alias("_rt")
    )
    out = groups.join(per, by + period, "left")
    value_psi = (
        F.when((F.col("values") == 0) | F.col("_rt").isNull(), F.lit(None).cast("double"))
        .when(F.col("_edges") <= 1, F.lit(0.0))
        .otherwise(F.col("_psi"))
    )
    return out.select(*by, *period, "values", value_psi.alias("psi"))


def edge_table(baseline: DataFrame, value: str, edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per group and edge: index, value and the baseline count of the bin it opens.

    The last edge closes the last bin and carries a count of 0.
    """
    by = list(by)
    e = F.broadcast(edges.select(*by, "edges"))
    x = F.col(value).cast("double")
    counts = baseline.where(x.isNotNull() & ~F.isnan(x)).join(e, by).groupBy(
        *by, bin_index(x, F.col("edges")).alias("edge_index")
    ).agg(F.count(F.lit(1)).alias("baseline_count"))
    exploded = edges.select(*by, F.posexplode("edges").alias("edge_index", "edge"), F.size("edges").alias("_k"))
    out = exploded.join(counts, by + ["edge_index"], "left")
    count = F.when(F.col("edge_index") == F.col("_k") - 1, F.lit(0)).otherwise(F.coalesce("baseline_count", F.lit(0)))
    return out.select(*by, F.col("edge_index").cast("int"), "edge", count.cast("bigint").alias("baseline_count"))
