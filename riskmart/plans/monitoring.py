"""Monitoring of deployed default models: matured-label joins, AUC, F2, PSI and their history.

Scores of cohort C are evaluated against the labels observed ``lag`` months later.  All cohorts and
models are evaluated in one pass each for discrimination and drift; the PSI baseline (one set of
edges per model) is computed once and reused by every month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart import credit
from riskmart.operators import histograms, metrics
from riskmart.sources.tables import in_months, month_spine

MODEL_KEYS = ["model_name", "snapshot_date"]
METRIC_COLUMNS = ["snapshot_date", "model_name", "roc_auc", "f2_score", "psi"]


def scored(scores: DataFrame) -> DataFrame:
    """Score rows with a score (repeats kept)."""
    return scores.where(F.col("model_predictions").isNotNull())


def join_outcomes(scores: DataFrame, labels: DataFrame, lag_months: int = credit.LABEL_LAG_MONTHS) -> DataFrame:
    """Pair each score of cohort C with every label of the same customer observed at C + lag."""
    s = scored(scores).select(
        "Customer_ID", "model_name", "snapshot_date", "model_predictions",
        F.add_months("snapshot_date", lag_months).alias("_observed"),
    )
    lab = labels.select("Customer_ID", F.col("snapshot_date").alias("_observed"), "label")
    return s.join(lab, ["Customer_ID", "_observed"], "inner").drop("_observed")


def discrimination(
    pairs: DataFrame,
    by: Sequence[str],
    threshold: float = credit.THRESHOLD,
    beta: float = credit.BETA,
    approx: bool = False,
) -> DataFrame:
    """Pairs, positives, ROC AUC and F-beta per group of score/label pairs."""
    auc_fn = metrics.approx_roc_auc if approx else metrics.roc_auc
    found = auc_fn(pairs, "label", "model_predictions", by, threshold=threshold)
    f = metrics.f_score(F.col("tp"), F.col("positives") - F.col("tp"), F.col("fp"), beta)
    return found.select(*by, F.col("n").alias("pairs"), "positives", "roc_auc", f.alias("f2_score"))


def roc_auc_by_month(scores: DataFrame, labels: DataFrame, lag_months: int = credit.LABEL_LAG_MONTHS, approx=False) -> DataFrame:
    """Per model and cohort with a score: pairs, positives, ROC AUC and F2 on matured labels."""
    groups = scored(scores).select(*MODEL_KEYS).distinct()
    d = discrimination(join_outcomes(scores, labels, lag_months), MODEL_KEYS, approx=approx)
    return groups.join(d, MODEL_KEYS, "left").select("model_name", "snapshot_date", "pairs", "positives", "roc_auc", "f2_score")


def baseline_scores(scores: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """A model's non-NULL scores of the baseline cohorts (repeats counted)."""
    return scored(scores).where(in_months("snapshot_date", month_spine(start, end)))


FIT_WINDOW = (dt.date(2023, 1, 1), dt.date(2024, 3, 1))
OOT_WINDOW = (dt.date(2024, 4, 1), dt.date(2024, 8, 1))
RECENT_WINDOW = (dt.date(2024, 9, 1), dt.date(2025, 1, 1))


def score_edges(scores: DataFrame, window=FIT_WINDOW, bins: int = credit.PSI_BINS, approx_accuracy: int | None = None) -> DataFrame:
    """PSI bin edges of each model's baseline scores."""
    base = baseline_scores(scores, *window)
    return metrics.psi_edges(base, "model_predictions", ["model_name"], bins, approx_accuracy)


def score_psi_by_month(
    scores: DataFrame,
    edges: DataFrame | None = None,
    window=FIT_WINDOW,
    bins: int = credit.PSI_BINS,
    approx_accuracy: int | None = None,
) -> DataFrame:
    """PSI of each model's cohort score distribution against its baseline window."""
    base = baseline_scores(scores, *window)
    if edges is None:
        edges = metrics.psi_edges(base, "model_predictions", ["model_name"], bins, approx_accuracy)
    out = metrics.psi(base, scores, "model_predictions", ["model_name"], ["snapshot_date"], edges=edges, bins=bins)
    return out.select("model_name", "snapshot_date", F.col("values").alias("scores"), "psi")


def monitor(
    scores: DataFrame,
    labels: DataFrame,
    model_name: str,
    cohorts: Sequence[dt.date],
    edges: DataFrame | None = None,
    lag_months: int = credit.LABEL_LAG_MONTHS,
) -> DataFrame:
    """Metrics rows (AUC, F2, PSI) for one model over the given cohorts, one row per scored cohort.

    PSI uses every score of the cohort; AUC and F2 only the scores whose labels have matured, and
    are NULL for a cohort without any.
    """
    model_scores = scores.where(F.col("model_name") == model_name)
    all_for_baseline = model_scores
    cohort_scores = model_scores.where(in_months("snapshot_date", list(cohorts)))
    auc = roc_auc_by_month(cohort_scores, labels, lag_months)
    base = baseline_scores(all_for_baseline, *FIT_WINDOW)
    if edges is None:
        edges = metrics.psi_edges(base, "model_predictions", ["model_name"], credit.PSI_BINS)
    drift = metrics.psi(base, cohort_scores, "model_predictions", ["model_name"], ["snapshot_date"], edges=edges)
    return drift.join(auc, MODEL_KEYS, "left").select(*METRIC_COLUMNS)


def flag(metrics_rows: DataFrame, moderate=credit.PSI_MODERATE, significant=credit.PSI_SIGNIFICANT, f2_baseline=credit.F2_BASELINE) -> DataFrame:
    """Drift band of each PSI and whether F2 is below the quality baseline, in date order."""
    p = F.col("psi")
    band = (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p >= significant, "significant")
        .when(p >= moderate, "moderate")
        .otherwise("stable")
    )
    below = F.when(F.col("f2_score").isNotNull(), F.col("f2_score") < f2_baseline)
    return metrics_rows.select(*METRIC_COLUMNS, band.alias("psi_band"), below.alias("f2_below_baseline")).orderBy(
        "snapshot_date", "model_name"
    )


def window_of(date_col: str = "snapshot_date") -> F.Column:
    d = F.col(date_col)
    return (
        F.when(d.between(F.lit(FIT_WINDOW[0]), F.lit(FIT_WINDOW[1])), "fit")
        .when(d.between(F.lit(OOT_WINDOW[0]), F.lit(OOT_WINDOW[1])), "oot")
        .when(d.between(F.lit(RECENT_WINDOW[0]), F.lit(RECENT_WINDOW[1])), "recent")
    )


def scorecard(scores: DataFrame, labels: DataFrame, lag_months: int = credit.LABEL_LAG_MONTHS) -> DataFrame:
    """Per model and cohort window: pairs, ROC AUC, Gini (3 decimals) and F2 (4 decimals)."""
    pairs = join_outcomes(scores, labels, lag_months).withColumn("window", window_of())
    pairs = pairs.where(F.col("window").isNotNull())
    d = discrimination(pairs, ["model_name", "window"])
    return d.select(
        "model_name", "window", "pairs", "roc_auc", metrics.gini("roc_auc").alias("gini"),
        F.round("f2_score", 4).alias("f2_score"),
    )


def band_performance(
    scores: DataFrame, labels: DataFrame, edges: DataFrame, lag_months: int = credit.LABEL_LAG_MONTHS
) -> DataFrame:
    """Per model, cohort window and score band: pairs, defaults, mean score, default rate, and the
    share of all defaults that lie in this band or a higher one.

    Bands are the bins between the model's ``edges`` (model_name, edges); a model without edges has none.
    """
    pairs = join_outcomes(scores, labels, lag_months).withColumn("window", window_of())
    pairs = pairs.where(F.col("window").isNotNull() & F.col("label").isin(0, 1))
    score = F.col("model_predictions").cast("double")
    # one row per model, so small enough for every task
    banded = pairs.join(F.broadcast(edges.select("model_name", "edges")), "model_name")
    bands = banded.groupBy("model_name", "window", metrics.bin_index(score, F.col("edges")).cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("label") == 1).alias("defaults"), F.avg(score).alias("mean_score")
    )
    group = Window.partitionBy("model_name", "window")
    total = F.sum("defaults").over(group)
    return bands.withColumns(
        {
            "default_rate": F.col("defaults") / F.col("pairs"),
            "captured_share": F.when(total > 0, F.sum("defaults").over(group.orderBy(F.desc("band"))) / total),
        }
    )


def drift_of_counts(counts: DataFrame, model_name: str, window=FIT_WINDOW, bins: int = credit.PSI_BINS) -> DataFrame:
    """PSI of each cohort of one model, from its number of ``rows`` per snapshot_date and score.

    Several counts of the same score add up. The baseline's distinct scores have to fit in one task.
    """
    in_baseline = in_months("snapshot_date", month_spine(*window))
    base = counts.where(in_baseline & F.col("model_predictions").isNotNull())
    found = base.agg(F.percentile("model_predictions", [i / bins for i in range(bins + 1)], F.col("rows"))).first()[0]
    edges = F.array(*[F.lit(e) for e in sorted(set(found or []))]).cast("array<double>")
    scored_rows = F.when(F.col("model_predictions").isNotNull(), F.col("rows")).otherwise(0)
    bin_of = metrics.bin_index(F.col("model_predictions"), edges)
    in_bin = [F.sum(F.when(bin_of == i, scored_rows).otherwise(0)) for i in range(bins)]
    binned = counts.groupBy("snapshot_date").agg(F.sum(scored_rows).alias("values"), F.array(*in_bin).alias("counts"))
    drift = histograms.stability(binned.withColumn("feature", F.lit(model_name)), "snapshot_date", in_baseline, credit.PSI_FLOOR)
    return drift.select("snapshot_date", F.col("feature").alias("model_name"), "psi")


def comparison_cases(scores: DataFrame, labels: DataFrame, champion: str, challenger: str, lag_months: int = credit.LABEL_LAG_MONTHS) -> DataFrame:
    """Labelled loans that both models scored, counted by window, label and pair of scores."""
    of = lambda model: F.max(F.when(F.col("model_name") == model, F.col("model_predictions").cast("double")))
    both = scored(scores).groupBy("Customer_ID", "snapshot_date").agg(of(champion).alias("champion"), of(challenger).alias("challenger"))
    both = both.where("champion is not null and challenger is not null").withColumn("window", window_of()).where("window is not null")
    observed = both.withColumn("snapshot_date", F.add_months("snapshot_date", lag_months))
    cases = labels.distinct().join(observed, ["Customer_ID", "snapshot_date"])
    return cases.groupBy("window", "label", "champion", "challenger").agg(F.count(F.lit(1)).alias("cases"))


def compare_models(cases: DataFrame) -> DataFrame:
    """Difference in ROC AUC of two models on the same loans per window, with its standard error and 95 % bounds.

    The error comes from how far each loan's placement differs between the models (DeLong's method), so it
    allows for both having scored the same loans.
    """
    df = cases
    for model in ("champion", "challenger"):
        placed = metrics.placements(cases, "label", model, ["window"], "cases")
        own = F.when(F.col("label") == 1, F.col("as_positive")).otherwise(F.col("as_negative"))
        df = df.join(placed, ["window", model]).withColumn(f"{model}_place", own).drop("as_positive", "as_negative")
    n, v = F.col("cases"), F.col("champion_place") - F.col("challenger_place")
    sums = [F.sum(F.when(F.col("label") == 1, n * F.col(f"{m}_place"))).alias(m) for m in ("champion", "challenger")]
    for y in (1, 0):
        own = F.col("label") == y
        sums += [
            F.coalesce(F.sum(F.when(own, n)), F.lit(0)).alias(f"n{y}"), F.sum(F.when(own, n * v)).alias(f"v{y}"),
            F.sum(F.when(own, n * v * v)).alias(f"vv{y}"),
        ]
    variance = lambda y: F.when(
        F.col(f"n{y}") > 1, F.greatest(F.col(f"vv{y}") - F.col(f"v{y}") ** 2 / F.col(f"n{y}"), F.lit(0.0)) / (F.col(f"n{y}") - 1)
    )
    out = df.groupBy("window").agg(*sums).select(
        "window", F.col("n1").alias("positives"), F.col("n0").alias("negatives"),
        F.try_divide("champion", "n1").alias("champion_auc"), F.try_divide("challenger", "n1").alias("challenger_auc"),
        F.sqrt(variance(1) / F.col("n1") + variance(0) / F.col("n0")).alias("std_error"),
    ).withColumn("difference", F.col("champion_auc") - F.col("challenger_auc"))
    return out.select(
        "window", "positives", "negatives", "champion_auc", "challenger_auc", "difference", "std_error",
        (F.col("difference") - 1.96 * F.col("std_error")).alias("lower"), (F.col("difference") + 1.96 * F.col("std_error")).alias("upper"),
    )


def drift_by_segment(
    scores: DataFrame, segments: dict[str, DataFrame], edges: DataFrame, window=FIT_WINDOW, bins: int = credit.PSI_BINS, floor: float = 1e-4
) -> DataFrame:
    """PSI of each model's cohort scores within every segment, against the segment's own baseline window.

    ``segments`` maps a column name to a table with Customer_ID, snapshot_date and that column, one row per
    application. Scores of applications that it lacks belong to 'Unknown'. All segments share the model's
    ``edges``. Scores are counted once per segment, cohort and bin; the rest works on those counts.
    """
    x = F.col("model_predictions").cast("double")
    keys = ["Customer_ID", "snapshot_date"]
    rows = scores.join(F.broadcast(edges.select("model_name", "edges")), "model_name", "left").select(
        *keys, "model_name", F.when(x.isNotNull(), metrics.bin_index(x, F.col("edges"))).alias("bin"),
        x.isNotNull().alias("scored"), F.size("edges").alias("n_edges"),
    )
    for name, table in segments.items():
        rows = rows.join(table.select(*keys, name), keys, "left")
    pairs = [F.struct(F.lit(c).alias("segment_column"), F.coalesce(c, F.lit("Unknown")).alias("segment")) for c in segments]
    rows = rows.select("model_name", "snapshot_date", "bin", "scored", "n_edges", F.inline(F.array(*pairs)))

    group = ["model_name", "segment_column", "segment"]
    counts = rows.groupBy(*group, "snapshot_date").agg(
        F.count_if("scored").alias("scores"), F.max("n_edges").alias("n_edges"),
        *[F.count_if(F.col("bin") == i).alias(f"bin_{i}") for i in range(bins)],
    )
    in_baseline = in_months("snapshot_date", month_spine(*window))
    baseline = lambda c: F.sum(F.when(in_baseline, F.col(c)).otherwise(0)).over(Window.partitionBy(*group))
    counts = counts.withColumns({f"base_{c}": baseline(c) for c in ["scores", *[f"bin_{i}" for i in range(bins)]]})

    def term(i: int) -> Column:
        now, before = F.try_divide(f"bin_{i}", "scores"), F.try_divide(f"base_bin_{i}", "base_scores")
        now, before = (F.when(share == 0, F.lit(floor)).otherwise(share) for share in (now, before))
        return F.when(F.col("n_edges") - 1 > i, (now - before) * F.log(now / before)).otherwise(F.lit(0.0))

    psi = F.when((F.col("scores") > 0) & (F.col("base_scores") > 0), sum((term(i) for i in range(bins)), F.lit(0.0)))
    return counts.select(*group, "snapshot_date", "scores", psi.alias("psi"))


def hard_label_auc_by_month(scores: DataFrame, labels: DataFrame, lag_months: int = credit.LABEL_LAG_MONTHS) -> DataFrame:
    """AUC of hard predictions (score > 0.5) per model and cohort with at least one pair."""
    pairs = join_outcomes(scores, labels, lag_months)
    out = metrics.hard_label_auc(pairs, "label", "model_predictions", credit.THRESHOLD, MODEL_KEYS)
    return out.select("model_name", "snapshot_date", F.col("n").alias("pairs"), "hard_auc")


def score_summary(scores: DataFrame) -> DataFrame:
    """Rows, missing scores, customers, mean score and share flagged per model and cohort."""
    per_customer = scores.groupBy(*MODEL_KEYS, "Customer_ID").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("model_predictions").isNull()).alias("_nulls"),
        F.sum("model_predictions").alias("_sum"),
        F.count("model_predictions").alias("_n"),
        F.count_if(F.col("model_predictions") >= credit.THRESHOLD).alias("_flag"),
    )
    out = per_customer.groupBy(*MODEL_KEYS).agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_nulls").cast("bigint").alias("null_scores"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("_sum").alias("_sum"),
        F.sum("_n").alias("_n"),
        F.sum("_flag").alias("_flag"),
    )
    return out.select(
        "model_name", "snapshot_date", "rows", "null_scores", "customers",
        F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("mean_score"),
        F.when(F.col("_n") > 0, F.col("_flag") / F.col("_n")).alias("flagged_share"),
    )


def unscored(features: DataFrame, scores: DataFrame, models: Sequence[str], months: Sequence[dt.date]) -> DataFrame:
    """Distinct (model, customer, month) of feature rows in ``months`` without a committed score."""
    apps = features.where(in_months("snapshot_date", list(months))).select("Customer_ID", "snapshot_date").distinct()
    wanted = apps.select("Customer_ID", "snapshot_date", F.explode(F.array(*[F.lit(m) for m in models])).alias("model_name"))
    done = scored(scores).select("model_name", "Customer_ID", "snapshot_date").distinct()
    return wanted.join(done, ["model_name", "Customer_ID", "snapshot_date"], "left_anti").select(
        "model_name", "Customer_ID", "snapshot_date"
    )
