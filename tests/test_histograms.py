"""Edges, histograms and score ranges against plain NumPy."""

import numpy as np
from pyspark.sql import functions as F

from riskmart.operators import histograms, metrics


def test_edges_and_counts_of_many_columns(spark):
    rng = np.random.default_rng(5)
    n = 30_000  # more than the sketch keeps exactly
    columns = {
        "smooth": rng.normal(size=n),
        "tied": rng.integers(0, 4, n).astype(float),
        "heavy": np.where(rng.random(n) < 0.95, 0.0, rng.normal(size=n)),
        "constant": np.full(n, 7.0),
        "partly": np.where(rng.random(n) < 0.3, np.nan, rng.exponential(size=n)),
        "missing": np.full(n, np.nan),
    }
    rows = zip(*[v.tolist() for v in columns.values()], (i % 2 for i in range(n)))
    df = spark.createDataFrame(list(rows), ", ".join(f"{c} double" for c in columns) + ", part int")
    edges = histograms.quantile_edges(df, list(columns))
    counts = {(r.feature, r.part): r for r in histograms.bin_counts(df, edges, ["part"]).collect()}
    for name, values in columns.items():
        known = values[~np.isnan(values)]
        want = np.unique(np.quantile(known, np.linspace(0, 1, 11))) if len(known) else []
        assert np.allclose(edges[name], want, rtol=1e-12), name
        for part in (0, 1):
            own = values[part::2]
            own = own[~np.isnan(own)]
            got = counts[name, part]
            assert got.values == len(own)
            inner = edges[name][1:-1]
            assert got.counts == np.bincount(np.searchsorted(inner, own, side="right"), minlength=len(inner) + 1).tolist()


def test_no_rows_have_no_edges(spark):
    df = spark.createDataFrame([], "a double, part int")
    edges = histograms.quantile_edges(df, ["a"])
    assert edges == {"a": []}
    assert histograms.bin_counts(df, edges, ["part"]).count() == 0


def test_close_scores_spread_over_many_ranges(spark):
    df = spark.range(20_000).select(
        (F.rand(3) * 0.0009 + 0.00005).alias("score"), (F.rand(4) < 0.3).cast("int").alias("label")
    ).withColumn("score", F.when(F.col("label") == 1, F.col("score") * 1.2).otherwise(F.col("score")))
    df = spark.createDataFrame(df.collect(), df.schema)
    edges = df.agg(F.percentile_approx("score", [i / 64 for i in range(1, 64)], 640)).first()[0]
    sizes = [r["count"] for r in df.groupBy(metrics._bucket(F.col("score"), F.lit(edges), 64)).count().collect()]
    assert len(sizes) == 64 and max(sizes) < 2 * 20_000 / 64

    rows = df.toPandas().sort_values("score")
    rank = rows.score.rank()
    pos = int(rows.label.sum())
    want = (rank[rows.label == 1].sum() - pos * (pos + 1) / 2) / (pos * (len(rows) - pos))
    assert abs(metrics.roc_auc(df, "label", "score").first().roc_auc - want) < 1e-12
    assert abs(metrics.approx_roc_auc(df, "label", "score").first().roc_auc - want) < 0.0012
