"""Properties checked against brute force on small invented rows (odd values included)."""

import datetime as dt
import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskmart.operators import metrics
from riskmart.operators.quantiles import LINEAR, LOWER_RANK, exact_quantiles
from riskmart.operators.splits import class_quotas, stratified_split


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=60))
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([("g", None if v is None else float(v)) for v in values], "g string, x double")
    clean = sorted(v for v in values if v is not None)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    got = exact_quantiles(df, "x", probs, ["g"], method=LINEAR, buckets=4, final_rows=3).orderBy("prob").collect()
    if not clean:
        assert got == []
        return
    want = np.quantile(np.array(clean, dtype=float), probs, method="linear")
    assert np.allclose([r.quantile for r in got], want, rtol=1e-12, atol=1e-9)
    low = exact_quantiles(df, "x", [0.25, 0.75], ["g"], method=LOWER_RANK, buckets=4, final_rows=3).orderBy("prob").collect()
    n = len(clean)
    assert [r.quantile for r in low] == [clean[max(int(np.ceil(p * n)), 1) - 1] for p in (0.25, 0.75)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 20)), min_size=2, max_size=40))
def test_auc_matches_pair_count(spark, rows):
    df = spark.createDataFrame([(lab, s / 20.0) for lab, s in rows], "label int, score double")
    got = metrics.roc_auc(df, "label", "score", buckets=3).first()
    pos = [s for lab, s in rows if lab == 1]
    neg = [s for lab, s in rows if lab == 0]
    if not pos or not neg:
        assert got.roc_auc is None
        return
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg))
    assert abs(got.roc_auc - wins / (len(pos) * len(neg))) < 1e-12
    approx = metrics.approx_roc_auc(df, "label", "score").first().roc_auc
    assert abs(approx - got.roc_auc) <= 0.005 * got.roc_auc + 1e-12


def test_split_is_stratified_disjoint_and_stable(spark):
    rows = [(f"C{i % 37}", dt.date(2023, 1 + i % 12, 1), i % 5 == 0, float(i % 7)) for i in range(400)]
    rows += rows[:10]  # exact repeats
    df = spark.createDataFrame(rows, "Customer_ID string, snapshot_date date, bad boolean, x double")
    df = df.withColumn("label", df.bad.cast("int")).drop("bad")
    cols = ["Customer_ID", "snapshot_date", "x", "label"]
    a = stratified_split(df, "label", cols, 0.2, 55, folds=5)
    b = stratified_split(df.repartition(7), "label", cols, 0.2, 55, folds=5)
    def key(r):
        return (r.Customer_ID, r.snapshot_date, r.x, r.label, r.split, r.fold)

    assert sorted(map(key, a.collect())) == sorted(map(key, b.collect()))
    counts = {(r.split, r.label): r["count"] for r in a.groupBy("split", "label").count().collect()}
    n, pos = len(rows), sum(1 for r in rows if r[2])
    quota = class_quotas({1: pos, 0: n - pos}, 0.2)
    assert counts[("test", 1)] == quota[1] and counts[("test", 0)] == quota[0]
    assert counts[("test", 1)] + counts[("test", 0)] == int(np.ceil(0.2 * n))
    folds = {r.fold: r["count"] for r in a.where("split = 'train'").groupBy("fold").count().collect()}
    assert max(folds.values()) - min(folds.values()) <= 2


def test_psi_of_identical_distributions_is_zero(spark):
    vals = [float(v % 13) for v in range(200)]
    b = spark.createDataFrame([("m", v) for v in vals], "g string, x double")
    c = spark.createDataFrame([("m", 1, v) for v in vals], "g string, p int, x double")
    assert abs(metrics.psi(b, c, "x", ["g"], ["p"]).first().psi) < 1e-12


@pytest.mark.parametrize("share,sizes", [(0.2, {1: 65, 0: 364}), (0.2, {1: 1, 0: 4}), (0.5, {1: 3, 0: 3})])
def test_quotas_total_and_ratio(share, sizes):
    q = class_quotas(sizes, share)
    n = sum(sizes.values())
    assert sum(q.values()) == int(np.ceil(share * n - 1e-9))
    for k in sizes:
        assert abs(q[k] - share * sizes[k]) <= 1
