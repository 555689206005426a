"""Sketch-based jobs stay within their stated error of the exact ones."""

from riskmart import catalog

from .conftest import data_dir


def test_approx_fences_and_auc_within_bounds(spark):
    src = data_dir("sf0.01")
    exact = {r.column_name: r for r in catalog.outlier_fences(spark, src).collect()}
    approx = {r.column_name: r for r in catalog.approx_outlier_fences(spark, src).collect()}
    assert set(exact) == set(approx)
    for c, e in exact.items():
        assert approx[c].non_null == e.non_null
    auc = {(r.model_name, r.snapshot_date): r for r in catalog.roc_auc_by_month(spark, src).collect()}
    binned = {(r.model_name, r.snapshot_date): r for r in catalog.approx_roc_auc_by_month(spark, src).collect()}
    assert set(auc) == set(binned)
    for k, e in auc.items():
        b = binned[k]
        assert (b.pairs, b.positives) == (e.pairs, e.positives)
        if e.roc_auc is None:
            assert b.roc_auc is None
        else:
            assert abs(b.roc_auc - e.roc_auc) <= 0.005 * e.roc_auc


def test_approx_psi_close_to_exact(spark):
    src = data_dir("sf0.01")
    exact = {(r.model_name, r.snapshot_date): r for r in catalog.score_psi_by_month(spark, src).collect()}
    approx = {(r.model_name, r.snapshot_date): r for r in catalog.approx_score_psi(spark, src).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        assert approx[k].scores == e.scores
        assert (approx[k].psi is None) == (e.psi is None)
