WITH
-- @include _ledger
,
-- @include _scores
,
-- @include _auc
,
-- @include _psi
SELECT p.snapshot_date, p.model_name, b.roc_auc, b.f2_score, p.psi
FROM score_psi p LEFT JOIN by_month b USING (model_name, snapshot_date)
WHERE p.model_name = 'risk_gbt_2024_09_01' AND p.snapshot_date = DATE '2024-06-01'
