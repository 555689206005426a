WITH
-- @include _ledger
,
-- @include _scores
,
-- @include _auc
,
-- @include _psi
SELECT p.snapshot_date, p.model_name, b.roc_auc, b.f2_score, p.psi,
       CASE WHEN p.psi IS NULL THEN NULL WHEN p.psi >= 0.2 THEN 'significant' WHEN p.psi >= 0.1 THEN 'moderate' ELSE 'stable' END AS psi_band,
       CASE WHEN b.f2_score IS NULL THEN NULL ELSE b.f2_score < 0.7907 END AS f2_below_baseline
FROM score_psi p LEFT JOIN by_month b USING (model_name, snapshot_date)
WHERE p.model_name = 'risk_gbt_2024_09_01' AND p.snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-01-01'
  AND day(p.snapshot_date) = 1
ORDER BY p.snapshot_date
