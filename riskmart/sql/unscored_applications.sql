WITH
-- @include _ledger
,
-- @include _financials
,
-- @include _gold_financials
,
-- @include _attributes
,
-- @include _clickstream
,
-- @include _feature_store
,
apps AS (
  SELECT DISTINCT Customer_ID, snapshot_date FROM feature_store
  WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-01-01' AND day(snapshot_date) = 1
),
models AS (SELECT * FROM (VALUES ('risk_gbt_2024_09_01'), ('risk_logit_2024_09_01'), ('risk_gbt_2025_02_01')) t(model_name))
SELECT m.model_name, a.Customer_ID, a.snapshot_date FROM apps a, models m
WHERE NOT EXISTS (
  SELECT 1 FROM score_log s WHERE s.model_name = m.model_name AND s.Customer_ID = a.Customer_ID
     AND s.snapshot_date = a.snapshot_date AND s.model_predictions IS NOT NULL)
