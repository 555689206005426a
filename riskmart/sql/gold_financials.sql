WITH
-- @include _financials
,
-- @include _gold_financials
SELECT * FROM gold_fin
