WITH
-- @include _financials
SELECT COLUMNS(lambda c: NOT starts_with(c, 'raw_')) FROM silver_fin
