WITH
-- @include _ledger
,
-- @include _clickstream
SELECT * FROM gold_click
