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
SELECT snapshot_date, count(*) AS rows, count(DISTINCT Customer_ID) AS customers FROM feature_store GROUP BY 1 ORDER BY 1
