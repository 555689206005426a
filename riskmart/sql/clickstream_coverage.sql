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
SELECT snapshot_date,
       nullif(count(*) FILTER (WHERE has_clickstream = 0), 0) AS without_clickstream,
       nullif(count(*) FILTER (WHERE has_clickstream = 1), 0) AS with_clickstream
FROM feature_store GROUP BY 1
