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
labels_per_customer AS (SELECT Customer_ID, count(*) AS n FROM label_store GROUP BY 1)
SELECT snapshot_date, count(*) AS feature_rows, count(l.n) AS labelled_rows, count(*) - count(l.n) AS unlabelled_rows,
       CAST(sum(coalesce(l.n, 1)) AS BIGINT) AS joined_rows
FROM feature_store f LEFT JOIN labels_per_customer l ON f.Customer_ID = l.Customer_ID GROUP BY 1
