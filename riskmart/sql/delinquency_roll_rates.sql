WITH
-- @include _ledger
,
last_landed AS (
  SELECT loan_id, snapshot_date, max(loaded_at) AS loaded_at FROM landed_ledger GROUP BY ALL
),
arrears AS (
  SELECT a.loan_id, a.snapshot_date, a.dpd, l.loaded_at
  FROM (SELECT *, row_number() OVER () AS i FROM ledger_arrears) a
  JOIN (SELECT loaded_at, row_number() OVER () AS i FROM landed_ledger) l USING (i)
),
states AS (
  SELECT DISTINCT loan_id, snapshot_date,
         CASE WHEN dpd IS NULL THEN 'unknown' WHEN dpd = 0 THEN 'current' WHEN dpd < 30 THEN '1-29'
              WHEN dpd < 60 THEN '30-59' WHEN dpd < 90 THEN '60-89' ELSE '90+' END AS bucket
  FROM arrears JOIN last_landed USING (loan_id, snapshot_date, loaded_at)
),
moves AS (
  SELECT a.snapshot_date, a.bucket AS from_bucket, coalesce(b.bucket, 'none') AS to_bucket
  FROM states a LEFT JOIN states b ON a.loan_id = b.loan_id AND b.snapshot_date = a.snapshot_date + INTERVAL 1 MONTH
)
SELECT snapshot_date, from_bucket, to_bucket, count(*) AS loans,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, from_bucket) AS share
FROM moves GROUP BY 1, 2, 3
