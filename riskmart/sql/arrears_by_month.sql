WITH
-- @include _ledger
SELECT snapshot_date,
       CASE WHEN dpd IS NULL THEN 'unknown' WHEN dpd = 0 THEN 'current' WHEN dpd < 30 THEN '1-29'
            WHEN dpd < 60 THEN '30-59' WHEN dpd < 90 THEN '60-89' ELSE '90+' END AS bucket,
       count(*) AS rows, sum(CAST(overdue_amt AS DOUBLE)) AS overdue
FROM ledger_arrears GROUP BY 1, 2
