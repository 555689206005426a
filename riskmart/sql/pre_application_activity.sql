WITH
-- @include _ledger
,
-- @include _clickstream
,
flagged AS (
  SELECT l.loan_start_date,
         EXISTS (SELECT 1 FROM silver_click c WHERE c.Customer_ID = l.Customer_ID AND c.snapshot_date < l.loan_start_date) AS active
  FROM loans l
)
SELECT loan_start_date, count(*) AS loans, count(*) FILTER (WHERE active) AS loans_with_activity,
       count(*) FILTER (WHERE active) / count(*) AS share
FROM flagged GROUP BY 1
