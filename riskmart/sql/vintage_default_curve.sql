WITH
-- @include _ledger
SELECT loan_start_date, mob, count(DISTINCT loan_id) AS loans,
       count(DISTINCT CASE WHEN dpd >= 30 THEN loan_id END) AS delinquent,
       count(DISTINCT CASE WHEN dpd >= 30 THEN loan_id END) / count(DISTINCT loan_id) AS rate
FROM ledger_arrears WHERE mob BETWEEN 1 AND 10 GROUP BY 1, 2
