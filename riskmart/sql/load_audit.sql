-- Rows per feed and snapshot month as landed, with each feed's column count.
SELECT 'loan_ledger' AS feed_name, snapshot_date, count(*) AS row_count, 12 AS column_count FROM loan_ledger
WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-11-01' AND day(snapshot_date) = 1 GROUP BY snapshot_date
UNION ALL
SELECT 'clickstream', snapshot_date, count(*), 23 FROM clickstream
WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1 GROUP BY snapshot_date
UNION ALL
SELECT 'customer_attributes', snapshot_date, count(*), 6 FROM customer_attributes GROUP BY snapshot_date
UNION ALL
SELECT 'customer_financials', snapshot_date, count(*), 22 FROM customer_financials GROUP BY snapshot_date
