WITH
landed AS (SELECT * FROM clickstream WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1),
distinct_rows AS (SELECT DISTINCT fe_1, fe_2, fe_3, fe_4, fe_5, fe_6, fe_7, fe_8, fe_9, fe_10, fe_11, fe_12, fe_13, fe_14, fe_15, fe_16, fe_17, fe_18, fe_19, fe_20, Customer_ID, snapshot_date FROM landed),
per_customer AS (SELECT snapshot_date, Customer_ID, count(*) AS k FROM distinct_rows GROUP BY 1, 2),
totals AS (SELECT snapshot_date, count(*) AS rows FROM landed GROUP BY 1)
SELECT t.snapshot_date, t.rows, sum(p.k) AS distinct_rows, t.rows - sum(p.k) AS repeated_rows,
       count(*) AS customers, count(*) FILTER (WHERE p.k >= 2) AS multi_row_customers
FROM totals t JOIN per_customer p ON t.snapshot_date = p.snapshot_date GROUP BY t.snapshot_date, t.rows
