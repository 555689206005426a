-- Silver clickstream, the loan dimension with customers from loan ids, and per-customer
-- behaviour over every (activity row, later-starting loan) pair.
silver_click AS (
  SELECT DISTINCT fe_1, fe_2, fe_3, fe_4, fe_5, fe_6, fe_7, fe_8, fe_9, fe_10, fe_11, fe_12, fe_13, fe_14, fe_15, fe_16, fe_17, fe_18, fe_19, fe_20, Customer_ID, snapshot_date FROM clickstream WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
),
loan_dim AS (
  SELECT DISTINCT loan_id, loan_start_date FROM landed_ledger
),
loans AS (
  SELECT regexp_replace(loan_id, '(?s)_\d{4}_\d{2}_\d{2}.*$', '') AS Customer_ID, loan_start_date FROM loan_dim
),
click_pairs AS (
  SELECT c.*, l.loan_start_date FROM silver_click c JOIN loans l
    ON c.Customer_ID = l.Customer_ID AND l.loan_start_date > c.snapshot_date
),
gold_click AS (
  SELECT Customer_ID,
         avg(fe_1) AS fe_1_mean,
         avg(fe_2) AS fe_2_mean,
         avg(fe_3) AS fe_3_mean,
         avg(fe_4) AS fe_4_mean,
         avg(fe_5) AS fe_5_mean,
         avg(fe_6) AS fe_6_mean,
         avg(fe_7) AS fe_7_mean,
         avg(fe_8) AS fe_8_mean,
         avg(fe_9) AS fe_9_mean,
         avg(fe_10) AS fe_10_mean,
         avg(fe_11) AS fe_11_mean,
         avg(fe_12) AS fe_12_mean,
         avg(fe_13) AS fe_13_mean,
         avg(fe_14) AS fe_14_mean,
         avg(fe_15) AS fe_15_mean,
         avg(fe_16) AS fe_16_mean,
         avg(fe_17) AS fe_17_mean,
         avg(fe_18) AS fe_18_mean,
         avg(fe_19) AS fe_19_mean,
         avg(fe_20) AS fe_20_mean,
         count(*) AS clickstream_days
  FROM click_pairs GROUP BY Customer_ID
)
