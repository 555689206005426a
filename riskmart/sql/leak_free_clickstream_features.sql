WITH
-- @include _ledger
,
-- @include _clickstream
,
loan_counts AS (SELECT Customer_ID, loan_start_date, count(*) AS n FROM loans GROUP BY ALL),
per_loan AS (
  SELECT c.*, l.loan_start_date, l.n FROM silver_click c JOIN loan_counts l
    ON c.Customer_ID = l.Customer_ID AND c.snapshot_date < l.loan_start_date
)
SELECT Customer_ID, loan_start_date,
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
       CAST(count(*) * max(n) AS BIGINT) AS clickstream_days
FROM per_loan GROUP BY Customer_ID, loan_start_date
