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
fit_rows AS (
  SELECT f.*, year(f.snapshot_date) AS snapshot_year, month(f.snapshot_date) AS snapshot_month,
         quarter(f.snapshot_date) AS snapshot_quarter, l.label
  FROM feature_store f JOIN label_store l ON f.Customer_ID = l.Customer_ID
  WHERE f.snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-03-01'
)
SELECT 'Num_Bank_Accounts' AS column_name, 'mean' AS statistic, avg(CAST(Num_Bank_Accounts AS DOUBLE)) AS value, count(Num_Bank_Accounts) AS non_null FROM fit_rows
UNION ALL
SELECT 'Num_Credit_Card' AS column_name, 'mean' AS statistic, avg(CAST(Num_Credit_Card AS DOUBLE)) AS value, count(Num_Credit_Card) AS non_null FROM fit_rows
UNION ALL
SELECT 'Num_of_Loan' AS column_name, 'mean' AS statistic, avg(CAST(Num_of_Loan AS DOUBLE)) AS value, count(Num_of_Loan) AS non_null FROM fit_rows
UNION ALL
SELECT 'Num_of_Delayed_Payment' AS column_name, 'mean' AS statistic, avg(CAST(Num_of_Delayed_Payment AS DOUBLE)) AS value, count(Num_of_Delayed_Payment) AS non_null FROM fit_rows
UNION ALL
SELECT 'Age' AS column_name, 'mean' AS statistic, avg(CAST(Age AS DOUBLE)) AS value, count(Age) AS non_null FROM fit_rows
UNION ALL
SELECT 'Delay_from_due_date', 'median', median(CAST(Delay_from_due_date AS DOUBLE)), count(Delay_from_due_date) FROM fit_rows
UNION ALL
SELECT 'Num_Credit_Inquiries', 'median', median(CAST(Num_Credit_Inquiries AS DOUBLE)), count(Num_Credit_Inquiries) FROM fit_rows
UNION ALL
SELECT 'Monthly_Balance', 'median', median(CAST(Monthly_Balance AS DOUBLE)), count(Monthly_Balance) FROM fit_rows
UNION ALL
SELECT 'Interest_Rate', 'median', median(CAST(Interest_Rate AS DOUBLE)), count(Interest_Rate) FROM fit_rows
