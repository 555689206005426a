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
,
cats AS (SELECT DISTINCT * FROM (SELECT 'Occupation' AS column_name, CAST(Occupation AS VARCHAR) AS category FROM fit_rows
  UNION ALL
  SELECT 'Credit_Mix' AS column_name, CAST(Credit_Mix AS VARCHAR) AS category FROM fit_rows
  UNION ALL
  SELECT 'Payment_of_Min_Amount' AS column_name, CAST(Payment_of_Min_Amount AS VARCHAR) AS category FROM fit_rows
  UNION ALL
  SELECT 'Spending_Behaviour' AS column_name, CAST(Spending_Behaviour AS VARCHAR) AS category FROM fit_rows
  UNION ALL
  SELECT 'Payments_Size' AS column_name, CAST(Payments_Size AS VARCHAR) AS category FROM fit_rows)),
ordered AS (
  SELECT column_name, category,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY category IS NULL, category COLLATE "C") - 1 AS INTEGER) AS position
  FROM cats
)
SELECT column_name, category, position,
       column_name || '_' || coalesce(category, 'nan') AS output_column, position = 0 AS dropped
FROM ordered
