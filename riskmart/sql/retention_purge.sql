WITH expired AS (
  SELECT lower(trim(Customer_ID)) AS customer
  FROM main.loan_ledger
  WHERE Customer_ID IS NOT NULL
  GROUP BY 1
  HAVING coalesce(max(snapshot_date) < DATE '2024-01-01', true)
),
loan_ledger AS (
  SELECT l.* FROM main.loan_ledger l ANTI JOIN expired e ON lower(trim(l.Customer_ID)) = e.customer
),
clickstream AS (
  SELECT c.* FROM main.clickstream c ANTI JOIN expired e ON lower(trim(c.Customer_ID)) = e.customer
),
customer_attributes AS (
  SELECT a.* FROM main.customer_attributes a ANTI JOIN expired e ON lower(trim(a.Customer_ID)) = e.customer
),
customer_financials AS (
  SELECT f.* FROM main.customer_financials f ANTI JOIN expired e ON lower(trim(f.Customer_ID)) = e.customer
),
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
SELECT * FROM feature_store
