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
SELECT 'fe_1_mean' AS column_name, avg(CAST(fe_1_mean AS DOUBLE)) AS value, count(fe_1_mean) AS non_null FROM fit_rows WHERE has_clickstream = 1
UNION ALL
SELECT 'fe_2_mean' AS column_name, avg(CAST(fe_2_mean AS DOUBLE)) AS value, count(fe_2_mean) AS non_null FROM fit_rows WHERE has_clickstream = 1
UNION ALL
SELECT 'fe_3_mean' AS column_name, avg(CAST(fe_3_mean AS DOUBLE)) AS value, count(fe_3_mean) AS non_null FROM fit_rows WHERE has_clickstream = 1
UNION ALL
SELECT 'fe_4_mean' AS column_name, avg(CAST(fe_4_mean AS DOUBLE)) AS value, count(fe_4_mean) AS non_null FROM fit_rows WHERE has_clickstream = 1
UNION ALL
SELECT 'fe_5_mean' AS column_name, avg(CAST(fe_5_mean AS DOUBLE)) AS value, count(fe_5_mean) AS non_null FROM fit_rows WHERE has_clickstream = 1
UNION ALL
SELECT 'fe_6_mean' AS column_name, avg(CAST(fe_6_mean AS DOUBLE)) AS value, count(fe_6_mean) AS non_null FROM fit_rows WHERE has_clickstream = 1
UNION ALL
SELECT 'fe_7_mean' AS column_name, avg(CAST(fe_7_mean AS DOUBLE)) AS value, count(fe_7_mean) AS non_null FROM fit_rows WHERE has_clickstream = 1
UNION ALL
SELECT 'fe_8_mean' AS column_name, avg(CAST(fe_8_mean AS DOUBLE)) AS value, count(fe_8_mean) AS non_null FROM fit_rows WHERE has_clickstream = 1
UNION ALL
SELECT 'fe_9_mean' AS column_name, avg(CAST(fe_9_mean AS DOUBLE)) AS value, count(fe_9_mean) AS non_null FROM fit_rows WHERE has_clickstream = 1
UNION ALL
SELECT 'fe_10_mean' AS column_name, avg(CAST(fe_10_mean AS DOUBLE)) AS value, count(fe_10_mean) AS non_null FROM fit_rows WHERE has_clickstream = 1
UNION ALL
SELECT 'fe_11_mean' AS column_name, avg(CAST(fe_11_mean AS DOUBLE)) AS value, count(fe_11_mean) AS non_null FROM fit_rows WHERE has_clickstream = 1
UNION ALL
SELECT 'fe_12_mean' AS column_name, avg(CAST(fe_12_mean AS DOUBLE)) AS value, count(fe_12_mean) AS non_null FROM fit_rows WHERE has_clickstream = 1
UNION ALL
SELECT 'fe_13_mean' AS column_name, avg(CAST(fe_13_mean AS DOUBLE)) AS value, count(fe_13_mean) AS non_null FROM fit_rows WHERE has_clickstream = 1
UNION ALL
SELECT 'fe_14_mean' AS column_name, avg(CAST(fe_14_mean AS DOUBLE)) AS value, count(fe_14_mean) AS non_null FROM fit_rows WHERE has_clickstream = 1
UNION ALL
SELECT 'fe_15_mean' AS column_name, avg(CAST(fe_15_mean AS DOUBLE)) AS value, count(fe_15_mean) AS non_null FROM fit_rows WHERE has_clickstream = 1
UNION ALL
SELECT 'fe_16_mean' AS column_name, avg(CAST(fe_16_mean AS DOUBLE)) AS value, count(fe_16_mean) AS non_null FROM fit_rows WHERE has_clickstream = 1
UNION ALL
SELECT 'fe_17_mean' AS column_name, avg(CAST(fe_17_mean AS DOUBLE)) AS value, count(fe_17_mean) AS non_null FROM fit_rows WHERE has_clickstream = 1
UNION ALL
SELECT 'fe_18_mean' AS column_name, avg(CAST(fe_18_mean AS DOUBLE)) AS value, count(fe_18_mean) AS non_null FROM fit_rows WHERE has_clickstream = 1
UNION ALL
SELECT 'fe_19_mean' AS column_name, avg(CAST(fe_19_mean AS DOUBLE)) AS value, count(fe_19_mean) AS non_null FROM fit_rows WHERE has_clickstream = 1
UNION ALL
SELECT 'fe_20_mean' AS column_name, avg(CAST(fe_20_mean AS DOUBLE)) AS value, count(fe_20_mean) AS non_null FROM fit_rows WHERE has_clickstream = 1
