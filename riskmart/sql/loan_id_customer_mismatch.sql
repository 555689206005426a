WITH
-- @include _ledger
,
ids AS (
  SELECT loan_id, Customer_ID, loan_start_date, count(*) AS rows,
         regexp_replace(loan_id, '(?s)_\d{4}_\d{2}_\d{2}.*$', '') AS derived_customer,
         regexp_matches(loan_id, '_\d{4}_\d{2}_\d{2}') AS has_date_suffix,
         regexp_matches(loan_id, '_\d{4}_\d{2}_\d{2}')
           AND regexp_extract(loan_id, '(_\d{4}_\d{2}_\d{2})', 1) = '_' || strftime(loan_start_date, '%Y_%m_%d') AS suffix_matches_start
  FROM landed_ledger GROUP BY loan_id, Customer_ID, loan_start_date
)
SELECT loan_id, Customer_ID, loan_start_date, derived_customer, has_date_suffix, suffix_matches_start, rows
FROM ids WHERE NOT has_date_suffix OR NOT suffix_matches_start OR derived_customer <> Customer_ID
