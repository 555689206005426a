WITH
toks AS (
  SELECT row_number() OVER () AS rid,
         unnest(list_transform(string_split(replace(Type_of_Loan, ', and ', ', '), ', '),
                               lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS token
  FROM customer_financials WHERE Type_of_Loan IS NOT NULL
)
SELECT token, count(*) AS occurrences, count(DISTINCT rid) AS rows_with_token,
       token IN ('Auto Loan', 'Credit-Builder Loan', 'Debt Consolidation Loan', 'Home Equity Loan', 'Mortgage Loan',
                 'Not Specified', 'Payday Loan', 'Personal Loan', 'Student Loan') AS is_standard
FROM toks WHERE token <> '' GROUP BY token
