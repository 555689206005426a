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
  SELECT f.*, l.label FROM feature_store f JOIN label_store l ON f.Customer_ID = l.Customer_ID
  WHERE f.snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-03-01'
),
-- Missing numbers are NaN here, as UNPIVOT leaves NULL out.
typed AS (
  SELECT label,
         coalesce(CAST(Age AS DOUBLE), 'nan') AS Age,
         coalesce(CAST(Annual_Income AS DOUBLE), 'nan') AS Annual_Income,
         coalesce(CAST(Monthly_Inhand_Salary AS DOUBLE), 'nan') AS Monthly_Inhand_Salary,
         coalesce(CAST(Num_Bank_Accounts AS DOUBLE), 'nan') AS Num_Bank_Accounts,
         coalesce(CAST(Num_Credit_Card AS DOUBLE), 'nan') AS Num_Credit_Card,
         coalesce(CAST(Interest_Rate AS DOUBLE), 'nan') AS Interest_Rate,
         coalesce(CAST(Num_of_Loan AS DOUBLE), 'nan') AS Num_of_Loan,
         coalesce(CAST(Delay_from_due_date AS DOUBLE), 'nan') AS Delay_from_due_date,
         coalesce(CAST(Num_of_Delayed_Payment AS DOUBLE), 'nan') AS Num_of_Delayed_Payment,
         coalesce(CAST(Changed_Credit_Limit AS DOUBLE), 'nan') AS Changed_Credit_Limit,
         coalesce(CAST(Num_Credit_Inquiries AS DOUBLE), 'nan') AS Num_Credit_Inquiries,
         coalesce(CAST(Outstanding_Debt AS DOUBLE), 'nan') AS Outstanding_Debt,
         coalesce(CAST(Credit_Utilization_Ratio AS DOUBLE), 'nan') AS Credit_Utilization_Ratio,
         coalesce(CAST(Total_EMI_per_month AS DOUBLE), 'nan') AS Total_EMI_per_month,
         coalesce(CAST(Amount_invested_monthly AS DOUBLE), 'nan') AS Amount_invested_monthly,
         coalesce(CAST(Monthly_Balance AS DOUBLE), 'nan') AS Monthly_Balance,
         coalesce(CAST(Credit_History_Age_Years AS DOUBLE), 'nan') AS Credit_History_Age_Years,
         coalesce(CAST(Loan_Auto_Loan AS DOUBLE), 'nan') AS Loan_Auto_Loan,
         coalesce(CAST(Loan_Credit_Builder_Loan AS DOUBLE), 'nan') AS Loan_Credit_Builder_Loan,
         coalesce(CAST(Loan_Debt_Consolidation_Loan AS DOUBLE), 'nan') AS Loan_Debt_Consolidation_Loan,
         coalesce(CAST(Loan_Home_Equity_Loan AS DOUBLE), 'nan') AS Loan_Home_Equity_Loan,
         coalesce(CAST(Loan_Mortgage_Loan AS DOUBLE), 'nan') AS Loan_Mortgage_Loan,
         coalesce(CAST(Loan_Not_Specified AS DOUBLE), 'nan') AS Loan_Not_Specified,
         coalesce(CAST(Loan_Payday_Loan AS DOUBLE), 'nan') AS Loan_Payday_Loan,
         coalesce(CAST(Loan_Personal_Loan AS DOUBLE), 'nan') AS Loan_Personal_Loan,
         coalesce(CAST(Loan_Student_Loan AS DOUBLE), 'nan') AS Loan_Student_Loan,
         coalesce(CAST(months12_to_annual_income_ratio AS DOUBLE), 'nan') AS months12_to_annual_income_ratio,
         coalesce(CAST(EMI_to_Salary_Ratio AS DOUBLE), 'nan') AS EMI_to_Salary_Ratio,
         coalesce(CAST(Debt_to_Income AS DOUBLE), 'nan') AS Debt_to_Income,
         coalesce(CAST(Disposable_Income AS DOUBLE), 'nan') AS Disposable_Income,
         coalesce(CAST(fe_1_mean AS DOUBLE), 'nan') AS fe_1_mean,
         coalesce(CAST(fe_2_mean AS DOUBLE), 'nan') AS fe_2_mean,
         coalesce(CAST(fe_3_mean AS DOUBLE), 'nan') AS fe_3_mean,
         coalesce(CAST(fe_4_mean AS DOUBLE), 'nan') AS fe_4_mean,
         coalesce(CAST(fe_5_mean AS DOUBLE), 'nan') AS fe_5_mean,
         coalesce(CAST(fe_6_mean AS DOUBLE), 'nan') AS fe_6_mean,
         coalesce(CAST(fe_7_mean AS DOUBLE), 'nan') AS fe_7_mean,
         coalesce(CAST(fe_8_mean AS DOUBLE), 'nan') AS fe_8_mean,
         coalesce(CAST(fe_9_mean AS DOUBLE), 'nan') AS fe_9_mean,
         coalesce(CAST(fe_10_mean AS DOUBLE), 'nan') AS fe_10_mean,
         coalesce(CAST(fe_11_mean AS DOUBLE), 'nan') AS fe_11_mean,
         coalesce(CAST(fe_12_mean AS DOUBLE), 'nan') AS fe_12_mean,
         coalesce(CAST(fe_13_mean AS DOUBLE), 'nan') AS fe_13_mean,
         coalesce(CAST(fe_14_mean AS DOUBLE), 'nan') AS fe_14_mean,
         coalesce(CAST(fe_15_mean AS DOUBLE), 'nan') AS fe_15_mean,
         coalesce(CAST(fe_16_mean AS DOUBLE), 'nan') AS fe_16_mean,
         coalesce(CAST(fe_17_mean AS DOUBLE), 'nan') AS fe_17_mean,
         coalesce(CAST(fe_18_mean AS DOUBLE), 'nan') AS fe_18_mean,
         coalesce(CAST(fe_19_mean AS DOUBLE), 'nan') AS fe_19_mean,
         coalesce(CAST(fe_20_mean AS DOUBLE), 'nan') AS fe_20_mean,
         coalesce(CAST(clickstream_days AS DOUBLE), 'nan') AS clickstream_days
  FROM fit_rows
),
stacked AS (UNPIVOT typed ON COLUMNS(* EXCLUDE label) INTO NAME feature VALUE x),
edges AS (
  SELECT feature, list_sort(list_distinct(quantile_cont(x, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e
  FROM stacked WHERE NOT isnan(x) GROUP BY 1
),
categories AS (
  SELECT 'Occupation' AS feature, Occupation AS category, label FROM fit_rows
  UNION ALL SELECT 'Credit_Mix' AS feature, Credit_Mix AS category, label FROM fit_rows
  UNION ALL SELECT 'Payment_of_Min_Amount' AS feature, Payment_of_Min_Amount AS category, label FROM fit_rows
  UNION ALL SELECT 'Spending_Behaviour' AS feature, Spending_Behaviour AS category, label FROM fit_rows
  UNION ALL SELECT 'Payments_Size' AS feature, Payments_Size AS category, label FROM fit_rows
),
cells AS (
  SELECT feature, CASE WHEN isnan(x) THEN -1 ELSE len(list_filter(e[2:len(e) - 1], lambda v: v <= x)) END AS bin,
         CAST(NULL AS VARCHAR) AS category, label
  FROM stacked LEFT JOIN edges USING (feature)
  UNION ALL
  SELECT feature, CASE WHEN category IS NULL THEN -1
                  ELSE dense_rank() OVER (PARTITION BY feature, category IS NULL ORDER BY category) - 1 END, category, label
  FROM categories
),
bins AS (SELECT feature, bin, category, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS defaults FROM cells GROUP BY ALL),
shares AS (
  SELECT *, (rows - defaults) / nullif(sum(rows - defaults) OVER f, 0) AS g, defaults / nullif(sum(defaults) OVER f, 0) AS b
  FROM bins WINDOW f AS (PARTITION BY feature)
),
evidence AS (
  SELECT *, CASE WHEN g = 0 THEN 0.0001 ELSE g END AS g1, CASE WHEN b = 0 THEN 0.0001 ELSE b END AS b1 FROM shares
)
SELECT feature, bin, category, rows, defaults, ln(g1 / b1) AS woe, sum((g1 - b1) * ln(g1 / b1)) OVER (PARTITION BY feature) AS iv
FROM evidence
