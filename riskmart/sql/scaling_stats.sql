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
  stat_Num_Bank_Accounts AS (SELECT avg(CAST(Num_Bank_Accounts AS DOUBLE)) AS v FROM fit_rows),
  stat_Num_Credit_Card AS (SELECT avg(CAST(Num_Credit_Card AS DOUBLE)) AS v FROM fit_rows),
  stat_Num_of_Loan AS (SELECT avg(CAST(Num_of_Loan AS DOUBLE)) AS v FROM fit_rows),
  stat_Num_of_Delayed_Payment AS (SELECT avg(CAST(Num_of_Delayed_Payment AS DOUBLE)) AS v FROM fit_rows),
  stat_Age AS (SELECT avg(CAST(Age AS DOUBLE)) AS v FROM fit_rows),
  stat_Delay_from_due_date AS (SELECT median(CAST(Delay_from_due_date AS DOUBLE)) AS v FROM fit_rows),
  stat_Num_Credit_Inquiries AS (SELECT median(CAST(Num_Credit_Inquiries AS DOUBLE)) AS v FROM fit_rows),
  stat_Monthly_Balance AS (SELECT median(CAST(Monthly_Balance AS DOUBLE)) AS v FROM fit_rows),
  stat_Interest_Rate AS (SELECT median(CAST(Interest_Rate AS DOUBLE)) AS v FROM fit_rows),
filled AS (SELECT coalesce(CAST(Age AS DOUBLE), (SELECT v FROM stat_Age)) AS Age, CAST(Annual_Income AS DOUBLE) AS Annual_Income, CAST(Monthly_Inhand_Salary AS DOUBLE) AS Monthly_Inhand_Salary, coalesce(CAST(Num_Bank_Accounts AS DOUBLE), (SELECT v FROM stat_Num_Bank_Accounts)) AS Num_Bank_Accounts, coalesce(CAST(Num_Credit_Card AS DOUBLE), (SELECT v FROM stat_Num_Credit_Card)) AS Num_Credit_Card, coalesce(CAST(Interest_Rate AS DOUBLE), (SELECT v FROM stat_Interest_Rate)) AS Interest_Rate, coalesce(CAST(Num_of_Loan AS DOUBLE), (SELECT v FROM stat_Num_of_Loan)) AS Num_of_Loan, coalesce(CAST(Delay_from_due_date AS DOUBLE), (SELECT v FROM stat_Delay_from_due_date)) AS Delay_from_due_date, coalesce(CAST(Num_of_Delayed_Payment AS DOUBLE), (SELECT v FROM stat_Num_of_Delayed_Payment)) AS Num_of_Delayed_Payment, CAST(Changed_Credit_Limit AS DOUBLE) AS Changed_Credit_Limit, coalesce(CAST(Num_Credit_Inquiries AS DOUBLE), (SELECT v FROM stat_Num_Credit_Inquiries)) AS Num_Credit_Inquiries, CAST(Outstanding_Debt AS DOUBLE) AS Outstanding_Debt, CAST(Credit_Utilization_Ratio AS DOUBLE) AS Credit_Utilization_Ratio, CAST(Total_EMI_per_month AS DOUBLE) AS Total_EMI_per_month, CAST(Amount_invested_monthly AS DOUBLE) AS Amount_invested_monthly, coalesce(CAST(Monthly_Balance AS DOUBLE), (SELECT v FROM stat_Monthly_Balance)) AS Monthly_Balance, CAST(Credit_History_Age_Years AS DOUBLE) AS Credit_History_Age_Years, CAST(Loan_Auto_Loan AS DOUBLE) AS Loan_Auto_Loan, CAST(Loan_Credit_Builder_Loan AS DOUBLE) AS Loan_Credit_Builder_Loan, CAST(Loan_Debt_Consolidation_Loan AS DOUBLE) AS Loan_Debt_Consolidation_Loan, CAST(Loan_Home_Equity_Loan AS DOUBLE) AS Loan_Home_Equity_Loan, CAST(Loan_Mortgage_Loan AS DOUBLE) AS Loan_Mortgage_Loan, CAST(Loan_Not_Specified AS DOUBLE) AS Loan_Not_Specified, CAST(Loan_Payday_Loan AS DOUBLE) AS Loan_Payday_Loan, CAST(Loan_Personal_Loan AS DOUBLE) AS Loan_Personal_Loan, CAST(Loan_Student_Loan AS DOUBLE) AS Loan_Student_Loan, CAST(months12_to_annual_income_ratio AS DOUBLE) AS months12_to_annual_income_ratio, CAST(EMI_to_Salary_Ratio AS DOUBLE) AS EMI_to_Salary_Ratio, CAST(Debt_to_Income AS DOUBLE) AS Debt_to_Income, CAST(Disposable_Income AS DOUBLE) AS Disposable_Income, CAST(clickstream_days AS DOUBLE) AS clickstream_days, CAST(snapshot_year AS DOUBLE) AS snapshot_year FROM fit_rows)
SELECT 'Age' AS column_name, avg(Age) AS mean, CASE WHEN coalesce(stddev_pop(Age), 0) = 0 THEN 1.0 ELSE stddev_pop(Age) END AS scale, count(Age) AS non_null FROM filled
UNION ALL
SELECT 'Annual_Income' AS column_name, avg(Annual_Income) AS mean, CASE WHEN coalesce(stddev_pop(Annual_Income), 0) = 0 THEN 1.0 ELSE stddev_pop(Annual_Income) END AS scale, count(Annual_Income) AS non_null FROM filled
UNION ALL
SELECT 'Monthly_Inhand_Salary' AS column_name, avg(Monthly_Inhand_Salary) AS mean, CASE WHEN coalesce(stddev_pop(Monthly_Inhand_Salary), 0) = 0 THEN 1.0 ELSE stddev_pop(Monthly_Inhand_Salary) END AS scale, count(Monthly_Inhand_Salary) AS non_null FROM filled
UNION ALL
SELECT 'Num_Bank_Accounts' AS column_name, avg(Num_Bank_Accounts) AS mean, CASE WHEN coalesce(stddev_pop(Num_Bank_Accounts), 0) = 0 THEN 1.0 ELSE stddev_pop(Num_Bank_Accounts) END AS scale, count(Num_Bank_Accounts) AS non_null FROM filled
UNION ALL
SELECT 'Num_Credit_Card' AS column_name, avg(Num_Credit_Card) AS mean, CASE WHEN coalesce(stddev_pop(Num_Credit_Card), 0) = 0 THEN 1.0 ELSE stddev_pop(Num_Credit_Card) END AS scale, count(Num_Credit_Card) AS non_null FROM filled
UNION ALL
SELECT 'Interest_Rate' AS column_name, avg(Interest_Rate) AS mean, CASE WHEN coalesce(stddev_pop(Interest_Rate), 0) = 0 THEN 1.0 ELSE stddev_pop(Interest_Rate) END AS scale, count(Interest_Rate) AS non_null FROM filled
UNION ALL
SELECT 'Num_of_Loan' AS column_name, avg(Num_of_Loan) AS mean, CASE WHEN coalesce(stddev_pop(Num_of_Loan), 0) = 0 THEN 1.0 ELSE stddev_pop(Num_of_Loan) END AS scale, count(Num_of_Loan) AS non_null FROM filled
UNION ALL
SELECT 'Delay_from_due_date' AS column_name, avg(Delay_from_due_date) AS mean, CASE WHEN coalesce(stddev_pop(Delay_from_due_date), 0) = 0 THEN 1.0 ELSE stddev_pop(Delay_from_due_date) END AS scale, count(Delay_from_due_date) AS non_null FROM filled
UNION ALL
SELECT 'Num_of_Delayed_Payment' AS column_name, avg(Num_of_Delayed_Payment) AS mean, CASE WHEN coalesce(stddev_pop(Num_of_Delayed_Payment), 0) = 0 THEN 1.0 ELSE stddev_pop(Num_of_Delayed_Payment) END AS scale, count(Num_of_Delayed_Payment) AS non_null FROM filled
UNION ALL
SELECT 'Changed_Credit_Limit' AS column_name, avg(Changed_Credit_Limit) AS mean, CASE WHEN coalesce(stddev_pop(Changed_Credit_Limit), 0) = 0 THEN 1.0 ELSE stddev_pop(Changed_Credit_Limit) END AS scale, count(Changed_Credit_Limit) AS non_null FROM filled
UNION ALL
SELECT 'Num_Credit_Inquiries' AS column_name, avg(Num_Credit_Inquiries) AS mean, CASE WHEN coalesce(stddev_pop(Num_Credit_Inquiries), 0) = 0 THEN 1.0 ELSE stddev_pop(Num_Credit_Inquiries) END AS scale, count(Num_Credit_Inquiries) AS non_null FROM filled
UNION ALL
SELECT 'Outstanding_Debt' AS column_name, avg(Outstanding_Debt) AS mean, CASE WHEN coalesce(stddev_pop(Outstanding_Debt), 0) = 0 THEN 1.0 ELSE stddev_pop(Outstanding_Debt) END AS scale, count(Outstanding_Debt) AS non_null FROM filled
UNION ALL
SELECT 'Credit_Utilization_Ratio' AS column_name, avg(Credit_Utilization_Ratio) AS mean, CASE WHEN coalesce(stddev_pop(Credit_Utilization_Ratio), 0) = 0 THEN 1.0 ELSE stddev_pop(Credit_Utilization_Ratio) END AS scale, count(Credit_Utilization_Ratio) AS non_null FROM filled
UNION ALL
SELECT 'Total_EMI_per_month' AS column_name, avg(Total_EMI_per_month) AS mean, CASE WHEN coalesce(stddev_pop(Total_EMI_per_month), 0) = 0 THEN 1.0 ELSE stddev_pop(Total_EMI_per_month) END AS scale, count(Total_EMI_per_month) AS non_null FROM filled
UNION ALL
SELECT 'Amount_invested_monthly' AS column_name, avg(Amount_invested_monthly) AS mean, CASE WHEN coalesce(stddev_pop(Amount_invested_monthly), 0) = 0 THEN 1.0 ELSE stddev_pop(Amount_invested_monthly) END AS scale, count(Amount_invested_monthly) AS non_null FROM filled
UNION ALL
SELECT 'Monthly_Balance' AS column_name, avg(Monthly_Balance) AS mean, CASE WHEN coalesce(stddev_pop(Monthly_Balance), 0) = 0 THEN 1.0 ELSE stddev_pop(Monthly_Balance) END AS scale, count(Monthly_Balance) AS non_null FROM filled
UNION ALL
SELECT 'Credit_History_Age_Years' AS column_name, avg(Credit_History_Age_Years) AS mean, CASE WHEN coalesce(stddev_pop(Credit_History_Age_Years), 0) = 0 THEN 1.0 ELSE stddev_pop(Credit_History_Age_Years) END AS scale, count(Credit_History_Age_Years) AS non_null FROM filled
UNION ALL
SELECT 'Loan_Auto_Loan' AS column_name, avg(Loan_Auto_Loan) AS mean, CASE WHEN coalesce(stddev_pop(Loan_Auto_Loan), 0) = 0 THEN 1.0 ELSE stddev_pop(Loan_Auto_Loan) END AS scale, count(Loan_Auto_Loan) AS non_null FROM filled
UNION ALL
SELECT 'Loan_Credit_Builder_Loan' AS column_name, avg(Loan_Credit_Builder_Loan) AS mean, CASE WHEN coalesce(stddev_pop(Loan_Credit_Builder_Loan), 0) = 0 THEN 1.0 ELSE stddev_pop(Loan_Credit_Builder_Loan) END AS scale, count(Loan_Credit_Builder_Loan) AS non_null FROM filled
UNION ALL
SELECT 'Loan_Debt_Consolidation_Loan' AS column_name, avg(Loan_Debt_Consolidation_Loan) AS mean, CASE WHEN coalesce(stddev_pop(Loan_Debt_Consolidation_Loan), 0) = 0 THEN 1.0 ELSE stddev_pop(Loan_Debt_Consolidation_Loan) END AS scale, count(Loan_Debt_Consolidation_Loan) AS non_null FROM filled
UNION ALL
SELECT 'Loan_Home_Equity_Loan' AS column_name, avg(Loan_Home_Equity_Loan) AS mean, CASE WHEN coalesce(stddev_pop(Loan_Home_Equity_Loan), 0) = 0 THEN 1.0 ELSE stddev_pop(Loan_Home_Equity_Loan) END AS scale, count(Loan_Home_Equity_Loan) AS non_null FROM filled
UNION ALL
SELECT 'Loan_Mortgage_Loan' AS column_name, avg(Loan_Mortgage_Loan) AS mean, CASE WHEN coalesce(stddev_pop(Loan_Mortgage_Loan), 0) = 0 THEN 1.0 ELSE stddev_pop(Loan_Mortgage_Loan) END AS scale, count(Loan_Mortgage_Loan) AS non_null FROM filled
UNION ALL
SELECT 'Loan_Not_Specified' AS column_name, avg(Loan_Not_Specified) AS mean, CASE WHEN coalesce(stddev_pop(Loan_Not_Specified), 0) = 0 THEN 1.0 ELSE stddev_pop(Loan_Not_Specified) END AS scale, count(Loan_Not_Specified) AS non_null FROM filled
UNION ALL
SELECT 'Loan_Payday_Loan' AS column_name, avg(Loan_Payday_Loan) AS mean, CASE WHEN coalesce(stddev_pop(Loan_Payday_Loan), 0) = 0 THEN 1.0 ELSE stddev_pop(Loan_Payday_Loan) END AS scale, count(Loan_Payday_Loan) AS non_null FROM filled
UNION ALL
SELECT 'Loan_Personal_Loan' AS column_name, avg(Loan_Personal_Loan) AS mean, CASE WHEN coalesce(stddev_pop(Loan_Personal_Loan), 0) = 0 THEN 1.0 ELSE stddev_pop(Loan_Personal_Loan) END AS scale, count(Loan_Personal_Loan) AS non_null FROM filled
UNION ALL
SELECT 'Loan_Student_Loan' AS column_name, avg(Loan_Student_Loan) AS mean, CASE WHEN coalesce(stddev_pop(Loan_Student_Loan), 0) = 0 THEN 1.0 ELSE stddev_pop(Loan_Student_Loan) END AS scale, count(Loan_Student_Loan) AS non_null FROM filled
UNION ALL
SELECT 'months12_to_annual_income_ratio' AS column_name, avg(months12_to_annual_income_ratio) AS mean, CASE WHEN coalesce(stddev_pop(months12_to_annual_income_ratio), 0) = 0 THEN 1.0 ELSE stddev_pop(months12_to_annual_income_ratio) END AS scale, count(months12_to_annual_income_ratio) AS non_null FROM filled
UNION ALL
SELECT 'EMI_to_Salary_Ratio' AS column_name, avg(EMI_to_Salary_Ratio) AS mean, CASE WHEN coalesce(stddev_pop(EMI_to_Salary_Ratio), 0) = 0 THEN 1.0 ELSE stddev_pop(EMI_to_Salary_Ratio) END AS scale, count(EMI_to_Salary_Ratio) AS non_null FROM filled
UNION ALL
SELECT 'Debt_to_Income' AS column_name, avg(Debt_to_Income) AS mean, CASE WHEN coalesce(stddev_pop(Debt_to_Income), 0) = 0 THEN 1.0 ELSE stddev_pop(Debt_to_Income) END AS scale, count(Debt_to_Income) AS non_null FROM filled
UNION ALL
SELECT 'Disposable_Income' AS column_name, avg(Disposable_Income) AS mean, CASE WHEN coalesce(stddev_pop(Disposable_Income), 0) = 0 THEN 1.0 ELSE stddev_pop(Disposable_Income) END AS scale, count(Disposable_Income) AS non_null FROM filled
UNION ALL
SELECT 'clickstream_days' AS column_name, avg(clickstream_days) AS mean, CASE WHEN coalesce(stddev_pop(clickstream_days), 0) = 0 THEN 1.0 ELSE stddev_pop(clickstream_days) END AS scale, count(clickstream_days) AS non_null FROM filled
UNION ALL
SELECT 'snapshot_year' AS column_name, avg(snapshot_year) AS mean, CASE WHEN coalesce(stddev_pop(snapshot_year), 0) = 0 THEN 1.0 ELSE stddev_pop(snapshot_year) END AS scale, count(snapshot_year) AS non_null FROM filled
