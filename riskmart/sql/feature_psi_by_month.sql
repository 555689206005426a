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
typed AS (SELECT snapshot_date, CAST(Age AS DOUBLE) AS Age, CAST(Annual_Income AS DOUBLE) AS Annual_Income, CAST(Monthly_Inhand_Salary AS DOUBLE) AS Monthly_Inhand_Salary, CAST(Num_Bank_Accounts AS DOUBLE) AS Num_Bank_Accounts, CAST(Num_Credit_Card AS DOUBLE) AS Num_Credit_Card, CAST(Interest_Rate AS DOUBLE) AS Interest_Rate, CAST(Num_of_Loan AS DOUBLE) AS Num_of_Loan, CAST(Delay_from_due_date AS DOUBLE) AS Delay_from_due_date, CAST(Num_of_Delayed_Payment AS DOUBLE) AS Num_of_Delayed_Payment, CAST(Changed_Credit_Limit AS DOUBLE) AS Changed_Credit_Limit, CAST(Num_Credit_Inquiries AS DOUBLE) AS Num_Credit_Inquiries, CAST(Outstanding_Debt AS DOUBLE) AS Outstanding_Debt, CAST(Credit_Utilization_Ratio AS DOUBLE) AS Credit_Utilization_Ratio, CAST(Total_EMI_per_month AS DOUBLE) AS Total_EMI_per_month, CAST(Amount_invested_monthly AS DOUBLE) AS Amount_invested_monthly, CAST(Monthly_Balance AS DOUBLE) AS Monthly_Balance, CAST(Credit_History_Age_Years AS DOUBLE) AS Credit_History_Age_Years, CAST(Loan_Auto_Loan AS DOUBLE) AS Loan_Auto_Loan, CAST(Loan_Credit_Builder_Loan AS DOUBLE) AS Loan_Credit_Builder_Loan, CAST(Loan_Debt_Consolidation_Loan AS DOUBLE) AS Loan_Debt_Consolidation_Loan, CAST(Loan_Home_Equity_Loan AS DOUBLE) AS Loan_Home_Equity_Loan, CAST(Loan_Mortgage_Loan AS DOUBLE) AS Loan_Mortgage_Loan, CAST(Loan_Not_Specified AS DOUBLE) AS Loan_Not_Specified, CAST(Loan_Payday_Loan AS DOUBLE) AS Loan_Payday_Loan, CAST(Loan_Personal_Loan AS DOUBLE) AS Loan_Personal_Loan, CAST(Loan_Student_Loan AS DOUBLE) AS Loan_Student_Loan, CAST(months12_to_annual_income_ratio AS DOUBLE) AS months12_to_annual_income_ratio, CAST(EMI_to_Salary_Ratio AS DOUBLE) AS EMI_to_Salary_Ratio, CAST(Debt_to_Income AS DOUBLE) AS Debt_to_Income, CAST(Disposable_Income AS DOUBLE) AS Disposable_Income, CAST(fe_1_mean AS DOUBLE) AS fe_1_mean, CAST(fe_2_mean AS DOUBLE) AS fe_2_mean, CAST(fe_3_mean AS DOUBLE) AS fe_3_mean, CAST(fe_4_mean AS DOUBLE) AS fe_4_mean, CAST(fe_5_mean AS DOUBLE) AS fe_5_mean, CAST(fe_6_mean AS DOUBLE) AS fe_6_mean, CAST(fe_7_mean AS DOUBLE) AS fe_7_mean, CAST(fe_8_mean AS DOUBLE) AS fe_8_mean, CAST(fe_9_mean AS DOUBLE) AS fe_9_mean, CAST(fe_10_mean AS DOUBLE) AS fe_10_mean, CAST(fe_11_mean AS DOUBLE) AS fe_11_mean, CAST(fe_12_mean AS DOUBLE) AS fe_12_mean, CAST(fe_13_mean AS DOUBLE) AS fe_13_mean, CAST(fe_14_mean AS DOUBLE) AS fe_14_mean, CAST(fe_15_mean AS DOUBLE) AS fe_15_mean, CAST(fe_16_mean AS DOUBLE) AS fe_16_mean, CAST(fe_17_mean AS DOUBLE) AS fe_17_mean, CAST(fe_18_mean AS DOUBLE) AS fe_18_mean, CAST(fe_19_mean AS DOUBLE) AS fe_19_mean, CAST(fe_20_mean AS DOUBLE) AS fe_20_mean, CAST(clickstream_days AS DOUBLE) AS clickstream_days FROM feature_store),
stacked AS (UNPIVOT typed ON Age, Annual_Income, Monthly_Inhand_Salary, Num_Bank_Accounts, Num_Credit_Card, Interest_Rate, Num_of_Loan, Delay_from_due_date, Num_of_Delayed_Payment, Changed_Credit_Limit, Num_Credit_Inquiries, Outstanding_Debt, Credit_Utilization_Ratio, Total_EMI_per_month, Amount_invested_monthly, Monthly_Balance, Credit_History_Age_Years, Loan_Auto_Loan, Loan_Credit_Builder_Loan, Loan_Debt_Consolidation_Loan, Loan_Home_Equity_Loan, Loan_Mortgage_Loan, Loan_Not_Specified, Loan_Payday_Loan, Loan_Personal_Loan, Loan_Student_Loan, months12_to_annual_income_ratio, EMI_to_Salary_Ratio, Debt_to_Income, Disposable_Income, fe_1_mean, fe_2_mean, fe_3_mean, fe_4_mean, fe_5_mean, fe_6_mean, fe_7_mean, fe_8_mean, fe_9_mean, fe_10_mean, fe_11_mean, fe_12_mean, fe_13_mean, fe_14_mean, fe_15_mean, fe_16_mean, fe_17_mean, fe_18_mean, fe_19_mean, fe_20_mean, clickstream_days INTO NAME feature VALUE x),
clean AS (SELECT * FROM stacked WHERE NOT isnan(x)),
base AS (SELECT feature, x FROM clean WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-03-01'),
edges AS (SELECT feature, list_sort(list_distinct(quantile_cont(x, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e, count(*) AS n FROM base GROUP BY 1),
base_bins AS (SELECT b.feature, len(list_filter(e[2:len(e) - 1], lambda v: v <= x)) AS bin, count(*) AS r FROM base b JOIN edges USING (feature) GROUP BY ALL),
months AS (SELECT DISTINCT snapshot_date FROM feature_store),
names AS (SELECT DISTINCT feature FROM stacked UNION SELECT unnest(['Age', 'Annual_Income', 'Monthly_Inhand_Salary', 'Num_Bank_Accounts', 'Num_Credit_Card', 'Interest_Rate', 'Num_of_Loan', 'Delay_from_due_date', 'Num_of_Delayed_Payment', 'Changed_Credit_Limit', 'Num_Credit_Inquiries', 'Outstanding_Debt', 'Credit_Utilization_Ratio', 'Total_EMI_per_month', 'Amount_invested_monthly', 'Monthly_Balance', 'Credit_History_Age_Years', 'Loan_Auto_Loan', 'Loan_Credit_Builder_Loan', 'Loan_Debt_Consolidation_Loan', 'Loan_Home_Equity_Loan', 'Loan_Mortgage_Loan', 'Loan_Not_Specified', 'Loan_Payday_Loan', 'Loan_Personal_Loan', 'Loan_Student_Loan', 'months12_to_annual_income_ratio', 'EMI_to_Salary_Ratio', 'Debt_to_Income', 'Disposable_Income', 'fe_1_mean', 'fe_2_mean', 'fe_3_mean', 'fe_4_mean', 'fe_5_mean', 'fe_6_mean', 'fe_7_mean', 'fe_8_mean', 'fe_9_mean', 'fe_10_mean', 'fe_11_mean', 'fe_12_mean', 'fe_13_mean', 'fe_14_mean', 'fe_15_mean', 'fe_16_mean', 'fe_17_mean', 'fe_18_mean', 'fe_19_mean', 'fe_20_mean', 'clickstream_days'])),
groups AS (
  SELECT f.feature, m.snapshot_date, coalesce(c.n, 0) AS "values"
  FROM names f CROSS JOIN months m
  LEFT JOIN (SELECT feature, snapshot_date, count(*) AS n FROM clean GROUP BY ALL) c USING (feature, snapshot_date)
),
comp_bins AS (SELECT c.feature, c.snapshot_date, len(list_filter(e[2:len(e) - 1], lambda v: v <= c.x)) AS bin, count(*) AS c FROM clean c JOIN edges USING (feature) GROUP BY ALL),
grid AS (SELECT g.feature, g.snapshot_date, g."values", len(e) AS ne, n AS rt, unnest(range(0, CAST(greatest(len(e) - 1, 1) AS BIGINT))) AS bin FROM groups g JOIN edges USING (feature) WHERE g."values" > 0),
cells AS (
  SELECT g.feature, g.snapshot_date, g.ne,
         CASE WHEN coalesce(cb.c, 0) = 0 THEN 0.0001 ELSE cb.c / g."values" END AS cs,
         CASE WHEN coalesce(bb.r, 0) = 0 THEN 0.0001 ELSE bb.r / g.rt END AS rs
  FROM grid g LEFT JOIN comp_bins cb USING (feature, snapshot_date, bin) LEFT JOIN base_bins bb USING (feature, bin)
),
vals AS (SELECT feature, snapshot_date, CASE WHEN max(ne) <= 1 THEN 0.0 ELSE sum((cs - rs) * ln(cs / rs)) END AS psi FROM cells GROUP BY ALL)
SELECT g.feature, g.snapshot_date, g."values", v.psi FROM groups g LEFT JOIN vals v USING (feature, snapshot_date)
