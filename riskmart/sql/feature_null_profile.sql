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
SELECT * FROM (
  SELECT snapshot_date, 'Age' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Age IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Occupation' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Occupation IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Annual_Income' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (Annual_Income IS NULL OR isnan(Annual_Income))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Monthly_Inhand_Salary' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (Monthly_Inhand_Salary IS NULL OR isnan(Monthly_Inhand_Salary))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Num_Bank_Accounts' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Num_Bank_Accounts IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Num_Credit_Card' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Num_Credit_Card IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Interest_Rate' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (Interest_Rate IS NULL OR isnan(Interest_Rate))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Num_of_Loan' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Num_of_Loan IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Delay_from_due_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Delay_from_due_date IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Num_of_Delayed_Payment' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Num_of_Delayed_Payment IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Changed_Credit_Limit' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (Changed_Credit_Limit IS NULL OR isnan(Changed_Credit_Limit))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Num_Credit_Inquiries' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Num_Credit_Inquiries IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Credit_Mix' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Credit_Mix IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Outstanding_Debt' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (Outstanding_Debt IS NULL OR isnan(Outstanding_Debt))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Credit_Utilization_Ratio' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (Credit_Utilization_Ratio IS NULL OR isnan(Credit_Utilization_Ratio))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Payment_of_Min_Amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Payment_of_Min_Amount IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Total_EMI_per_month' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (Total_EMI_per_month IS NULL OR isnan(Total_EMI_per_month))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Amount_invested_monthly' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (Amount_invested_monthly IS NULL OR isnan(Amount_invested_monthly))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Monthly_Balance' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (Monthly_Balance IS NULL OR isnan(Monthly_Balance))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Credit_History_Age_Years' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (Credit_History_Age_Years IS NULL OR isnan(Credit_History_Age_Years))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Loan_Auto_Loan' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Loan_Auto_Loan IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Loan_Credit_Builder_Loan' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Loan_Credit_Builder_Loan IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Loan_Debt_Consolidation_Loan' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Loan_Debt_Consolidation_Loan IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Loan_Home_Equity_Loan' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Loan_Home_Equity_Loan IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Loan_Mortgage_Loan' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Loan_Mortgage_Loan IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Loan_Not_Specified' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Loan_Not_Specified IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Loan_Payday_Loan' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Loan_Payday_Loan IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Loan_Personal_Loan' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Loan_Personal_Loan IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Loan_Student_Loan' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Loan_Student_Loan IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Spending_Behaviour' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Spending_Behaviour IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Payments_Size' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Payments_Size IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'months12_to_annual_income_ratio' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (months12_to_annual_income_ratio IS NULL OR isnan(months12_to_annual_income_ratio))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'EMI_to_Salary_Ratio' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (EMI_to_Salary_Ratio IS NULL OR isnan(EMI_to_Salary_Ratio))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Debt_to_Income' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (Debt_to_Income IS NULL OR isnan(Debt_to_Income))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'Disposable_Income' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (Disposable_Income IS NULL OR isnan(Disposable_Income))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_1_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (fe_1_mean IS NULL OR isnan(fe_1_mean))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_2_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (fe_2_mean IS NULL OR isnan(fe_2_mean))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_3_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (fe_3_mean IS NULL OR isnan(fe_3_mean))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_4_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (fe_4_mean IS NULL OR isnan(fe_4_mean))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_5_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (fe_5_mean IS NULL OR isnan(fe_5_mean))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_6_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (fe_6_mean IS NULL OR isnan(fe_6_mean))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_7_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (fe_7_mean IS NULL OR isnan(fe_7_mean))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_8_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (fe_8_mean IS NULL OR isnan(fe_8_mean))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_9_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (fe_9_mean IS NULL OR isnan(fe_9_mean))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_10_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (fe_10_mean IS NULL OR isnan(fe_10_mean))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_11_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (fe_11_mean IS NULL OR isnan(fe_11_mean))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_12_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (fe_12_mean IS NULL OR isnan(fe_12_mean))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_13_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (fe_13_mean IS NULL OR isnan(fe_13_mean))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_14_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (fe_14_mean IS NULL OR isnan(fe_14_mean))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_15_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (fe_15_mean IS NULL OR isnan(fe_15_mean))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_16_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (fe_16_mean IS NULL OR isnan(fe_16_mean))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_17_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (fe_17_mean IS NULL OR isnan(fe_17_mean))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_18_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (fe_18_mean IS NULL OR isnan(fe_18_mean))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_19_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (fe_19_mean IS NULL OR isnan(fe_19_mean))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_20_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE (fe_20_mean IS NULL OR isnan(fe_20_mean))) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'clickstream_days' AS column_name, count(*) AS rows, count(*) FILTER (WHERE clickstream_days IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'has_clickstream' AS column_name, count(*) AS rows, count(*) FILTER (WHERE has_clickstream IS NULL) AS null_count FROM feature_store GROUP BY snapshot_date
)
