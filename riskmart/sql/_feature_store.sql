-- The wide feature store: attributes full-outer-joined to financials, then behaviour by customer.
merged AS (
  SELECT coalesce(a.Customer_ID, f.Customer_ID) AS Customer_ID, coalesce(a.snapshot_date, f.snapshot_date) AS snapshot_date,
         a.Age, a.Occupation,
         f.Annual_Income,
         f.Monthly_Inhand_Salary,
         f.Num_Bank_Accounts,
         f.Num_Credit_Card,
         f.Interest_Rate,
         f.Num_of_Loan,
         f.Delay_from_due_date,
         f.Num_of_Delayed_Payment,
         f.Changed_Credit_Limit,
         f.Num_Credit_Inquiries,
         f.Credit_Mix,
         f.Outstanding_Debt,
         f.Credit_Utilization_Ratio,
         f.Payment_of_Min_Amount,
         f.Total_EMI_per_month,
         f.Amount_invested_monthly,
         f.Monthly_Balance,
         f.Credit_History_Age_Years,
         f.Loan_Auto_Loan,
         f.Loan_Credit_Builder_Loan,
         f.Loan_Debt_Consolidation_Loan,
         f.Loan_Home_Equity_Loan,
         f.Loan_Mortgage_Loan,
         f.Loan_Not_Specified,
         f.Loan_Payday_Loan,
         f.Loan_Personal_Loan,
         f.Loan_Student_Loan,
         f.Spending_Behaviour,
         f.Payments_Size,
         f.months12_to_annual_income_ratio,
         f.EMI_to_Salary_Ratio,
         f.Debt_to_Income,
         f.Disposable_Income
  FROM gold_attr a FULL OUTER JOIN gold_fin f ON a.Customer_ID = f.Customer_ID AND a.snapshot_date = f.snapshot_date
),
feature_store AS (
  SELECT m.*,
         g.fe_1_mean,
         g.fe_2_mean,
         g.fe_3_mean,
         g.fe_4_mean,
         g.fe_5_mean,
         g.fe_6_mean,
         g.fe_7_mean,
         g.fe_8_mean,
         g.fe_9_mean,
         g.fe_10_mean,
         g.fe_11_mean,
         g.fe_12_mean,
         g.fe_13_mean,
         g.fe_14_mean,
         g.fe_15_mean,
         g.fe_16_mean,
         g.fe_17_mean,
         g.fe_18_mean,
         g.fe_19_mean,
         g.fe_20_mean,
         coalesce(g.clickstream_days, 0) AS clickstream_days,
         CASE WHEN g.Customer_ID IS NULL THEN 0 ELSE 1 END AS has_clickstream
  FROM merged m LEFT JOIN gold_click g ON m.Customer_ID = g.Customer_ID
)
