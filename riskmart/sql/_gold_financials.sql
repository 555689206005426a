-- Gold financials: fills, affordability ratios from cleaned values, six money columns on log scale.
gold_fin AS (
  SELECT Customer_ID,
         snapshot_date,
         ln(1 + CAST(Annual_Income AS DOUBLE)) AS Annual_Income,
         ln(1 + CAST(Monthly_Inhand_Salary AS DOUBLE)) AS Monthly_Inhand_Salary,
         Num_Bank_Accounts,
         Num_Credit_Card,
         Interest_Rate,
         Num_of_Loan,
         Delay_from_due_date,
         Num_of_Delayed_Payment,
         coalesce(Changed_Credit_Limit, CAST(0 AS FLOAT)) AS Changed_Credit_Limit,
         Num_Credit_Inquiries,
         coalesce(Credit_Mix, 'Unknown') AS Credit_Mix,
         ln(1 + CAST(Outstanding_Debt AS DOUBLE)) AS Outstanding_Debt,
         Credit_Utilization_Ratio,
         Payment_of_Min_Amount,
         ln(1 + CAST(Total_EMI_per_month AS DOUBLE)) AS Total_EMI_per_month,
         ln(1 + CAST(Amount_invested_monthly AS DOUBLE)) AS Amount_invested_monthly,
         ln(1 + CAST(Monthly_Balance AS DOUBLE)) AS Monthly_Balance,
         Credit_History_Age_Years,
         Loan_Auto_Loan,
         Loan_Credit_Builder_Loan,
         Loan_Debt_Consolidation_Loan,
         Loan_Home_Equity_Loan,
         Loan_Mortgage_Loan,
         Loan_Not_Specified,
         Loan_Payday_Loan,
         Loan_Personal_Loan,
         Loan_Student_Loan,
         coalesce(Spending_Behaviour, 'Unknown') AS Spending_Behaviour,
         coalesce(Payments_Size, 'Unknown') AS Payments_Size,
         12.0 * CAST(Monthly_Inhand_Salary AS DOUBLE) / nullif(CAST(Annual_Income AS DOUBLE), 0) AS months12_to_annual_income_ratio,
         CAST(Total_EMI_per_month AS DOUBLE) / nullif(CAST(Monthly_Inhand_Salary AS DOUBLE), 0) AS EMI_to_Salary_Ratio,
         CAST(Outstanding_Debt AS DOUBLE) / nullif(CAST(Annual_Income AS DOUBLE), 0) AS Debt_to_Income,
         CAST(Monthly_Inhand_Salary AS DOUBLE) - CAST(Total_EMI_per_month AS DOUBLE) - CAST(Amount_invested_monthly AS DOUBLE) AS Disposable_Income
  FROM silver_fin
)
