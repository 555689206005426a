-- Parsed financials, their upper IQR fences (quartiles as observed values) and the silver table.
fin_parsed AS (
  SELECT Customer_ID, snapshot_date,
         TRY_CAST(nullif(regexp_replace(Annual_Income, '^_+|_+$', '', 'g'), '') AS FLOAT) AS Annual_Income,
         CAST(Monthly_Inhand_Salary AS FLOAT) AS Monthly_Inhand_Salary,
         Num_Bank_Accounts,
         Num_Credit_Card,
         CAST(Interest_Rate AS FLOAT) AS Interest_Rate,
         CASE WHEN regexp_matches(regexp_replace(Num_of_Loan, '^_+|_+$', '', 'g'), '^\s*-?\d+\s*$') THEN TRY_CAST(regexp_replace(Num_of_Loan, '^_+|_+$', '', 'g') AS INTEGER) END AS Num_of_Loan,
         Type_of_Loan,
         Delay_from_due_date,
         CASE WHEN regexp_matches(regexp_replace(Num_of_Delayed_Payment, '^_+|_+$', '', 'g'), '^\s*-?\d+\s*$') THEN TRY_CAST(regexp_replace(Num_of_Delayed_Payment, '^_+|_+$', '', 'g') AS INTEGER) END AS Num_of_Delayed_Payment,
         TRY_CAST(nullif(regexp_replace(Changed_Credit_Limit, '^_+|_+$', '', 'g'), '') AS FLOAT) AS Changed_Credit_Limit,
         Num_Credit_Inquiries,
         Credit_Mix,
         TRY_CAST(nullif(regexp_replace(Outstanding_Debt, '^_+|_+$', '', 'g'), '') AS FLOAT) AS Outstanding_Debt,
         CAST(Credit_Utilization_Ratio AS FLOAT) AS Credit_Utilization_Ratio,
         Credit_History_Age,
         Payment_of_Min_Amount,
         CAST(Total_EMI_per_month AS FLOAT) AS Total_EMI_per_month,
         TRY_CAST(nullif(regexp_replace(Amount_invested_monthly, '^_+|_+$', '', 'g'), '') AS FLOAT) AS Amount_invested_monthly,
         Payment_Behaviour,
         TRY_CAST(nullif(regexp_replace(Monthly_Balance, '^_+|_+$', '', 'g'), '') AS FLOAT) AS Monthly_Balance,
         Annual_Income AS raw_Annual_Income,
         Monthly_Inhand_Salary AS raw_Monthly_Inhand_Salary,
         Num_Bank_Accounts AS raw_Num_Bank_Accounts,
         Num_Credit_Card AS raw_Num_Credit_Card,
         Interest_Rate AS raw_Interest_Rate,
         Num_of_Loan AS raw_Num_of_Loan,
         Delay_from_due_date AS raw_Delay_from_due_date,
         Num_of_Delayed_Payment AS raw_Num_of_Delayed_Payment,
         Changed_Credit_Limit AS raw_Changed_Credit_Limit,
         Num_Credit_Inquiries AS raw_Num_Credit_Inquiries,
         Credit_Mix AS raw_Credit_Mix,
         Outstanding_Debt AS raw_Outstanding_Debt,
         Credit_Utilization_Ratio AS raw_Credit_Utilization_Ratio,
         Payment_of_Min_Amount AS raw_Payment_of_Min_Amount,
         Total_EMI_per_month AS raw_Total_EMI_per_month,
         Amount_invested_monthly AS raw_Amount_invested_monthly,
         Monthly_Balance AS raw_Monthly_Balance,
         CASE WHEN regexp_matches(Credit_History_Age, '^\s*(\d+)\s+Years?\s+and\s+(\d+)\s+Months?\s*$') THEN CAST(round(CAST(regexp_extract(Credit_History_Age, '^\s*(\d+)\s+Years?\s+and\s+(\d+)\s+Months?\s*$', 1) AS INTEGER) + CAST(regexp_extract(Credit_History_Age, '^\s*(\d+)\s+Years?\s+and\s+(\d+)\s+Months?\s*$', 2) AS INTEGER) / 12.0, 2) AS FLOAT) END AS Credit_History_Age_Years
  FROM customer_financials
),
fence_vals AS (
  SELECT 'Num_Bank_Accounts' AS c, CAST(Num_Bank_Accounts AS DOUBLE) AS v FROM fin_parsed WHERE Num_Bank_Accounts >= 0
  UNION ALL SELECT 'Num_Credit_Card' AS c, CAST(Num_Credit_Card AS DOUBLE) AS v FROM fin_parsed WHERE Num_Credit_Card >= 0
  UNION ALL SELECT 'Num_of_Loan' AS c, CAST(Num_of_Loan AS DOUBLE) AS v FROM fin_parsed WHERE Num_of_Loan >= 0
  UNION ALL SELECT 'Delay_from_due_date' AS c, CAST(Delay_from_due_date AS DOUBLE) AS v FROM fin_parsed WHERE Delay_from_due_date >= 0
  UNION ALL SELECT 'Num_of_Delayed_Payment' AS c, CAST(Num_of_Delayed_Payment AS DOUBLE) AS v FROM fin_parsed WHERE Num_of_Delayed_Payment >= 0
  UNION ALL SELECT 'Num_Credit_Inquiries' AS c, CAST(Num_Credit_Inquiries AS DOUBLE) AS v FROM fin_parsed WHERE Num_Credit_Inquiries >= 0
),
fence_ranked AS (
  SELECT c, v, row_number() OVER (PARTITION BY c ORDER BY v) AS rn, count(*) OVER (PARTITION BY c) AS n FROM fence_vals
),
fence_quartiles AS (
  SELECT c, max(CASE WHEN rn = greatest(ceil(0.25 * n), 1) THEN v END) AS q1,
            max(CASE WHEN rn = greatest(ceil(0.75 * n), 1) THEN v END) AS q3,
         count(*) AS non_null
  FROM fence_ranked GROUP BY c
),
fences AS (
  SELECT c, q1, q3, q3 + 1.5 * (q3 - q1) AS fence, non_null FROM fence_quartiles
),
silver_fin AS (
  SELECT Customer_ID,
         snapshot_date,
         CASE WHEN Annual_Income >= 0 THEN Annual_Income END AS Annual_Income,
         Monthly_Inhand_Salary,
         CASE WHEN Num_Bank_Accounts >= 0 AND (Num_Bank_Accounts <= (SELECT fence FROM fences WHERE c = 'Num_Bank_Accounts') OR (SELECT fence FROM fences WHERE c = 'Num_Bank_Accounts') IS NULL) THEN Num_Bank_Accounts END AS Num_Bank_Accounts,
         CASE WHEN Num_Credit_Card >= 0 AND (Num_Credit_Card <= (SELECT fence FROM fences WHERE c = 'Num_Credit_Card') OR (SELECT fence FROM fences WHERE c = 'Num_Credit_Card') IS NULL) THEN Num_Credit_Card END AS Num_Credit_Card,
         CASE WHEN Interest_Rate >= 0 AND Interest_Rate <= 100 THEN Interest_Rate END AS Interest_Rate,
         CASE WHEN Num_of_Loan >= 0 AND (Num_of_Loan <= (SELECT fence FROM fences WHERE c = 'Num_of_Loan') OR (SELECT fence FROM fences WHERE c = 'Num_of_Loan') IS NULL) THEN Num_of_Loan END AS Num_of_Loan,
         CASE WHEN Delay_from_due_date >= 0 AND (Delay_from_due_date <= (SELECT fence FROM fences WHERE c = 'Delay_from_due_date') OR (SELECT fence FROM fences WHERE c = 'Delay_from_due_date') IS NULL) THEN Delay_from_due_date END AS Delay_from_due_date,
         CASE WHEN Num_of_Delayed_Payment >= 0 AND (Num_of_Delayed_Payment <= (SELECT fence FROM fences WHERE c = 'Num_of_Delayed_Payment') OR (SELECT fence FROM fences WHERE c = 'Num_of_Delayed_Payment') IS NULL) THEN Num_of_Delayed_Payment END AS Num_of_Delayed_Payment,
         Changed_Credit_Limit,
         CASE WHEN Num_Credit_Inquiries >= 0 AND (Num_Credit_Inquiries <= (SELECT fence FROM fences WHERE c = 'Num_Credit_Inquiries') OR (SELECT fence FROM fences WHERE c = 'Num_Credit_Inquiries') IS NULL) THEN Num_Credit_Inquiries END AS Num_Credit_Inquiries,
         CASE WHEN Credit_Mix <> '_' THEN Credit_Mix END AS Credit_Mix,
         CASE WHEN Outstanding_Debt >= 0 THEN Outstanding_Debt END AS Outstanding_Debt,
         CASE WHEN Credit_Utilization_Ratio >= 0 THEN Credit_Utilization_Ratio END AS Credit_Utilization_Ratio,
         Payment_of_Min_Amount,
         CASE WHEN Total_EMI_per_month >= 0 THEN Total_EMI_per_month END AS Total_EMI_per_month,
         CASE WHEN Amount_invested_monthly >= 0 THEN Amount_invested_monthly END AS Amount_invested_monthly,
         CASE WHEN Monthly_Balance >= 0 THEN Monthly_Balance END AS Monthly_Balance,
         Credit_History_Age_Years,
         coalesce(len(list_filter(list_transform(string_split(replace(Type_of_Loan, ', and ', ', '), ', '), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x = 'Auto Loan')), 0) AS Loan_Auto_Loan,
         coalesce(len(list_filter(list_transform(string_split(replace(Type_of_Loan, ', and ', ', '), ', '), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x = 'Credit-Builder Loan')), 0) AS Loan_Credit_Builder_Loan,
         coalesce(len(list_filter(list_transform(string_split(replace(Type_of_Loan, ', and ', ', '), ', '), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x = 'Debt Consolidation Loan')), 0) AS Loan_Debt_Consolidation_Loan,
         coalesce(len(list_filter(list_transform(string_split(replace(Type_of_Loan, ', and ', ', '), ', '), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x = 'Home Equity Loan')), 0) AS Loan_Home_Equity_Loan,
         coalesce(len(list_filter(list_transform(string_split(replace(Type_of_Loan, ', and ', ', '), ', '), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x = 'Mortgage Loan')), 0) AS Loan_Mortgage_Loan,
         coalesce(len(list_filter(list_transform(string_split(replace(Type_of_Loan, ', and ', ', '), ', '), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x = 'Not Specified')), 0) AS Loan_Not_Specified,
         coalesce(len(list_filter(list_transform(string_split(replace(Type_of_Loan, ', and ', ', '), ', '), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x = 'Payday Loan')), 0) AS Loan_Payday_Loan,
         coalesce(len(list_filter(list_transform(string_split(replace(Type_of_Loan, ', and ', ', '), ', '), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x = 'Personal Loan')), 0) AS Loan_Personal_Loan,
         coalesce(len(list_filter(list_transform(string_split(replace(Type_of_Loan, ', and ', ', '), ', '), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x = 'Student Loan')), 0) AS Loan_Student_Loan,
         CASE WHEN regexp_matches(Payment_Behaviour, '^[A-Za-z]+_spent_[A-Za-z]+_value_payments$') THEN split_part(Payment_Behaviour, '_', 1) END AS Spending_Behaviour,
         CASE WHEN regexp_matches(Payment_Behaviour, '^[A-Za-z]+_spent_[A-Za-z]+_value_payments$') THEN split_part(Payment_Behaviour, '_', 3) END AS Payments_Size,
         COLUMNS('^raw_')
  FROM fin_parsed
)
