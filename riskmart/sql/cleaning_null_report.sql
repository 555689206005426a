WITH
-- @include _financials
,
-- @include _attributes
SELECT 'customer_attributes' AS table_name, 'Age' AS column_name, count(raw_Age) AS raw_non_null, count(*) FILTER (WHERE raw_Age IS NOT NULL AND Age IS NULL) AS nulled FROM silver_attr
UNION ALL
SELECT 'customer_attributes' AS table_name, 'SSN' AS column_name, count(raw_SSN) AS raw_non_null, count(*) FILTER (WHERE raw_SSN IS NOT NULL AND SSN IS NULL) AS nulled FROM silver_attr
UNION ALL
SELECT 'customer_attributes' AS table_name, 'Occupation' AS column_name, count(raw_Occupation) AS raw_non_null, count(*) FILTER (WHERE raw_Occupation IS NOT NULL AND Occupation IS NULL) AS nulled FROM silver_attr
UNION ALL
SELECT 'customer_financials', 'Annual_Income', count(raw_Annual_Income), count(*) FILTER (WHERE raw_Annual_Income IS NOT NULL AND Annual_Income IS NULL) FROM silver_fin
UNION ALL
SELECT 'customer_financials', 'Monthly_Inhand_Salary', count(raw_Monthly_Inhand_Salary), count(*) FILTER (WHERE raw_Monthly_Inhand_Salary IS NOT NULL AND Monthly_Inhand_Salary IS NULL) FROM silver_fin
UNION ALL
SELECT 'customer_financials', 'Num_Bank_Accounts', count(raw_Num_Bank_Accounts), count(*) FILTER (WHERE raw_Num_Bank_Accounts IS NOT NULL AND Num_Bank_Accounts IS NULL) FROM silver_fin
UNION ALL
SELECT 'customer_financials', 'Num_Credit_Card', count(raw_Num_Credit_Card), count(*) FILTER (WHERE raw_Num_Credit_Card IS NOT NULL AND Num_Credit_Card IS NULL) FROM silver_fin
UNION ALL
SELECT 'customer_financials', 'Interest_Rate', count(raw_Interest_Rate), count(*) FILTER (WHERE raw_Interest_Rate IS NOT NULL AND Interest_Rate IS NULL) FROM silver_fin
UNION ALL
SELECT 'customer_financials', 'Num_of_Loan', count(raw_Num_of_Loan), count(*) FILTER (WHERE raw_Num_of_Loan IS NOT NULL AND Num_of_Loan IS NULL) FROM silver_fin
UNION ALL
SELECT 'customer_financials', 'Delay_from_due_date', count(raw_Delay_from_due_date), count(*) FILTER (WHERE raw_Delay_from_due_date IS NOT NULL AND Delay_from_due_date IS NULL) FROM silver_fin
UNION ALL
SELECT 'customer_financials', 'Num_of_Delayed_Payment', count(raw_Num_of_Delayed_Payment), count(*) FILTER (WHERE raw_Num_of_Delayed_Payment IS NOT NULL AND Num_of_Delayed_Payment IS NULL) FROM silver_fin
UNION ALL
SELECT 'customer_financials', 'Changed_Credit_Limit', count(raw_Changed_Credit_Limit), count(*) FILTER (WHERE raw_Changed_Credit_Limit IS NOT NULL AND Changed_Credit_Limit IS NULL) FROM silver_fin
UNION ALL
SELECT 'customer_financials', 'Num_Credit_Inquiries', count(raw_Num_Credit_Inquiries), count(*) FILTER (WHERE raw_Num_Credit_Inquiries IS NOT NULL AND Num_Credit_Inquiries IS NULL) FROM silver_fin
UNION ALL
SELECT 'customer_financials', 'Credit_Mix', count(raw_Credit_Mix), count(*) FILTER (WHERE raw_Credit_Mix IS NOT NULL AND Credit_Mix IS NULL) FROM silver_fin
UNION ALL
SELECT 'customer_financials', 'Outstanding_Debt', count(raw_Outstanding_Debt), count(*) FILTER (WHERE raw_Outstanding_Debt IS NOT NULL AND Outstanding_Debt IS NULL) FROM silver_fin
UNION ALL
SELECT 'customer_financials', 'Credit_Utilization_Ratio', count(raw_Credit_Utilization_Ratio), count(*) FILTER (WHERE raw_Credit_Utilization_Ratio IS NOT NULL AND Credit_Utilization_Ratio IS NULL) FROM silver_fin
UNION ALL
SELECT 'customer_financials', 'Payment_of_Min_Amount', count(raw_Payment_of_Min_Amount), count(*) FILTER (WHERE raw_Payment_of_Min_Amount IS NOT NULL AND Payment_of_Min_Amount IS NULL) FROM silver_fin
UNION ALL
SELECT 'customer_financials', 'Total_EMI_per_month', count(raw_Total_EMI_per_month), count(*) FILTER (WHERE raw_Total_EMI_per_month IS NOT NULL AND Total_EMI_per_month IS NULL) FROM silver_fin
UNION ALL
SELECT 'customer_financials', 'Amount_invested_monthly', count(raw_Amount_invested_monthly), count(*) FILTER (WHERE raw_Amount_invested_monthly IS NOT NULL AND Amount_invested_monthly IS NULL) FROM silver_fin
UNION ALL
SELECT 'customer_financials', 'Monthly_Balance', count(raw_Monthly_Balance), count(*) FILTER (WHERE raw_Monthly_Balance IS NOT NULL AND Monthly_Balance IS NULL) FROM silver_fin
