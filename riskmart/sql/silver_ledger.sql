-- Typed ledger with arrears: landed first-of-month rows, float amounts, zero fill, dpd.
WITH landed AS (
  SELECT * FROM loan_ledger
  WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-11-01' AND day(snapshot_date) = 1
), typed AS (
  SELECT loan_id, Customer_ID, installment_num,
         CAST(paid_amt AS FLOAT) AS paid_amt, CAST(overdue_amt AS FLOAT) AS overdue_amt,
         CAST(balance AS FLOAT) AS balance, snapshot_date, installment_num AS mob,
         coalesce(CAST(ceil(CAST(CAST(overdue_amt AS FLOAT) AS DOUBLE)
                          / nullif(CAST(CAST(due_amt AS FLOAT) AS DOUBLE), 0)) AS INTEGER), 0) AS installments_missed
  FROM landed
), filled AS (
  SELECT loan_id, Customer_ID, coalesce(installment_num, 0) AS installment_num,
         coalesce(paid_amt, 0) AS paid_amt, coalesce(overdue_amt, 0) AS overdue_amt,
         coalesce(balance, 0) AS balance, snapshot_date, coalesce(mob, 0) AS mob, installments_missed
  FROM typed
), dated AS (
  SELECT *, CASE WHEN installments_missed > 0
                 THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
  FROM filled
)
SELECT loan_id, Customer_ID, installment_num, paid_amt, overdue_amt, balance, snapshot_date, mob,
       installments_missed, first_missed_date,
       CASE WHEN overdue_amt > 0 THEN CAST(date_diff('day', first_missed_date, snapshot_date) AS INTEGER) ELSE 0 END AS dpd
FROM dated
