-- Landed ledger rows, the silver ledger (arrears) and the label store at 30 dpd, month on book 6.
landed_ledger AS (
  SELECT * FROM loan_ledger WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-11-01' AND day(snapshot_date) = 1
),
ledger_typed AS (
  SELECT loan_id, Customer_ID, loan_start_date, installment_num, snapshot_date,
         coalesce(CAST(overdue_amt AS FLOAT), 0) AS overdue_amt,
         coalesce(CAST(ceil(CAST(CAST(overdue_amt AS FLOAT) AS DOUBLE)
                          / nullif(CAST(CAST(due_amt AS FLOAT) AS DOUBLE), 0)) AS INTEGER), 0) AS installments_missed
  FROM landed_ledger
),
ledger_arrears AS (
  SELECT *, coalesce(installment_num, 0) AS mob,
         CASE WHEN overdue_amt > 0 THEN
           CAST(date_diff('day', CASE WHEN installments_missed > 0
                                      THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END,
                          snapshot_date) AS INTEGER)
         ELSE 0 END AS dpd
  FROM ledger_typed
),
label_store AS (
  SELECT loan_id, Customer_ID, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label, '30dpd_6mob' AS label_def, snapshot_date
  FROM ledger_arrears WHERE mob = 6
)
