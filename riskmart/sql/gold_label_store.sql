-- Label per ledger row at month on book 6: dpd >= 30 (computed as in the silver ledger).
WITH landed AS (
  SELECT * FROM loan_ledger
  WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-11-01' AND day(snapshot_date) = 1
    AND coalesce(installment_num, 0) = 6
), arrears AS (
  SELECT loan_id, Customer_ID, snapshot_date, coalesce(CAST(overdue_amt AS FLOAT), 0) AS overdue_amt,
         coalesce(CAST(ceil(CAST(CAST(overdue_amt AS FLOAT) AS DOUBLE)
                          / nullif(CAST(CAST(due_amt AS FLOAT) AS DOUBLE), 0)) AS INTEGER), 0) AS missed
  FROM landed
)
SELECT loan_id, Customer_ID,
       CASE WHEN overdue_amt > 0 AND missed > 0
             AND date_diff('day', CAST(snapshot_date - to_months(missed) AS DATE), snapshot_date) >= 30
            THEN 1 ELSE 0 END AS label,
       '30dpd_6mob' AS label_def, snapshot_date
FROM arrears
