-- Distinct (tenure, loan_amt, due_amt) with a positive instalment after float cast and zero fill.
SELECT DISTINCT coalesce(tenure, 0) AS tenure, coalesce(CAST(loan_amt AS FLOAT), 0) AS loan_amt,
       coalesce(CAST(due_amt AS FLOAT), 0) AS due_amt
FROM loan_ledger
WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-11-01' AND day(snapshot_date) = 1
  AND coalesce(CAST(due_amt AS FLOAT), 0) > 0
