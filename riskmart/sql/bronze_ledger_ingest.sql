-- Landed ledger rows: first-of-month snapshots 2023-01 to 2025-11, unchanged.
SELECT * FROM loan_ledger
WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-11-01' AND day(snapshot_date) = 1
