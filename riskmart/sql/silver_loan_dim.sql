-- Distinct loan ids with their start date over landed ledger months.
SELECT DISTINCT loan_id, loan_start_date FROM loan_ledger
WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-11-01' AND day(snapshot_date) = 1
