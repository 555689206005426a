-- Landed clickstream rows: first-of-month snapshots 2023-01 to 2024-12, unchanged.
SELECT * FROM clickstream
WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01' AND day(snapshot_date) = 1
