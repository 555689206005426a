-- Loans and defaults per observation month at month on book 6.
WITH landed AS (
  SELECT * FROM loan_ledger
  WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-11-01' AND day(snapshot_date) = 1
    AND coalesce(installment_num, 0) = 6
), arrears AS (
  SELECT snapshot_date, coalesce(CAST(overdue_amt AS FLOAT), 0) AS overdue_amt,
         coalesce(CAST(ceil(CAST(CAST(overdue_amt AS FLOAT) AS DOUBLE)
                          / nullif(CAST(CAST(due_amt AS FLOAT) AS DOUBLE), 0)) AS INTEGER), 0) AS missed
  FROM landed
), labelled AS (
  SELECT snapshot_date,
         CASE WHEN overdue_amt > 0 AND missed > 0
               AND date_diff('day', CAST(snapshot_date - to_months(missed) AS DATE), snapshot_date) >= 30
              THEN 1 ELSE 0 END AS label
  FROM arrears
)
SELECT snapshot_date, CAST(snapshot_date - INTERVAL 6 MONTH AS DATE) AS cohort_start,
       count(*) AS loans, CAST(sum(label) AS BIGINT) AS defaults, sum(label) / count(*) AS default_rate
FROM labelled GROUP BY snapshot_date
