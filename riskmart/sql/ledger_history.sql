WITH
-- @include _ledger
,
reported AS (
  SELECT DISTINCT ON (loan_id, snapshot_date, loaded_at) * FROM landed_ledger
),
states AS (
  SELECT *, row(Customer_ID, loan_start_date, tenure, installment_num, loan_amt + 0, due_amt + 0, paid_amt + 0, overdue_amt + 0, balance + 0) AS state
  FROM reported
),
followed AS (
  SELECT *, lag(state) OVER w AS before, row_number() OVER w AS i FROM states
  WINDOW w AS (PARTITION BY loan_id, snapshot_date ORDER BY loaded_at)
)
SELECT loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, paid_amt, overdue_amt, balance, snapshot_date,
       row_number() OVER w AS version, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM followed WHERE i = 1 OR state IS DISTINCT FROM before
WINDOW w AS (PARTITION BY loan_id, snapshot_date ORDER BY loaded_at)
