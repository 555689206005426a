-- Scores with labels observed six months after their cohort (pairs), and per-group rank sums.
scores AS (
  SELECT * FROM score_log WHERE model_predictions IS NOT NULL
),
pairs AS (
  SELECT s.model_name, s.snapshot_date, s.model_predictions AS score, l.label
  FROM scores s JOIN label_store l
    ON s.Customer_ID = l.Customer_ID AND l.snapshot_date = CAST(s.snapshot_date + INTERVAL 6 MONTH AS DATE)
)
