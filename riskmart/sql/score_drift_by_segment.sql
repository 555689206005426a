WITH
-- @include _attributes
,
-- @include _psi
,
mixes AS (
  SELECT DISTINCT Customer_ID, snapshot_date, CASE WHEN Credit_Mix <> '_' THEN Credit_Mix END AS Credit_Mix FROM customer_financials
),
segmented AS (
  SELECT s.model_name, 'Occupation' AS segment_column, coalesce(a.Occupation, 'Unknown') AS segment, s.snapshot_date, s.model_predictions AS x
  FROM score_log s LEFT JOIN gold_attr a USING (Customer_ID, snapshot_date)
  UNION ALL
  SELECT s.model_name, 'Credit_Mix', coalesce(m.Credit_Mix, 'Unknown'), s.snapshot_date, s.model_predictions
  FROM score_log s LEFT JOIN mixes m USING (Customer_ID, snapshot_date)
),
binned AS (
  SELECT s.*, len(list_filter(e[2:len(e) - 1], lambda v: v <= x)) AS bin FROM segmented s JOIN psi_edges USING (model_name) WHERE x IS NOT NULL
),
cohorts AS (
  SELECT model_name, segment_column, segment, snapshot_date, count(x) AS scores FROM segmented GROUP BY ALL
),
now AS (
  SELECT model_name, segment_column, segment, snapshot_date, bin, count(*) AS n FROM binned GROUP BY ALL
),
before AS (
  SELECT model_name, segment_column, segment, bin, count(*) AS n FROM binned
  WHERE snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-03-01' AND day(snapshot_date) = 1 GROUP BY ALL
),
totals AS (
  SELECT model_name, segment_column, segment, sum(n) AS total FROM before GROUP BY ALL
),
cells AS (
  SELECT c.*, coalesce(n.n / c.scores, 0.0001) AS cs, coalesce(b.n / t.total, 0.0001) AS rs
  FROM (SELECT c.*, unnest(range(0, greatest(len(e) - 1, 1))) AS bin FROM cohorts c JOIN psi_edges USING (model_name) WHERE scores > 0) c
  JOIN totals t USING (model_name, segment_column, segment)
  LEFT JOIN now n USING (model_name, segment_column, segment, snapshot_date, bin)
  LEFT JOIN before b USING (model_name, segment_column, segment, bin)
),
drift AS (
  SELECT model_name, segment_column, segment, snapshot_date, sum((cs - rs) * ln(cs / rs)) AS psi FROM cells GROUP BY ALL
)
SELECT model_name, segment_column, segment, snapshot_date, scores, psi
FROM cohorts LEFT JOIN drift USING (model_name, segment_column, segment, snapshot_date)
