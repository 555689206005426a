-- ROC AUC (ties half) and F2 at score >= 0.5 per model and cohort over the pairs.

per_score AS (
  SELECT model_name, snapshot_date, score, count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label = 0) AS neg
  FROM pairs GROUP BY ALL
),
ranked AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name, snapshot_date ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM per_score
),
auc AS (
  SELECT model_name, snapshot_date, sum(pos) + sum(neg) AS pairs, sum(pos) AS positives,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
  FROM ranked GROUP BY ALL
),
f2 AS (
  SELECT model_name, snapshot_date,
         coalesce(5.0 * count(*) FILTER (WHERE label = 1 AND score >= 0.5)
           / nullif(5.0 * count(*) FILTER (WHERE label = 1 AND score >= 0.5) + 4.0 * count(*) FILTER (WHERE label = 1 AND score < 0.5)
                    + count(*) FILTER (WHERE label = 0 AND score >= 0.5), 0), 0.0) AS f2_score
  FROM pairs GROUP BY ALL
),
by_month AS (
  SELECT g.model_name, g.snapshot_date, a.pairs, a.positives, a.roc_auc, f.f2_score
  FROM (SELECT DISTINCT model_name, snapshot_date FROM scores) g
  LEFT JOIN auc a USING (model_name, snapshot_date) LEFT JOIN f2 f USING (model_name, snapshot_date)
)
