WITH
-- @include _ledger
,
-- @include _scores
,
windowed AS (
  SELECT model_name, CASE WHEN snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-03-01' THEN 'fit'
                          WHEN snapshot_date BETWEEN DATE '2024-04-01' AND DATE '2024-08-01' THEN 'oot'
                          WHEN snapshot_date BETWEEN DATE '2024-09-01' AND DATE '2025-01-01' THEN 'recent' END AS "window",
         score, label
  FROM pairs
),
per_score AS (
  SELECT model_name, "window", score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM windowed WHERE "window" IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name, "window" ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM per_score
),
auc AS (
  SELECT model_name, "window", sum(pos) + sum(neg) AS pairs,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
  FROM ranked GROUP BY ALL
),
f2 AS (
  SELECT model_name, "window",
         coalesce(5.0 * count(*) FILTER (WHERE label = 1 AND score >= 0.5)
           / nullif(5.0 * count(*) FILTER (WHERE label = 1 AND score >= 0.5) + 4.0 * count(*) FILTER (WHERE label = 1 AND score < 0.5)
                    + count(*) FILTER (WHERE label = 0 AND score >= 0.5), 0), 0.0) AS f2_score
  FROM windowed WHERE "window" IS NOT NULL GROUP BY ALL
)
SELECT a.model_name, a."window", a.pairs, a.roc_auc, round(2 * a.roc_auc - 1, 3) AS gini, round(f.f2_score, 4) AS f2_score
FROM auc a JOIN f2 f USING (model_name, "window")
