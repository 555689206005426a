WITH
-- @include _ledger
,
-- @include _scores
,
-- @include _psi
,
banded AS (
  SELECT p.model_name,
         CASE WHEN snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-03-01' THEN 'fit'
              WHEN snapshot_date BETWEEN DATE '2024-04-01' AND DATE '2024-08-01' THEN 'oot'
              WHEN snapshot_date BETWEEN DATE '2024-09-01' AND DATE '2025-01-01' THEN 'recent' END AS "window",
         len(list_filter(e[2:len(e) - 1], lambda v: v <= score)) AS band, score, label
  FROM pairs p JOIN psi_edges USING (model_name)
),
bands AS (
  SELECT model_name, "window", band, count(*) AS pairs, count(*) FILTER (WHERE label = 1) AS defaults, avg(score) AS mean_score
  FROM banded WHERE "window" IS NOT NULL GROUP BY ALL
)
SELECT b.*, defaults / pairs AS default_rate,
       (SELECT sum(h.defaults) FILTER (WHERE h.band >= b.band) / nullif(sum(h.defaults), 0)
        FROM bands h WHERE h.model_name = b.model_name AND h."window" = b."window") AS captured_share
FROM bands b
