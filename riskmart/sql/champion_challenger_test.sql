WITH
-- @include _ledger
,
both_scored AS (
  SELECT Customer_ID, snapshot_date,
         max(model_predictions) FILTER (WHERE model_name = 'risk_gbt_2024_09_01') AS champion,
         max(model_predictions) FILTER (WHERE model_name = 'risk_logit_2024_09_01') AS challenger
  FROM score_log GROUP BY ALL
),
cases AS (
  SELECT CASE WHEN s.snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-03-01' THEN 'fit'
              WHEN s.snapshot_date BETWEEN DATE '2024-04-01' AND DATE '2024-08-01' THEN 'oot'
              WHEN s.snapshot_date BETWEEN DATE '2024-09-01' AND DATE '2025-01-01' THEN 'recent' END AS "window",
         label, champion, challenger, row_number() OVER () AS id
  FROM (SELECT DISTINCT * FROM label_store) l JOIN both_scored s
    ON s.Customer_ID = l.Customer_ID AND l.snapshot_date = s.snapshot_date + INTERVAL 6 MONTH
  WHERE champion IS NOT NULL AND challenger IS NOT NULL
),
named AS (SELECT * FROM cases WHERE "window" IS NOT NULL),
-- Every positive against every negative of its window: 1 if the positive scores higher, a half for a tie.
placed AS (
  SELECT p."window", p.id AS positive, n.id AS negative,
         CASE WHEN p.champion > n.champion THEN 1 WHEN p.champion = n.champion THEN 0.5 ELSE 0 END AS a,
         CASE WHEN p.challenger > n.challenger THEN 1 WHEN p.challenger = n.challenger THEN 0.5 ELSE 0 END AS b
  FROM named p JOIN named n ON p."window" = n."window" AND p.label = 1 AND n.label = 0
),
of_positives AS (SELECT "window", positive, avg(a) AS a, avg(b) AS b FROM placed GROUP BY ALL),
of_negatives AS (SELECT "window", negative, avg(a) AS a, avg(b) AS b FROM placed GROUP BY ALL),
sizes AS (SELECT "window", count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives FROM named GROUP BY 1),
p AS (SELECT "window", avg(a) AS a, avg(b) AS b, CASE WHEN count(*) > 1 THEN var_samp(a - b) END AS v FROM of_positives GROUP BY 1),
n AS (SELECT "window", CASE WHEN count(*) > 1 THEN var_samp(a - b) END AS v FROM of_negatives GROUP BY 1),
tested AS (
  SELECT "window", positives, negatives, p.a AS champion_auc, p.b AS challenger_auc, p.a - p.b AS difference,
         sqrt(p.v / positives + n.v / negatives) AS std_error
  FROM sizes LEFT JOIN p USING ("window") LEFT JOIN n USING ("window")
)
SELECT *, difference - 1.96 * std_error AS lower, difference + 1.96 * std_error AS upper FROM tested
