WITH
-- @include _ledger
,
-- @include _scores
SELECT model_name, snapshot_date, count(*) AS pairs,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 THEN
         (count(*) FILTER (WHERE label = 1 AND score > 0.5) / count(*) FILTER (WHERE label = 1)
          + count(*) FILTER (WHERE label = 0 AND score <= 0.5) / count(*) FILTER (WHERE label = 0)) / 2 END AS hard_auc
FROM pairs GROUP BY ALL
