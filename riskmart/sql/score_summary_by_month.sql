SELECT model_name, snapshot_date, count(*) AS rows, count(*) - count(model_predictions) AS null_scores,
       count(DISTINCT Customer_ID) AS customers, avg(model_predictions) AS mean_score,
       count(*) FILTER (WHERE model_predictions >= 0.5) / nullif(count(model_predictions), 0) AS flagged_share
FROM score_log GROUP BY ALL
