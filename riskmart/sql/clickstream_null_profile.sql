WITH
-- @include _ledger
,
-- @include _financials
,
-- @include _gold_financials
,
-- @include _attributes
,
-- @include _clickstream
,
-- @include _feature_store
SELECT * FROM (
  SELECT snapshot_date, 'fe_1_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fe_1_mean IS NULL) AS null_count, count(*) FILTER (WHERE fe_1_mean IS NULL) / count(*) AS null_share FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_2_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fe_2_mean IS NULL) AS null_count, count(*) FILTER (WHERE fe_2_mean IS NULL) / count(*) AS null_share FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_3_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fe_3_mean IS NULL) AS null_count, count(*) FILTER (WHERE fe_3_mean IS NULL) / count(*) AS null_share FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_4_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fe_4_mean IS NULL) AS null_count, count(*) FILTER (WHERE fe_4_mean IS NULL) / count(*) AS null_share FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_5_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fe_5_mean IS NULL) AS null_count, count(*) FILTER (WHERE fe_5_mean IS NULL) / count(*) AS null_share FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_6_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fe_6_mean IS NULL) AS null_count, count(*) FILTER (WHERE fe_6_mean IS NULL) / count(*) AS null_share FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_7_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fe_7_mean IS NULL) AS null_count, count(*) FILTER (WHERE fe_7_mean IS NULL) / count(*) AS null_share FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_8_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fe_8_mean IS NULL) AS null_count, count(*) FILTER (WHERE fe_8_mean IS NULL) / count(*) AS null_share FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_9_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fe_9_mean IS NULL) AS null_count, count(*) FILTER (WHERE fe_9_mean IS NULL) / count(*) AS null_share FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_10_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fe_10_mean IS NULL) AS null_count, count(*) FILTER (WHERE fe_10_mean IS NULL) / count(*) AS null_share FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_11_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fe_11_mean IS NULL) AS null_count, count(*) FILTER (WHERE fe_11_mean IS NULL) / count(*) AS null_share FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_12_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fe_12_mean IS NULL) AS null_count, count(*) FILTER (WHERE fe_12_mean IS NULL) / count(*) AS null_share FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_13_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fe_13_mean IS NULL) AS null_count, count(*) FILTER (WHERE fe_13_mean IS NULL) / count(*) AS null_share FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_14_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fe_14_mean IS NULL) AS null_count, count(*) FILTER (WHERE fe_14_mean IS NULL) / count(*) AS null_share FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_15_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fe_15_mean IS NULL) AS null_count, count(*) FILTER (WHERE fe_15_mean IS NULL) / count(*) AS null_share FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_16_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fe_16_mean IS NULL) AS null_count, count(*) FILTER (WHERE fe_16_mean IS NULL) / count(*) AS null_share FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_17_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fe_17_mean IS NULL) AS null_count, count(*) FILTER (WHERE fe_17_mean IS NULL) / count(*) AS null_share FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_18_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fe_18_mean IS NULL) AS null_count, count(*) FILTER (WHERE fe_18_mean IS NULL) / count(*) AS null_share FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_19_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fe_19_mean IS NULL) AS null_count, count(*) FILTER (WHERE fe_19_mean IS NULL) / count(*) AS null_share FROM feature_store GROUP BY snapshot_date
  UNION ALL SELECT snapshot_date, 'fe_20_mean' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fe_20_mean IS NULL) AS null_count, count(*) FILTER (WHERE fe_20_mean IS NULL) / count(*) AS null_share FROM feature_store GROUP BY snapshot_date
)
