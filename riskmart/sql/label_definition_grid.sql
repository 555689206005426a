WITH
-- @include _ledger
,
defs AS (SELECT * FROM (VALUES (30), (60), (90)) t(dpd_min), (VALUES (3), (6), (9)) m(mob_at))
SELECT CAST(dpd_min AS VARCHAR) || 'dpd_' || CAST(mob_at AS VARCHAR) || 'mob' AS label_def, snapshot_date,
       count(*) AS rows, CAST(sum(CASE WHEN dpd >= dpd_min THEN 1 ELSE 0 END) AS BIGINT) AS defaults,
       sum(CASE WHEN dpd >= dpd_min THEN 1 ELSE 0 END) / count(*) AS default_rate
FROM ledger_arrears JOIN defs ON mob = mob_at GROUP BY 1, 2
