SELECT 'ods_manga' AS table_name, load_date, count(*) AS n_rows FROM ods_manga GROUP BY ALL
UNION ALL
SELECT 'dm_manga_daily_counts', load_date, count(*) FROM stale_daily_counts GROUP BY ALL
