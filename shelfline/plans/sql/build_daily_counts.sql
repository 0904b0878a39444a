SELECT * FROM mart_daily_counts
UNION ALL
SELECT * FROM stale_daily_counts WHERE load_date NOT IN (SELECT day FROM snapshot_calendar)
