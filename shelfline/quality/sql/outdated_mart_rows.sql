SELECT load_date, status, count(stored) AS n_stored_rows,
    CAST(sum(stored) AS BIGINT) AS stored_count, CAST(sum(actual) AS BIGINT) AS actual_count,
    CASE
        WHEN n_stored_rows = 0 THEN 'missing'
        WHEN actual_count IS NULL THEN 'obsolete'
        WHEN n_stored_rows > 1 THEN 'repeated'
        WHEN stored_count <> actual_count THEN 'wrong_count'
    END AS reason
FROM (
    SELECT load_date, status, count_manga AS stored FROM stale_daily_counts
    UNION ALL BY NAME
    SELECT load_date, status, count_manga AS actual FROM mart_daily_counts
)
WHERE load_date
    BETWEEN (SELECT min(load_date) FROM ods_manga) AND (SELECT max(load_date) FROM ods_manga)
GROUP BY load_date, status
HAVING reason IS NOT NULL
