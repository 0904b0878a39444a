WITH steps AS (
    SELECT manga_id, load_date AS last_seen,
        lead(load_date) OVER (PARTITION BY manga_id ORDER BY load_date) AS seen_again
    FROM daily_rows
)
SELECT manga_id, last_seen, seen_again, CAST(count(*) AS INTEGER) AS n_missed
FROM steps
JOIN (SELECT DISTINCT load_date FROM ods_manga) ON last_seen < load_date AND load_date < seen_again
GROUP BY ALL
