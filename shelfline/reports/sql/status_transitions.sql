WITH moves AS (
    SELECT manga_id, load_date, status AS to_status,
        lag(status) OVER (PARTITION BY manga_id ORDER BY load_date) AS from_status
    FROM daily_statuses
    WHERE status IS NOT NULL
)
SELECT CAST(date_trunc('week', load_date) AS DATE) AS week_start, from_status, to_status,
    count(*) AS n_transitions, count(DISTINCT manga_id) AS n_titles
FROM moves
WHERE from_status <> to_status
GROUP BY ALL
