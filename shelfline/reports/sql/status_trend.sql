WITH titles AS (
    SELECT manga_id, load_date, coalesce(status, 'unknown') AS status_group FROM daily_statuses
),
counted AS (
    SELECT load_date, status_group, count(manga_id) AS n_titles
    FROM (SELECT DISTINCT load_date FROM titles)
    JOIN (SELECT DISTINCT status_group FROM titles) ON true
    LEFT JOIN titles USING (load_date, status_group)
    GROUP BY ALL
)
SELECT *,
    n_titles / sum(n_titles) OVER (PARTITION BY load_date) AS share,
    n_titles - lag(n_titles) OVER (PARTITION BY status_group ORDER BY load_date) AS change,
    sum(n_titles) OVER last_week / count(*) OVER last_week AS mean_7d
FROM counted
WINDOW last_week AS (PARTITION BY status_group ORDER BY load_date RANGE INTERVAL 6 DAYS PRECEDING)
