WITH standing AS (
    SELECT day, status, load_date
    FROM snapshot_calendar
    JOIN daily_rows ON load_date BETWEEN day - 6 AND day
    QUALIFY load_date = max(load_date) OVER (PARTITION BY day, manga_id)
)
SELECT day AS as_of_date, status,
    count(*) AS n_titles, count(*) FILTER (load_date < day) AS n_carried
FROM standing
GROUP BY ALL
