WITH sizes AS (
    SELECT day, count(manga_id) AS n_rows, count(DISTINCT manga_id) AS n_ids
    FROM snapshot_calendar
    LEFT JOIN ods_manga ON load_date = day
    GROUP BY day
),
compared AS (
    SELECT day AS load_date, n_rows, n_ids,
        median(nullif(n_rows, 0)) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
            AS baseline
    FROM sizes
)
SELECT *,
    CASE
        WHEN n_rows = 0 THEN 'missing'
        WHEN baseline IS NULL THEN 'unknown'
        WHEN n_rows < baseline / 2 THEN 'low'
        WHEN n_rows > baseline * 1.5 THEN 'high'
        ELSE 'normal'
    END AS verdict
FROM compared
