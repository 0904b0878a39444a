SELECT *
FROM daily_rows
QUALIFY load_date = max(load_date) OVER (PARTITION BY manga_id)
