SELECT manga_id, title, load_date AS last_seen, last_update,
    CAST(load_date - CAST(last_update AS DATE) AS INTEGER) AS idle_days
FROM current_rows
JOIN (SELECT manga_id, max(updated_at) AS last_update FROM ods_manga GROUP BY ALL) USING (manga_id)
WHERE lower(trim(status, ' ')) = 'ongoing' AND idle_days >= 180
