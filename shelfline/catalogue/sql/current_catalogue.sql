SELECT current_rows.* EXCLUDE (load_date), first_seen, last_seen, n_dates
FROM current_rows
JOIN (
    SELECT manga_id, min(load_date) AS first_seen, max(load_date) AS last_seen,
        count(DISTINCT load_date) AS n_dates
    FROM ods_manga
    GROUP BY ALL
) USING (manga_id)
