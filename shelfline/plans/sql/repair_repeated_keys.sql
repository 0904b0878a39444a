SELECT daily_rows.*, n_rows, n_versions
FROM daily_rows
JOIN (
    SELECT manga_id, load_date, count(*) AS n_rows,
        count(DISTINCT (title, status, last_chapter, year, tags, updated_at)) AS n_versions
    FROM ods_manga
    GROUP BY ALL
) USING (manga_id, load_date)
