WITH starts AS (
    SELECT *
    FROM (SELECT *, (title, status, last_chapter, year, tags) AS content FROM daily_rows)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY manga_id ORDER BY load_date)
)
SELECT manga_id, CAST(row_number() OVER timeline AS INTEGER) AS version,
    title, status, last_chapter, year, tags,
    load_date AS valid_from, lead(load_date) OVER timeline AS valid_to
FROM starts
WINDOW timeline AS (PARTITION BY manga_id ORDER BY load_date)
