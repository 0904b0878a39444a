WITH loads AS (
    SELECT load_date AS this_date, lag(load_date) OVER (ORDER BY load_date) AS previous_date
    FROM (SELECT DISTINCT load_date FROM ods_manga)
    QUALIFY previous_date IS NOT NULL
),
earlier AS (SELECT * FROM daily_rows JOIN loads ON load_date = previous_date),
later AS (SELECT * FROM daily_rows JOIN loads ON load_date = this_date)
SELECT this_date AS load_date, manga_id, previous_date,
    CASE
        WHEN earlier.load_date IS NULL THEN 'added'
        WHEN later.load_date IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change,
    CASE WHEN change = 'changed' THEN concat_ws(
        ',',
        CASE WHEN earlier.title IS DISTINCT FROM later.title THEN 'title' END,
        CASE WHEN earlier.status IS DISTINCT FROM later.status THEN 'status' END,
        CASE WHEN earlier.last_chapter IS DISTINCT FROM later.last_chapter THEN 'last_chapter' END,
        CASE WHEN earlier.year IS DISTINCT FROM later.year THEN 'year' END,
        CASE WHEN earlier.tags IS DISTINCT FROM later.tags THEN 'tags' END,
        CASE WHEN earlier.updated_at IS DISTINCT FROM later.updated_at THEN 'updated_at' END
    ) END AS changed_columns
FROM earlier
FULL JOIN later USING (manga_id, this_date, previous_date)
WHERE changed_columns IS DISTINCT FROM ''
