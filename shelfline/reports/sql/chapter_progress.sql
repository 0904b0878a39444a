WITH chapters AS (
    SELECT manga_id, load_date, max(TRY_CAST(last_chapter AS DECIMAL(12, 3))) AS chapter
    FROM ods_manga
    WHERE regexp_full_match(last_chapter, '[0-9]{1,9}(\.[0-9]{1,3})?')
    GROUP BY ALL
),
steps AS (
    SELECT *, chapter - lag(chapter) OVER (PARTITION BY manga_id ORDER BY load_date) AS step
    FROM chapters
)
SELECT manga_id, min(load_date) AS first_date, max(load_date) AS last_date,
    CAST(sum(step) AS DECIMAL(13, 3)) AS gained,
    CAST(gained AS DOUBLE) * 7 / (last_date - first_date) AS per_week,
    count(*) FILTER (step > 0) AS n_rises,
    count(*) FILTER (step < 0) AS n_drops
FROM steps
GROUP BY manga_id
HAVING count(*) > 1
