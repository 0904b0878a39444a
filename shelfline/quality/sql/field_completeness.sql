WITH cells AS (
    SELECT *
    FROM (
        SELECT * REPLACE (CAST(year AS VARCHAR) AS year, CAST(updated_at AS VARCHAR) AS updated_at)
        FROM ods_manga
    )
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (manga_id, title, status, last_chapter, year, tags, updated_at)
    )
)
SELECT load_date, column_name,
    count(*) AS n_rows,
    count(*) FILTER (cell IS NULL) AS n_null,
    count(*) FILTER (regexp_full_match(cell, if(column_name = 'year', '0', ' *'))) AS n_blank,
    count(DISTINCT cell) AS n_distinct
FROM cells
GROUP BY ALL
