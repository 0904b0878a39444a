WITH titles AS (
    SELECT *, CASE WHEN year > 0 THEN year END AS usable_year, usable_year // 10 * 10 AS decade
    FROM ods_manga
)
SELECT load_date,
    ['decade_status', 'decade', 'status', 'all'][grouping(decade, status) + 1] AS level,
    decade, status,
    count(*) AS n_rows, count(DISTINCT manga_id) AS n_titles, median(usable_year) AS median_year
FROM titles
GROUP BY load_date, CUBE (decade, status)
