WITH counted AS (
    SELECT load_date, status, tag, count(DISTINCT manga_id) AS n_titles
    FROM (SELECT *, unnest(string_split(tags, ', ')) AS tag FROM ods_manga)
    WHERE tag <> ''
    GROUP BY ALL
)
SELECT load_date, status, CAST(row_number() OVER ranking AS INTEGER) AS tag_rank, tag, n_titles
FROM counted
WINDOW ranking AS (PARTITION BY load_date, status ORDER BY n_titles DESC, tag)
QUALIFY tag_rank <= 10
