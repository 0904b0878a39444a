SELECT *
FROM ods_manga
QUALIFY row_number() OVER (
    PARTITION BY manga_id, load_date
    ORDER BY updated_at DESC NULLS LAST, title DESC NULLS LAST, status DESC NULLS LAST,
        last_chapter DESC NULLS LAST, year DESC NULLS LAST, tags DESC NULLS LAST
) = 1
