WITH kept AS (
    SELECT *
    FROM raw_lines
    WHERE NOT regexp_full_match(line, '[ \t]*')
    QUALIFY row_number() OVER (
        PARTITION BY load_date, line ORDER BY object_key DESC, line_no DESC
    ) = 1
)
SELECT load_date,
    row_number() OVER (PARTITION BY load_date ORDER BY object_key, line_no) AS position,
    line
FROM kept
