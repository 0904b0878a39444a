SELECT DISTINCT manga_id, tag
FROM (SELECT manga_id, unnest(string_split(tags, ', ')) AS tag FROM current_rows)
WHERE tag <> ''
