SELECT object_key, modified_at, octet_length(content) AS size_bytes,
    first(object_key) OVER (PARTITION BY content ORDER BY modified_at, object_key) AS original_key
FROM raw_files
WHERE size_bytes > 0
QUALIFY object_key <> original_key
