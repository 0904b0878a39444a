SELECT object_key,
    TRY_CAST(
        regexp_extract(object_key, '^raw/manga/load_date=(\d{4}-\d\d-\d\d)/', 1) AS DATE
    ) AS load_date,
    octet_length(content) AS size_bytes,
    load_date IS NOT NULL AND ends_with(object_key, '.jsonl') AS is_data
FROM raw_files
WHERE starts_with(object_key, 'raw/manga/')
