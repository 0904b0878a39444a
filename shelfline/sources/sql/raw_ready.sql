WITH calendar AS (
    SELECT unnest(generate_series(min(load_date), max(load_date) + 1, INTERVAL 1 DAY)) AS day
    FROM raw_objects
)
SELECT CAST(day AS DATE) AS load_date,
    count(object_key) AS n_objects,
    count(object_key) > 0 AS ready,
    count(*) FILTER (is_data AND size_bytes > 0) AS n_data_files,
    CAST(coalesce(sum(size_bytes) FILTER (is_data), 0) AS BIGINT) AS data_bytes
FROM calendar
LEFT JOIN raw_objects ON raw_objects.load_date = day
GROUP BY day
