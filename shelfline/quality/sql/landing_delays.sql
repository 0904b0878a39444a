SELECT load_date,
    count(*) AS n_objects,
    count(*) FILTER (landed_at >= load_date + INTERVAL 48 HOURS) AS n_late_objects,
    min(landed_at) AS first_landed_at,
    epoch(max(landed_at) - (load_date + INTERVAL 1 DAY)) / 3600 AS hours_to_complete
FROM (SELECT load_date, object_key, max(landed_at) AS landed_at FROM raw_lines GROUP BY ALL)
GROUP BY load_date
