SELECT load_date, status, count(*) AS count_manga
FROM ods_manga
GROUP BY ALL
