-- Whole hundredths by integer division, so that the mean is rounded exactly once.
SELECT load_date, status,
    CAST(sign(total) * ((200 * abs(total) + n) // (2 * n)) * 0.01 AS DECIMAL(10, 2)) AS avg_year
FROM (
    SELECT load_date, status, sum(nullif(year, 0)) AS total, nullif(count(nullif(year, 0)), 0) AS n
    FROM ods_manga
    GROUP BY ALL
)
