WITH grouped AS (
    SELECT CAST(requested_at AS DATE) AS request_date, endpoint,
        count(*) AS n_requests,
        count(*) FILTER (http_status < 400) AS n_ok,
        count(*) FILTER (http_status = 429) AS n_throttled,
        count(*) FILTER (http_status IS NULL) AS n_no_answer,
        count(*) FILTER (attempt > 1) AS n_retries,
        list(elapsed_ms ORDER BY elapsed_ms) FILTER (elapsed_ms IS NOT NULL) AS times
    FROM (SELECT DISTINCT * FROM api_responses)
    GROUP BY ALL
)
SELECT * EXCLUDE (times),
    times[(50 * len(times) + 99) // 100] AS p50_ms,
    times[(95 * len(times) + 99) // 100] AS p95_ms
FROM grouped
