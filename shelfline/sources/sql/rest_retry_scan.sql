WITH attempts AS (
    SELECT DISTINCT run_id, endpoint, page_offset, attempt, http_status,
        coalesce(http_status IN (429, 500, 502, 503, 504), true) AS is_transient
    FROM (
        SELECT DISTINCT run_id, endpoint, page_offset, unnest([1, 2, 3]) AS attempt
        FROM api_responses
    )
    LEFT JOIN api_responses USING (run_id, endpoint, page_offset, attempt)
)
SELECT run_id, endpoint, page_offset, attempt AS attempts_used, http_status AS final_status,
    CASE
        WHEN is_transient THEN 'exhausted'
        WHEN http_status < 400 THEN 'answered'
        ELSE 'refused'
    END AS outcome
FROM attempts
WHERE NOT is_transient OR attempt = 3
QUALIFY attempt = min(attempt) OVER (PARTITION BY run_id, endpoint, page_offset)
