-- fetch_retry_backlog
SELECT request_id, any_value(route) AS route, any_value(departure_date) AS departure_date, count(*) AS attempts, timezone('UTC', max(started_at)) AS last_started_at,
       (list(error_code ORDER BY attempt_no DESC, started_at DESC))[1] AS last_error, CASE WHEN count(*) >= 10 THEN 'exhausted' ELSE 'retry' END AS status,
       CASE WHEN count(*) < 10 THEN count(*) + 1 END AS next_attempt_no
FROM fetch_attempts GROUP BY request_id HAVING NOT bool_or(coalesce(http_status = 200, false))
