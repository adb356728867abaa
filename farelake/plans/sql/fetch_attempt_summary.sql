-- fetch_attempt_summary
SELECT route, CAST(timezone('UTC', started_at) AS DATE) AS attempt_day, count(DISTINCT request_id) AS requests, count(*) AS attempts,
       count(DISTINCT request_id) FILTER (http_status = 200) AS succeeded, count(*) FILTER (http_status IS NULL OR http_status <> 200) AS failed_attempts,
       avg((epoch_us(finished_at) - epoch_us(started_at)) / 1000.0) FILTER (finished_at IS NOT NULL) AS mean_duration_ms
FROM fetch_attempts GROUP BY ALL
