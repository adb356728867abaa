-- fetch_page_completeness
WITH r AS (SELECT request_id, min(route) AS route, min(departure_date) AS departure_date FROM fetch_attempts GROUP BY ALL),
e AS (SELECT request_id, max(total_pages) AS expected_pages FROM service_responses WHERE http_status = 200 GROUP BY ALL),
l AS (SELECT request_id, list(DISTINCT page) AS pages FROM fare_responses GROUP BY ALL),
m AS (
  SELECT request_id, route, departure_date, expected_pages, CAST(coalesce(len(pages), 0) AS INTEGER) AS landed_pages,
         CASE WHEN expected_pages IS NOT NULL THEN
           list_filter(range(1, expected_pages + 1), lambda p: NOT coalesce(list_contains(pages, p), false)) END AS missing_pages
  FROM r LEFT JOIN e USING (request_id) LEFT JOIN l USING (request_id)
)
SELECT *, CASE WHEN landed_pages = 0 THEN 'not_landed' WHEN expected_pages IS NULL THEN 'unknown'
               WHEN len(missing_pages) > 0 THEN 'partial' ELSE 'complete' END AS status FROM m
