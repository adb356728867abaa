-- bronze_landing_layout
SELECT year, route, month, count(*) AS documents, count(DISTINCT doc_id) AS distinct_docs, timezone('UTC', min(landed_at)) AS first_landed_at, timezone('UTC', max(landed_at)) AS last_landed_at
FROM fare_responses GROUP BY year, route, month
