-- bronze_tolerant_read
SELECT r.route, CAST(y.y AS INTEGER) AS year, CAST(m.m AS INTEGER) AS month, coalesce(c.loaded, 0) AS loaded_docs, coalesce(c.rejected, 0) AS rejected_docs,
       CASE WHEN coalesce(c.loaded, 0) + coalesce(c.rejected, 0) = 0 THEN 'missing' WHEN coalesce(c.loaded, 0) = 0 THEN 'rejected_only' ELSE 'loaded' END AS status
FROM (SELECT DISTINCT route FROM fare_responses) r CROSS JOIN (SELECT unnest([2019, 2022, 2023, 2024]) AS y) y CROSS JOIN range(1, 13) m(m)
LEFT JOIN (SELECT route, year, month, count(*) FILTER (NOT (data IS NULL OR errors IS NOT NULL)) AS loaded, count(*) FILTER (data IS NULL OR errors IS NOT NULL) AS rejected
           FROM fare_responses GROUP BY ALL) c ON c.route = r.route AND c.year = y.y AND c.month = m.m
