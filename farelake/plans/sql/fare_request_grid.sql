-- fare_request_grid
SELECT route, any_value(origin) AS origin, any_value(destination) AS destination, d AS departure_date, CAST(d - DATE '2024-06-01' AS INTEGER) AS lead_days FROM (
  SELECT origin || '-' || destination AS route, origin, destination, CAST(unnest(generate_series(greatest(DATE '2024-06-01', tracked_from),
         CASE WHEN tracked_until IS NULL THEN DATE '2024-06-01' + max_lead_days ELSE least(DATE '2024-06-01' + max_lead_days, tracked_until) END, INTERVAL 1 DAY)) AS DATE) AS d
  FROM watched_routes WHERE active) GROUP BY route, d
