-- bronze_late_landings
SELECT DISTINCT doc_id, route, timezone('UTC', fetched_at) AS fetched_at, timezone('UTC', landed_at) AS landed_at,
       (epoch_us(landed_at) - epoch_us(fetched_at)) / 3600000000.0 AS delay_hours
FROM fare_responses WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 86400000000
