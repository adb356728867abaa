-- fare_drop_alerts
WITH elems AS (
  SELECT doc_id, route, year, fetched_at, landed_at, data, unnest(generate_series(1, len(data))) AS element_no
  FROM fare_responses
),
offers AS (
  SELECT doc_id, CAST(element_no AS INTEGER) AS element_no, route, year,
         timezone('UTC', fetched_at) AS fetched_at,
         nullif(upper(trim(data[element_no].origin.iataCode)), '') AS origin,
         nullif(upper(trim(data[element_no].destination.iataCode)), '') AS destination,
         CASE WHEN regexp_full_match(data[element_no].departureDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(data[element_no].departureDate, '%Y-%m-%d') AS DATE) END AS departure_date,
         nullif(upper(trim(data[element_no].currencyCode)), '') AS currency_code,
         data[element_no].oneWay AS one_way,
         CASE WHEN regexp_full_match(trim(data[element_no].priceMetrics[1].amount), '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(data[element_no].priceMetrics[1].amount) AS DECIMAL(12,2)) END AS economy,
         CASE WHEN regexp_full_match(trim(data[element_no].priceMetrics[2].amount), '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(data[element_no].priceMetrics[2].amount) AS DECIMAL(12,2)) END AS premium_economy,
         CASE WHEN regexp_full_match(trim(data[element_no].priceMetrics[3].amount), '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(data[element_no].priceMetrics[3].amount) AS DECIMAL(12,2)) END AS business,
         CASE WHEN regexp_full_match(trim(data[element_no].priceMetrics[4].amount), '[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(trim(data[element_no].priceMetrics[4].amount) AS DECIMAL(12,2)) END AS first
  FROM elems
),
oprices AS (SELECT route, departure_date, currency_code, one_way, fetched_at, 'Economy' AS fare_class, economy AS price FROM offers UNION ALL SELECT route, departure_date, currency_code, one_way, fetched_at, 'PremiumEconomy' AS fare_class, premium_economy AS price FROM offers UNION ALL SELECT route, departure_date, currency_code, one_way, fetched_at, 'Business' AS fare_class, business AS price FROM offers UNION ALL SELECT route, departure_date, currency_code, one_way, fetched_at, 'First' AS fare_class, first AS price FROM offers),
seen AS (
  SELECT route, departure_date, currency_code, fare_class, fetched_at, min(price) AS price FROM oprices
  WHERE one_way AND departure_date IS NOT NULL AND currency_code IS NOT NULL AND price IS NOT NULL GROUP BY ALL
),
compared AS (
  SELECT *, lag(fetched_at) OVER w AS previous_fetched_at, lag(price) OVER w AS previous_price FROM seen
  WINDOW w AS (PARTITION BY route, departure_date, currency_code, fare_class ORDER BY fetched_at)
)
SELECT *, CAST(previous_price - price AS DOUBLE) / CAST(previous_price AS DOUBLE) AS drop_share FROM compared
WHERE previous_price > 0 AND price * 10 <= previous_price * 9
