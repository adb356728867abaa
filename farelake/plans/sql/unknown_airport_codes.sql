-- unknown_airport_codes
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
uoffers AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id, element_no) AS _r FROM offers) WHERE _r = 1
),
q1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY quote_id ORDER BY ingested_at) AS _rn FROM ticket_quotes) WHERE _rn = 1),
used AS (
  SELECT unnest(list_distinct(list_filter([origin, destination], lambda x: x IS NOT NULL))) AS code, 'o' AS s FROM uoffers
  UNION ALL SELECT unnest(list_distinct(list_filter([nullif(upper(trim(origin)), ''), nullif(upper(trim(destination)), '')], lambda x: x IS NOT NULL))), 'q' FROM q1
  UNION ALL SELECT unnest(list_distinct(list_filter([nullif(upper(trim(origin)), ''), nullif(upper(trim(destination)), '')], lambda x: x IS NOT NULL))), 'r' FROM watched_routes)
SELECT code, count(*) FILTER (s = 'o') AS offer_rows, count(*) FILTER (s = 'q') AS quote_rows, count(*) FILTER (s = 'r') AS route_rows
FROM used WHERE code NOT IN (SELECT iata_code FROM airports) GROUP BY code
