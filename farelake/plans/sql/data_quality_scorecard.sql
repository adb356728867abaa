-- data_quality_scorecard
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
ud AS (SELECT DISTINCT ON (doc_id) doc_id, route, data, fetched_at, landed_at FROM fare_responses)
SELECT r.route, r.documents, r.documents - r.dd AS duplicate_documents, d.error_documents, d.empty_documents, d.late_documents,
       coalesce(o.offers, 0) AS offers, coalesce(o.bad_dates, 0) AS bad_dates, coalesce(o.missing, 0) AS missing_price_offers,
       coalesce(o.unknown, 0) AS unknown_airport_offers
FROM (SELECT route, count(*) AS documents, count(DISTINCT doc_id) AS dd FROM fare_responses GROUP BY route) r
JOIN (SELECT route, count(*) FILTER (data IS NULL) AS error_documents, count(*) FILTER (len(data) = 0) AS empty_documents,
             count(*) FILTER (epoch_us(landed_at) - epoch_us(fetched_at) > 86400000000) AS late_documents FROM ud GROUP BY route) d ON d.route = r.route
LEFT JOIN (SELECT route, count(*) AS offers, count(*) FILTER (departure_date IS NULL) AS bad_dates,
                  count(*) FILTER (economy IS NULL OR premium_economy IS NULL OR business IS NULL OR first IS NULL) AS missing,
                  count(*) FILTER (origin IS NULL OR destination IS NULL OR origin NOT IN (SELECT iata_code FROM airports)
                                   OR destination NOT IN (SELECT iata_code FROM airports)) AS unknown
           FROM uoffers GROUP BY route) o ON o.route = r.route
