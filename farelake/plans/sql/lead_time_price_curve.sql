-- lead_time_price_curve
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
obs AS (
  SELECT route, fetched_at, doc_id, element_no, departure_date, fare_class, price FROM (
    SELECT route, fetched_at, doc_id, element_no, departure_date, one_way, 'Economy' AS fare_class, economy AS price FROM uoffers
    UNION ALL SELECT route, fetched_at, doc_id, element_no, departure_date, one_way, 'PremiumEconomy', premium_economy FROM uoffers
    UNION ALL SELECT route, fetched_at, doc_id, element_no, departure_date, one_way, 'Business', business FROM uoffers
    UNION ALL SELECT route, fetched_at, doc_id, element_no, departure_date, one_way, 'First', first FROM uoffers)
  WHERE one_way AND departure_date IS NOT NULL AND price IS NOT NULL
),
l AS (SELECT *, CAST(departure_date - CAST(fetched_at AS DATE) AS INTEGER) AS lead_days FROM obs)
SELECT route, fare_class, CASE WHEN lead_days <= 6 THEN '0-6' WHEN lead_days <= 13 THEN '7-13' WHEN lead_days <= 29 THEN '14-29' WHEN lead_days <= 59 THEN '30-59'
                               WHEN lead_days <= 89 THEN '60-89' WHEN lead_days <= 179 THEN '90-179' ELSE '180+' END AS lead_bucket,
       count(*) AS observations, avg(CAST(price AS DOUBLE)) AS avg_price FROM l WHERE lead_days >= 0 GROUP BY ALL
