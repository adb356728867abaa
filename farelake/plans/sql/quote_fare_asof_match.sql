-- quote_fare_asof_match
WITH q1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY quote_id ORDER BY ingested_at) AS _rn FROM ticket_quotes) WHERE _rn = 1),
nq AS (
  SELECT quote_id, timezone('UTC', submitted_at) AS submitted_at, nullif(upper(trim(origin)), '') AS origin,
         nullif(upper(trim(destination)), '') AS destination,
         CASE lower(regexp_replace(fare_class, '\s', '', 'g')) WHEN 'economy' THEN 'Economy' WHEN 'premiumeconomy' THEN 'PremiumEconomy'
              WHEN 'business' THEN 'Business' WHEN 'first' THEN 'First' END AS fare_class,
         booking_date, travel_date, price, nullif(upper(trim(currency_code)), '') AS currency_code
  FROM q1
),
vq AS (
  SELECT nq.*, list_filter([CASE WHEN ao.iata_code IS NULL THEN 'origin' END, CASE WHEN ad.iata_code IS NULL THEN 'destination' END,
                            CASE WHEN nq.origin = nq.destination THEN 'same_airport' END, CASE WHEN fare_class IS NULL THEN 'fare_class' END,
                            CASE WHEN booking_date IS NULL THEN 'booking_date' END, CASE WHEN travel_date IS NULL THEN 'travel_date' END,
                            CASE WHEN travel_date < booking_date THEN 'travel_before_booking' END,
                            CASE WHEN price IS NULL OR price <= 0 THEN 'price' END], lambda x: x IS NOT NULL) AS reasons
  FROM nq LEFT JOIN airports ao ON ao.iata_code = nq.origin LEFT JOIN airports ad ON ad.iata_code = nq.destination
),
valid AS (SELECT *, origin || '-' || destination AS route FROM vq WHERE len(reasons) = 0),
elems AS (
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
m AS (
  SELECT v.quote_id, v.route, v.travel_date, v.price, o.price AS observed_price, o.fetched_at AS observed_at,
         row_number() OVER (PARTITION BY v.quote_id ORDER BY o.fetched_at DESC NULLS LAST, o.doc_id DESC, o.element_no) AS rn
  FROM valid v LEFT JOIN obs o ON o.route = v.route AND o.fare_class = v.fare_class AND o.departure_date = v.travel_date AND CAST(o.fetched_at AS DATE) <= v.booking_date)
SELECT quote_id, route, observed_price, observed_at, CAST(travel_date - CAST(observed_at AS DATE) AS INTEGER) AS observed_lead_days,
       CAST(price AS DOUBLE) / CAST(observed_price AS DOUBLE) - 1 AS price_ratio FROM m WHERE rn = 1
