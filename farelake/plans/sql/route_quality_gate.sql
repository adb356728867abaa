-- route_quality_gate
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
g AS (SELECT route, departure_date, count(*) AS n, economy, premium_economy, business, first FROM offers GROUP BY route, currency_code, departure_date, destination, one_way, origin, economy, premium_economy, business, first),
s AS (SELECT route, sum(n)::BIGINT AS rows, count(*) AS d, sum(CASE WHEN economy IS NULL THEN n ELSE 0 END) AS ne, sum(CASE WHEN premium_economy IS NULL THEN n ELSE 0 END) AS np,
               sum(CASE WHEN business IS NULL THEN n ELSE 0 END) AS nb, sum(CASE WHEN first IS NULL THEN n ELSE 0 END) AS nf FROM g GROUP BY route),
k AS (SELECT route, count(*) AS dk FROM (SELECT route, departure_date FROM offers GROUP BY route, departure_date HAVING count(*) > 1) GROUP BY route)
SELECT s.route, s.rows, r.reason IS NULL AS passed, r.reason, r.detail FROM s LEFT JOIN k ON k.route = s.route,
  LATERAL (SELECT CASE WHEN s.rows > s.d THEN 'duplicate_rows' WHEN coalesce(k.dk, 0) > 0 THEN 'duplicate_keys' WHEN s.ne > 0 THEN 'null_economy'
                       WHEN s.np > 0 THEN 'null_premium_economy' WHEN s.nb > 0 THEN 'null_business' WHEN s.nf > 0 THEN 'null_first' END AS reason,
                  CAST(CASE WHEN s.rows > s.d THEN s.rows - s.d WHEN coalesce(k.dk, 0) > 0 THEN k.dk WHEN s.ne > 0 THEN s.ne
                       WHEN s.np > 0 THEN s.np WHEN s.nb > 0 THEN s.nb WHEN s.nf > 0 THEN s.nf END AS BIGINT) AS detail) r
