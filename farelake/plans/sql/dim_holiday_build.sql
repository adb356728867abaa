-- dim_holiday_build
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
verified AS (
  SELECT route, origin, destination, departure_date, currency_code, one_way, fetched_at, economy, premium_economy, business, first
  FROM (SELECT *, row_number() OVER (PARTITION BY route, departure_date ORDER BY fetched_at DESC, doc_id DESC, element_no ASC) AS _rn
        FROM offers
        WHERE year IN (2019, 2022, 2023, 2024) AND origin IS NOT NULL AND destination IS NOT NULL
          AND departure_date IS NOT NULL AND currency_code IS NOT NULL AND economy IS NOT NULL
          AND premium_economy IS NOT NULL AND business IS NOT NULL AND first IS NOT NULL)
  WHERE _rn = 1
),
rules AS (
  SELECT upper(trim(country_code)) AS country_code, trim(holiday_name) AS holiday_name, kind, month, day, weekday, nth,
         easter_offset, holiday_date, greatest(2018, coalesce(first_year, 2018)) AS y0, least(2026, coalesce(last_year, 2026)) AS y1
  FROM holiday_rules WHERE region IS NULL
),
ry AS (SELECT r.*, CAST(y.year AS INTEGER) AS year FROM rules r, range(2018, 2027) y(year) WHERE y.year BETWEEN r.y0 AND r.y1),
e1 AS (SELECT *, year % 19 AS ea, year // 100 AS eb, year % 100 AS ec FROM ry),
e2 AS (SELECT *, eb // 4 AS ed, eb % 4 AS ee, (eb + 8) // 25 AS ef FROM e1),
e3 AS (SELECT *, (eb - ef + 1) // 3 AS eg, ec // 4 AS ei, ec % 4 AS ek FROM e2),
e4 AS (SELECT *, (19 * ea + eb - ed - eg + 15) % 30 AS eh FROM e3),
e5 AS (SELECT *, (32 + 2 * ee + 2 * ei - eh - ek) % 7 AS el FROM e4),
e6 AS (SELECT *, (ea + 11 * eh + 22 * el) // 451 AS em FROM e5),
e7 AS (SELECT *, make_date(year, CAST((eh + el - 7 * em + 114) // 31 AS INTEGER), CAST((eh + el - 7 * em + 114) % 31 + 1 AS INTEGER)) AS easter,
              make_date(year, coalesce(month, 1), 1) AS first_of_month FROM e6),
dated AS (
  SELECT country_code, holiday_name, CASE
    WHEN kind = 'fixed' THEN TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE)
    WHEN kind = 'easter' THEN CAST(easter + CAST(easter_offset AS INTEGER) AS DATE)
    WHEN kind = 'nth_weekday' AND nth >= 1 THEN
      CASE WHEN month(CAST(first_of_month + CAST((weekday - isodow(first_of_month) + 7) % 7 + 7 * (nth - 1) AS INTEGER) AS DATE)) = month
           THEN CAST(first_of_month + CAST((weekday - isodow(first_of_month) + 7) % 7 + 7 * (nth - 1) AS INTEGER) AS DATE) END
    WHEN kind = 'nth_weekday' AND nth = -1 THEN
      CAST(last_day(first_of_month) - CAST((isodow(last_day(first_of_month)) - weekday + 7) % 7 AS INTEGER) AS DATE)
    WHEN kind = 'dated' AND year(holiday_date) = year THEN holiday_date
  END AS holiday_date
  FROM e7
),
calendar AS (
  SELECT country_code, holiday_date, string_agg(DISTINCT holiday_name, '; ' ORDER BY holiday_name) AS holiday_name
  FROM dated WHERE holiday_date IS NOT NULL GROUP BY country_code, holiday_date
),
ap AS (SELECT iata_code, upper(trim(country_code)) AS cc FROM airports WHERE country_code IS NOT NULL),
enriched AS (
  SELECT v.*, oc.holiday_name IS NOT NULL AS is_origin_holiday, dc.holiday_name IS NOT NULL AS is_destination_holiday,
         oc.holiday_name AS origin_holiday_name, dc.holiday_name AS destination_holiday_name,
         CASE WHEN oc.holiday_name IS NOT NULL OR dc.holiday_name IS NOT NULL THEN 1 ELSE 0 END AS is_holiday_route,
         coalesce(oc.holiday_name, dc.holiday_name) AS holiday_name
  FROM verified v
  LEFT JOIN ap ao ON ao.iata_code = v.origin
  LEFT JOIN calendar oc ON oc.country_code = ao.cc AND oc.holiday_date = v.departure_date
  LEFT JOIN ap ad ON ad.iata_code = v.destination
  LEFT JOIN calendar dc ON dc.country_code = ad.cc AND dc.holiday_date = v.departure_date
),
c AS (SELECT DISTINCT holiday_name, origin_holiday_name, destination_holiday_name, departure_date AS holiday_date FROM enriched WHERE is_holiday_route = 1)
SELECT row_number() OVER (ORDER BY holiday_date NULLS FIRST, holiday_name NULLS FIRST, origin_holiday_name NULLS FIRST, destination_holiday_name NULLS FIRST) AS holiday_key,
       holiday_name, origin_holiday_name, destination_holiday_name, holiday_date FROM c
