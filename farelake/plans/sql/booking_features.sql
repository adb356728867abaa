-- booking_features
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
ap2 AS (SELECT iata_code, upper(trim(country_code)) AS cc FROM airports WHERE country_code IS NOT NULL),
feat AS (
  SELECT v.quote_id, v.fare_class, CAST(v.travel_date - v.booking_date AS INTEGER) AS days_until_departure,
         CAST(dayofweek(v.travel_date) + 1 AS INTEGER) AS day_of_week, CAST(month(v.travel_date) AS INTEGER) AS month,
         CAST(year(v.travel_date) AS INTEGER) AS year,
         CASE WHEN EXISTS (SELECT 1 FROM ap2 JOIN calendar c ON c.country_code = ap2.cc
                           WHERE ap2.iata_code IN (v.origin, v.destination) AND c.holiday_date = v.travel_date) THEN 1 ELSE 0 END AS holiday_flag
  FROM valid v
)
SELECT * FROM feat
