-- holiday_calendar_coverage
WITH rules AS (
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
)
SELECT c.country_code, CAST(y.year AS INTEGER) AS year, (SELECT count(*) FROM calendar k WHERE k.country_code = c.country_code AND year(k.holiday_date) = y.year) AS holiday_dates
FROM (SELECT country_code FROM calendar UNION SELECT upper(trim(country_code)) FROM airports WHERE country_code IS NOT NULL) c, range(2018, 2027) y(year)
