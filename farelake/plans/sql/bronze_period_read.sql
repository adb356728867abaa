-- bronze_period_read
SELECT route, count(*) AS documents, CAST(sum(coalesce(len(data), 0)) AS BIGINT) AS offers, CAST(count(DISTINCT (year, month)) AS INTEGER) AS months_present
FROM fare_responses WHERE year IN (2019, 2022, 2023, 2024) GROUP BY route
