-- quote_redelivery_dedupe
SELECT quote_id, timezone('UTC', submitted_at) AS submitted_at, timezone('UTC', ingested_at) AS ingested_at, origin, destination, fare_class, booking_date, travel_date, price, currency_code, channel, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY quote_id ORDER BY ingested_at) AS rn, count(*) OVER (PARTITION BY quote_id) AS copies FROM ticket_quotes) WHERE rn = 1
