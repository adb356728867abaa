-- quote_validation_quarantine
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
valid AS (SELECT *, origin || '-' || destination AS route FROM vq WHERE len(reasons) = 0)
SELECT quote_id, submitted_at, origin, destination, fare_class, booking_date, travel_date, price, currency_code, len(reasons) = 0 AS valid, reasons FROM vq
