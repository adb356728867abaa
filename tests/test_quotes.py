import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from farelake.operators.quotes import (
    asof_latest_observation, first_arrivals, later_prices, nearest_horizon, normalise_quotes, validate_quotes,
)
from helpers import ts

D = dt.date
QUOTE_SCHEMA = ("quote_id long, submitted_at timestamp, ingested_at timestamp, origin string, destination string, "
                "fare_class string, booking_date date, travel_date date, price decimal(12,2), currency_code string, "
                "channel string")


def quote(qid, ingested, origin="LHR", destination="CDG", fare_class="Economy", booking=D(2024, 5, 1),
          travel=D(2024, 6, 1), price="100.00", currency="EUR"):
    return (qid, ingested - dt.timedelta(minutes=1), ingested, origin, destination, fare_class, booking, travel,
            None if price is None else Decimal(price), currency, "web")


def test_first_arrival_and_copies(spark):
    t = ts(2024, 5, 1, 10)
    rows = [quote(1, t + dt.timedelta(days=1), price="1.00"), quote(1, t), quote(1, t), quote(2, t)]
    got = {r.quote_id: (r.ingested_at, r.price, r.copies) for r in
           first_arrivals(spark.createDataFrame(rows, QUOTE_SCHEMA), with_copies=True).collect()}
    assert got[1][1] == Decimal("100.00") and got[1][2] == 3 and got[2][2] == 1


def test_validation_reasons(spark):
    t = ts(2024, 5, 1)
    airports = spark.createDataFrame([("LHR",), ("CDG",)], "iata_code string")
    rows = [quote(1, t), quote(2, t, origin=" lhr", destination="LHR"), quote(3, t, origin="XXX", fare_class="Basic"),
            quote(4, t, booking=None, travel=None, price=None), quote(5, t, travel=D(2024, 4, 1), price="0"),
            quote(6, t, origin="", fare_class=" premium economy ")]
    checked = validate_quotes(normalise_quotes(spark.createDataFrame(rows, QUOTE_SCHEMA)), airports)
    got = {r.quote_id: (r.valid, r.reasons) for r in checked.collect()}
    assert got == {1: (True, []), 2: (False, ["same_airport"]), 3: (False, ["origin", "fare_class"]),
                   4: (False, ["booking_date", "travel_date", "price"]),
                   5: (False, ["travel_before_booking", "price"]), 6: (False, ["origin"])}
    assert checked.where("quote_id = 6").first().fare_class == "PremiumEconomy"


def test_nearest_horizon_ties_to_smaller(spark):
    days = [0, 7, 8, 30, 31, 52, 53, 75, 200, -3]
    got = [r[0] for r in spark.createDataFrame([(d,) for d in days], "d int").select(nearest_horizon(F.col("d"))).collect()]
    assert got == [0, 0, 15, 15, 45, 45, 60, 60, 90, 0]


def test_asof_match_equals_brute_force(spark):
    rnd = random.Random(5)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    obs = []
    for i in range(400):
        obs.append(("A-B", rnd.choice(["Economy", "First"]), D(2024, 3, rnd.randint(1, 3)),
                    base + dt.timedelta(hours=rnd.randint(0, 24 * 40)), rnd.randint(1, 50), rnd.randint(1, 2),
                    Decimal(rnd.randint(100, 900))))
    obs.append(obs[0])  # an exact repeat
    quotes = [(q, "A-B", rnd.choice(["Economy", "First"]), D(2024, 3, rnd.randint(1, 4)),
               D(2024, 1, 1) + dt.timedelta(days=rnd.randint(-2, 45))) for q in range(300)]
    odf = spark.createDataFrame(obs, "route string, fare_class string, departure_date date, fetched_at timestamp, "
                                     "doc_id long, element_no int, price decimal(12,2)")
    qdf = spark.createDataFrame(quotes, "quote_id long, route string, fare_class string, travel_date date, booking_date date")
    got = {r.quote_id: (r.observed_price, r.observed_at) for r in asof_latest_observation(qdf, odf).collect()}
    for qid, route, cls, travel, booking in quotes:
        cands = [o for o in obs if o[0] == route and o[1] == cls and o[2] == travel and o[3].date() <= booking]
        best = max(cands, key=lambda o: (o[3], o[4], -o[5]), default=None)
        expected = (None, None) if best is None else (best[6], best[3].replace(tzinfo=None))
        actual = got.get(qid, (None, None))
        actual = (actual[0], None if actual[1] is None else actual[1].replace(tzinfo=None))
        assert actual == expected, qid


def test_lowest_later_price_equals_brute_force(spark):
    rnd = random.Random(8)
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    moment = lambda: start + dt.timedelta(hours=rnd.randint(0, 24 * 12))
    observed = [("A-B", "First", rnd.choice(["EUR", "USD"]), D(2024, 3, rnd.randint(8, 10)), moment(), Decimal(rnd.randint(1, 99))) for _ in range(150)]
    quotes = [(k, "A-B", "First", rnd.choice(["EUR", "USD", None]), D(2024, 3, rnd.randint(8, 11)), moment()) for k in range(200)]
    flight = "route string, fare_class string, currency_code string"
    found = later_prices(spark.createDataFrame(quotes, f"quote_id int, {flight}, travel_date date, submitted_at timestamp"),
                         spark.createDataFrame(observed, f"{flight}, departure_date date, fetched_at timestamp, price decimal(12,2)"))
    expected = {}
    for quote_id, *trip, submitted in quotes:
        later = [price for *other, at, price in observed if other == trip and at > submitted and at.date() <= trip[3]]
        if later:
            expected[quote_id] = min(later)
    assert dict(map(tuple, found.collect())) == expected and expected


def test_quotes_of_a_popular_flight_are_not_paired_with_its_later_prices(spark, capsys):
    flight = "route string, fare_class string, currency_code string"
    quotes = spark.createDataFrame([], f"quote_id int, {flight}, travel_date date, submitted_at timestamp")
    later_prices(quotes, spark.createDataFrame([], f"{flight}, departure_date date, fetched_at timestamp, price decimal(12,2)")).explain()
    assert "Join" not in capsys.readouterr().out
