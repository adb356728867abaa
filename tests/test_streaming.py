import datetime as dt
import os
import random
from decimal import Decimal
from farelake.streaming.watches import PRICE_SCHEMA, QUOTED_SCHEMA, first_lower_prices, watch_prices
from helpers import document, documents_df, element, ts
from test_quotes import QUOTE_SCHEMA, quote


def land_files(spark, frames, folder, start=0):
    """Write each frame as one Parquet file, in arrival order, into the landing folder."""
    os.makedirs(folder, exist_ok=True)
    for i, df in enumerate(frames, start):
        df.coalesce(1).write.parquet(f"{folder}/arrival-{i:03d}")


def rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_travellers_are_notified_once_of_the_first_lower_price(spark, scratch):
    t, travel = ts(2024, 5, 2), dt.date(2024, 6, 1)

    def fare(doc_id, hours, economy, **more):
        landed = {"landed": t + dt.timedelta(hours=more.pop("landed"))} if "landed" in more else {}
        return document(doc_id, [element(date=more.pop("date", "2024-06-01"), amounts=(economy, None, None, None), **more)],
                        fetched=t + dt.timedelta(hours=hours), **landed)

    quotes = [
        [quote(1, t), quote(2, t, price="70.00"), quote(3, t, currency=None), quote(4, t, origin="XXX"), quote(1, t)],
        [quote(1, t + dt.timedelta(days=2), price="999.00"), quote(5, t), quote(6, t + dt.timedelta(hours=5))],  # 5 comes late, 1 again
        [quote(7, t, fare_class="First")],
    ]
    documents = [
        [fare(1, -1, "10.00"), fare(2, 1, "100.00"), fare(3, 2, "90.00"), fare(4, 3, "80.00", landed=2.5), fare(5, 1, "20.00", one_way=False)],
        [fare(3, 2, "90.00"), fare(6, 4, "70.00"), fare(7, 4, "5.00", currency="USD"), fare(8, 5, "5.00", date="2024-06-02")],
        [fare(9, 30, "60.00"), fare(10, 31, "50.00"), fare(11, 32, "1.00", landed=24 * 31)],  # the last one landed after the journey
    ]
    frames = [spark.createDataFrame(rows, QUOTE_SCHEMA) for rows in quotes]
    airports = spark.createDataFrame([("LHR",), ("CDG",)], "iata_code string")
    for k in range(3):  # the streams stop and go on with each arrival
        land_files(spark, [frames[k]], f"{scratch}/quotes", start=k)
        land_files(spark, [documents_df(spark, documents[k])], f"{scratch}/documents", start=k)
        for _ in range(2):
            notices = watch_prices(spark, f"{scratch}/quotes/*", frames[0].schema, f"{scratch}/documents/*", airports, f"{scratch}/watch", max_files=1)
    got = {r.quote_id: (str(r.quoted_price), str(r.lower_price)) for r in spark.read.parquet(notices).collect()}
    assert got == {1: ("100.00", "90.00"), 2: ("70.00", "60.00"), 5: ("100.00", "90.00"), 6: ("100.00", "60.00")}
    assert spark.read.parquet(notices).count() == 4
    assert spark.read.parquet(notices).where("quote_id = 1").first().travel_date == travel


def test_first_lower_price_equals_brute_force(spark):
    rnd, start = random.Random(5), ts(2024, 5, 1)
    hours = lambda most: dt.timedelta(hours=rnd.randint(0, most))
    flights = [("A-B", "First", currency, dt.date(2024, 6, day)) for currency in ("EUR", "USD", None) for day in (1, 2)]
    quotes = [(k, *rnd.choice(flights), start + hours(60), Decimal(rnd.randint(1, 60))) for k in range(300)]
    prices = [(*rnd.choice(flights), Decimal(rnd.randint(1, 99)), at, at + hours(30)) for at in (start + hours(60) for _ in range(200))]
    prices += prices[:20]  # landed twice
    found = first_lower_prices(spark.createDataFrame(quotes, QUOTED_SCHEMA), spark.createDataFrame(prices, PRICE_SCHEMA))
    expected = {}
    for quote_id, *flight, submitted, quoted in quotes:
        lower = [(landed, price, at) for *other, price, at, landed in prices if other == flight and flight[2] and at > submitted and price < quoted]
        if lower:
            expected[quote_id] = min(lower)
    got = {r.quote_id: (r.landed_at.replace(tzinfo=dt.timezone.utc), r.lower_price, r.fetched_at.replace(tzinfo=dt.timezone.utc)) for r in found.collect()}
    assert got == expected and len(expected) > 100


def test_quotes_of_a_popular_flight_are_not_paired_with_all_its_prices(spark, capsys):
    t = ts(2024, 5, 1)
    flight = ("A-B", "First", "EUR", dt.date(2024, 6, 1))
    quotes = spark.createDataFrame([(k, *flight, t, Decimal(50)) for k in range(300)], QUOTED_SCHEMA)
    prices = spark.createDataFrame([(*flight, Decimal(40), t + dt.timedelta(hours=k), t + dt.timedelta(hours=k)) for k in range(1, 301)], PRICE_SCHEMA)
    found = first_lower_prices(quotes, prices)
    assert {r.fetched_at for r in found.collect()} == {dt.datetime(2024, 5, 1, 1)}
    found.explain()
    assert "Join" not in capsys.readouterr().out
