import datetime as dt
import random
from decimal import Decimal

from farelake.plans.fares import cheapest_dates, fill_daily, previous_date_change, rolling_week_average

D = dt.date
PRICES = "route string, fare_class string, departure_date date, price decimal(12,2)"


def sample(rnd):
    days = sorted(rnd.sample(range(60), 25))
    return [("A-B", "Economy", D(2024, 1, 1) + dt.timedelta(days=d), Decimal(rnd.randint(50, 99))) for d in days]


def test_rolling_week_matches_brute_force(spark):
    rows = sample(random.Random(1))
    got = {r.departure_date: (r.days_in_window, r.avg_7d) for r in
           rolling_week_average(spark.createDataFrame(rows, PRICES)).collect()}
    for _, _, d, _ in rows:
        window = [p for _, _, e, p in rows if d - dt.timedelta(days=6) <= e <= d]
        assert got[d][0] == len(window)
        assert abs(got[d][1] - float(sum(window)) / len(window)) < 1e-9


def test_previous_date_change(spark):
    rows = [("A-B", "Economy", D(2024, 1, 1), Decimal("10.00")), ("A-B", "Economy", D(2024, 1, 5), Decimal("15.00")),
            ("A-B", "First", D(2024, 1, 5), Decimal("0.00")), ("A-B", "First", D(2024, 1, 6), Decimal("5.00"))]
    got = {(r.fare_class, r.departure_date): (r.prev_departure_date, r.change, r.pct_change) for r in
           previous_date_change(spark.createDataFrame(rows, PRICES)).collect()}
    assert got[("Economy", D(2024, 1, 1))] == (None, None, None)
    assert got[("Economy", D(2024, 1, 5))] == (D(2024, 1, 1), Decimal("5.00"), 0.5)
    assert got[("First", D(2024, 1, 6))] == (D(2024, 1, 5), Decimal("5.00"), None)


def test_cheapest_dates_ties_to_earlier(spark):
    rows = [("A-B", "Economy", D(2024, 1, d), Decimal(p)) for d, p in [(1, 5), (2, 3), (3, 3), (4, 1), (5, 9)]]
    got = [(r.rank, r.departure_date) for r in cheapest_dates(spark.createDataFrame(rows, PRICES)).orderBy("rank").collect()]
    assert got == [(1, D(2024, 1, 4)), (2, D(2024, 1, 2)), (3, D(2024, 1, 3))]


def test_fill_daily_matches_brute_force(spark):
    rnd = random.Random(2)
    rows = [(r, None, None, d, None, None, None, p, p, p, p) for r in ("A-B", "C-D")
            for _, _, d, p in sample(rnd)]
    schema = ("route string, origin string, destination string, departure_date date, currency_code string, "
              "one_way boolean, fetched_at timestamp, economy decimal(12,2), premium_economy decimal(12,2), "
              "business decimal(12,2), first decimal(12,2)")
    got = {(r.route, r.departure_date): (r.source_date, r.filled, r.economy) for r in
           fill_daily(spark.createDataFrame(rows, schema)).collect()}
    for route in ("A-B", "C-D"):
        known = {d: p for r, *_rest in rows if r == route for d, p in [(_rest[2], _rest[6])]}
        day, last = min(known), max(known)
        while day <= last:
            source = max(k for k in known if k <= day)
            assert got.pop((route, day)) == (source, source != day, known[source])
            day += dt.timedelta(days=1)
    assert not got
