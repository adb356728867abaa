import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from farelake.operators.offers import (
    MASK_BANDS, flatten_offers, latest_class_prices, mask_fares, unpivot_fares, validate_offers,
)
from farelake.operators.verified import verified_batch
from helpers import document, documents_df, element, ts


def test_flatten_golden_cases(spark):
    docs = documents_df(spark, [
        document(1, [element()]),
        document(2, [element(date="2023-07-15"), element(origin=" lhr", destination="cdg ", currency="eur ")]),
        document(3, []),
        document(4, None, errors=[{"status": 500, "code": 1, "title": "Server error", "detail": "x" * 2500}]),
        document(5, [element(amounts=("1.00", "2.00", "3.00", "4.00", "5.00"))]),
        document(6, [element(amounts=("1.00", "2.00", "3.00"))]),
        document(7, [element(amounts=("n/a", "12,50", "", " 9.99"), date="2023-02-30")]),
        document(8, [element(origin=None, destination="", amounts=None, date="14/07/2023", currency="")]),
        document(1, [element()]),  # the same file landed twice
    ])
    rows = {(r.doc_id, r.element_no): r for r in flatten_offers(docs).collect()}
    assert sorted(rows) == [(1, 1), (2, 1), (2, 2), (5, 1), (6, 1), (7, 1), (8, 1)]
    assert flatten_offers(docs).count() == 8
    r = rows[(1, 1)]
    assert (r.origin, r.destination, r.departure_date, r.currency_code, r.one_way) == (
        "LHR", "CDG", dt.date(2023, 7, 14), "EUR", True)
    assert [r.economy, r.premium_economy, r.business, r.first] == [
        Decimal("62.50"), Decimal("161.00"), Decimal("275.25"), Decimal("410.00")]
    assert (rows[(2, 2)].origin, rows[(2, 2)].destination, rows[(2, 2)].currency_code) == ("LHR", "CDG", "EUR")
    assert rows[(5, 1)].first == Decimal("4.00")
    assert rows[(6, 1)].first is None and rows[(6, 1)].business == Decimal("3.00")
    r7 = rows[(7, 1)]
    assert (r7.economy, r7.premium_economy, r7.business, r7.first, r7.departure_date) == (
        None, None, None, Decimal("9.99"), None)
    r8 = rows[(8, 1)]
    assert (r8.origin, r8.destination, r8.currency_code, r8.economy, r8.departure_date) == (None, None, None, None, None)


def test_validation_reasons_in_order(spark):
    docs = documents_df(spark, [
        document(1, [element(), element(origin=None, currency=None), element(amounts=[]),
                     element(destination=" ", date="bad", amounts=None)]),
    ])
    got = {r.element_no: (r.valid, r.reasons) for r in
           validate_offers(flatten_offers(docs, with_metric_count=True)).collect()}
    assert got == {1: (True, []), 2: (False, ["origin", "currency_code"]), 3: (False, ["price_metrics"]),
                   4: (False, ["destination", "departure_date", "price_metrics"])}


def test_unpivot_keeps_null_prices(spark):
    docs = documents_df(spark, [document(1, [element(amounts=("1.00", "n/a"))])])
    rows = unpivot_fares(flatten_offers(docs), ["doc_id", "element_no"]).collect()
    assert [(r.fare_class, r.price) for r in rows] == [
        ("Economy", Decimal("1.00")), ("PremiumEconomy", None), ("Business", None), ("First", None)]


def test_latest_price_ties(spark):
    t = ts(2023, 5, 1)
    docs = documents_df(spark, [
        document(10, [element(amounts=("10.00", "1", "1", "1"))], fetched=t),
        document(11, [element(amounts=("11.00", "1", "1", "1")), element(amounts=("12.00", "1", "1", "1"))], fetched=t),
        document(9, [element(amounts=("99.00", "1", "1", "1"))], fetched=t - dt.timedelta(days=1)),
        document(11, [element(amounts=("11.00", "1", "1", "1")), element(amounts=("12.00", "1", "1", "1"))], fetched=t),
    ])
    best = latest_class_prices(flatten_offers(docs)).where(F.col("fare_class") == "Economy").collect()
    assert [(r.doc_id, r.element_no, r.price) for r in best] == [(11, 1, Decimal("11.00"))]


def test_verified_batch_picks_latest_usable_offer(spark):
    t = ts(2023, 5, 1)
    docs = documents_df(spark, [
        document(1, [element(amounts=("10.00", "20.00", "30.00", "40.00"))], fetched=t),
        document(2, [element(amounts=("11.00", "21.00", "31.00", None))], fetched=t + dt.timedelta(hours=1)),
        document(3, [element(date="2023-07-15", currency=None)], fetched=t),
    ])
    rows = verified_batch(flatten_offers(docs)).collect()
    assert [(r.route, r.departure_date, r.economy) for r in rows] == [("LHR-CDG", dt.date(2023, 7, 14), Decimal("10.00"))]


def test_masking_is_banded_and_partition_independent(spark):
    docs = documents_df(spark, [document(i, [element(date=f"2023-07-{d:02d}")]) for i, d in enumerate(range(1, 29))])
    verified = verified_batch(flatten_offers(docs))
    a = {r.departure_date: r for r in mask_fares(verified, seed=7).collect()}
    b = {r.departure_date: r for r in mask_fares(verified.repartition(5), seed=7).collect()}
    assert a == b
    for r in a.values():
        for column, (lo, hi) in MASK_BANDS.items():
            assert Decimal(lo) / 100 <= r[column] <= Decimal(hi) / 100
    c = mask_fares(verified, seed=8).collect()
    assert any(x.economy != a[x.departure_date].economy for x in c)
