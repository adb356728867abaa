import datetime as dt

from farelake.operators.offers import flatten_offers
from farelake.operators.quality import duplicate_keys, duplicate_rows, quality_gate
from farelake.plans.quality import gate_batch
from helpers import document, documents_df, element


def gate(spark, elements, route="LHR-CDG"):
    docs = documents_df(spark, [document(i + 1, [e], route=route) for i, e in enumerate(elements)])
    return {r.route: (r.rows, r.passed, r.reason, r.detail) for r in quality_gate(flatten_offers(docs)).collect()}


def test_gate_outcomes(spark):
    ok = [element(date="2023-07-14"), element(date="2023-07-15")]
    assert gate(spark, ok) == {"LHR-CDG": (2, True, None, None)}
    assert gate(spark, [element(), element()]) == {"LHR-CDG": (2, False, "duplicate_rows", 1)}
    two_prices = [element(), element(amounts=("1.00", "2.00", "3.00", "4.00"))]
    assert gate(spark, two_prices) == {"LHR-CDG": (2, False, "duplicate_keys", 1)}
    null_business = [element(date="2023-07-14"), element(date="2023-07-15", amounts=("1.00", "2.00", "n/a", "4.00"))]
    assert gate(spark, null_business) == {"LHR-CDG": (2, False, "null_business", 1)}
    key_and_null = [element(), element(amounts=("1.00", None, "3.00", "4.00"))]
    assert gate(spark, key_and_null) == {"LHR-CDG": (2, False, "duplicate_keys", 1)}
    null_dates = [element(date=None), element(date="bad", amounts=("9.00", "9.00", "9.00", "9.00"))]
    assert gate(spark, null_dates) == {"LHR-CDG": (2, False, "duplicate_keys", 1)}
    assert gate(spark, []) == {}


def test_routes_are_gated_separately(spark):
    docs = documents_df(spark, [document(1, [element()], route="LHR-CDG"),
                                document(2, [element(origin="CDG", destination="AMS")], route="CDG-AMS")])
    got = {r.route: r.passed for r in quality_gate(flatten_offers(docs)).collect()}
    assert got == {"LHR-CDG": True, "CDG-AMS": True}


def test_duplicate_counts(spark):
    docs = documents_df(spark, [document(1, [element(), element(), element(date=None)]),
                                document(2, [element(date=None)])])
    offers = flatten_offers(docs)
    assert [tuple(r) for r in duplicate_rows(offers).collect()] == [("LHR-CDG", 4, 2, 2)]
    assert sorted((r.departure_date is None, r.rows) for r in duplicate_keys(offers, ["route", "departure_date"]).collect()) == [
        (False, 2), (True, 2)]
    assert dt.date(2023, 7, 14) in [r.departure_date for r in duplicate_keys(offers, ["route", "departure_date"]).collect()]


def test_passing_routes_are_appended_and_reports_kept(spark, scratch):
    good = flatten_offers(documents_df(spark, [document(1, [element()])]))
    bad = flatten_offers(documents_df(spark, [document(2, [element(), element()], route="BAD-CDG")]))
    for batch in (good, bad):
        gate_batch(spark, batch, scratch)
    assert [r.route for r in spark.read.parquet(f"{scratch}/verified").collect()] == ["LHR-CDG"]
    assert sorted((r.route, r.passed) for r in spark.read.parquet(f"{scratch}/gate_reports").collect()) == [
        ("BAD-CDG", False), ("LHR-CDG", True)]
