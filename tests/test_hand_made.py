"""Operators over a few rows made up for these tests, with the results written out."""

import datetime as dt
import os
from decimal import Decimal

from helpers import document, documents_df, element, ts
from pyspark.sql import functions as F

from farelake.operators.fetch import lost_dates, page_completeness, request_grid
from farelake.operators.holidays import enrich_holidays
from farelake.operators.offers import drop_missing_fares, fill_defaults, flatten_offers
from farelake.operators.pricing import monthly_baseline
from farelake.operators.quality import null_counts, row_counts
from farelake.operators.quotes import booking_features, horizon_rows
from farelake.operators.star import dim_currency, dim_holiday, new_holiday_keys
from farelake.operators.verified import verified_batch, verified_prices
from farelake.plans.star import export_fact
from farelake.sources.bronze import damaged_files, write_landing
from farelake.sources.layers import append_evolving, partition_folder, read_layer, replace_routes
from farelake.sources.raw_files import parse_files

D = dt.date


def lookups(spark):
    airports = spark.createDataFrame([("LHR", "gb "), ("CDG", "FR"), ("XXX", None)], "iata_code string, country_code string")
    cal = spark.createDataFrame([("FR", D(2023, 7, 14), "Fête"), ("GB", D(2023, 7, 14), "Feast"), ("FR", D(2023, 8, 15), "Août")],
                                "country_code string, holiday_date date, holiday_name string")
    return airports, cal


def fares(spark):
    docs = [document(1, [element(date="2023-07-14"), element(date="2023-08-15"), element(date="2023-08-16", currency="GBP")]),
            document(2, [element("CDG", "XXX", date="2023-08-15")], route="CDG-XXX")]
    return verified_batch(flatten_offers(documents_df(spark, docs)))


def test_request_grid_covers_each_tracked_range_once(spark):
    routes = [("LHR", "CDG", D(2024, 1, 1), None, True, 2), ("LHR", "CDG", D(2024, 6, 3), None, True, 3),
              ("CDG", "AMS", D(2024, 1, 1), D(2024, 6, 1), True, 9), ("AMS", "LHR", D(2024, 1, 1), None, False, 9),
              ("BCN", "FCO", D(2024, 7, 1), None, True, 5)]
    df = spark.createDataFrame(routes, "origin string, destination string, tracked_from date, tracked_until date, active boolean, max_lead_days int")
    rows = request_grid(df, D(2024, 6, 1)).collect()
    assert sorted((r.route, r.departure_date.day, r.lead_days) for r in rows) == [
        ("CDG-AMS", 1, 0), ("LHR-CDG", 1, 0), ("LHR-CDG", 2, 1), ("LHR-CDG", 3, 2), ("LHR-CDG", 4, 3)]


def test_missing_fares_are_dropped_filled_and_counted(spark):
    rows = [("A-B", Decimal(1), None, None), ("A-B", None, None, "EUR"), ("C-D", Decimal(2), Decimal(3), "USD")]
    df = spark.createDataFrame(rows, "route string, economy decimal(12,2), first decimal(12,2), currency_code string")
    assert [r.route for r in drop_missing_fares(df, ["economy", "first"]).collect()] == ["C-D"]
    assert sorted(r.currency_code for r in fill_defaults(df, {"currency_code": "GBP"}).collect()) == ["EUR", "GBP", "USD"]
    assert sorted(map(tuple, null_counts(df, columns=["economy", "first"]).collect())) == [("A-B", 1, 2), ("C-D", 0, 0)]
    assert sorted(map(tuple, row_counts(df, ["route"]).collect())) == [("A-B", 2), ("C-D", 1)]


def test_holiday_dimension_keeps_its_keys(spark):
    enriched = enrich_holidays(fares(spark), *lookups(spark)).cache()
    found = {(r.route, r.departure_date): (r.is_holiday_route, r.holiday_name, r.destination_holiday_name) for r in enriched.collect()}
    assert found == {("LHR-CDG", D(2023, 7, 14)): (1, "Feast", "Fête"), ("LHR-CDG", D(2023, 8, 15)): (1, "Août", "Août"),
                     ("LHR-CDG", D(2023, 8, 16)): (0, None, None), ("CDG-XXX", D(2023, 8, 15)): (1, "Août", None)}
    whole = dim_holiday(enriched)
    assert [(r.holiday_key, r.holiday_date, r.origin_holiday_name) for r in whole.orderBy("holiday_key").collect()] == [
        (1, D(2023, 7, 14), "Feast"), (2, D(2023, 8, 15), None), (3, D(2023, 8, 15), "Août")]
    stored = whole.where("holiday_key = 2").withColumn("holiday_key", F.lit(7).cast("bigint"))
    new = new_holiday_keys(whole, stored)
    assert sorted((r.holiday_key, r.origin_holiday_name) for r in new.collect()) == [(8, "Feast"), (9, "Août")]
    assert new_holiday_keys(whole, stored.union(new)).count() == 0
    assert sorted(map(tuple, dim_currency(fares(spark)).collect())) == [("EUR", 2, 3), ("GBP", 1, 1)]


def test_features_baselines_and_horizons(spark):
    quotes = [(1, "Economy", "LHR", "CDG", D(2023, 7, 1), D(2023, 7, 14)), (2, "First", "CDG", "XXX", D(2023, 8, 16), D(2023, 8, 16))]
    valid = spark.createDataFrame(quotes, "quote_id int, fare_class string, origin string, destination string, booking_date date, travel_date date")
    features = booking_features(valid, *lookups(spark))
    assert sorted(map(tuple, features.collect())) == [(1, "Economy", 13, 6, 7, 2023, 1), (2, "First", 0, 4, 8, 2023, 0)]
    rows = horizon_rows(features).where("quote_id = 1").collect()
    assert sorted((r.horizon, r.days_until_departure, r.holiday_flag) for r in rows) == [(h, h, 1) for h in (0, 15, 45, 60, 90)]
    prices = [("A-B", D(2022, 7, 1), "EUR", "Economy", Decimal(10)), ("A-B", D(2023, 7, 9), "EUR", "Economy", Decimal(20)),
              ("A-B", D(2023, 8, 9), "EUR", "Economy", Decimal(50))]
    df = spark.createDataFrame(prices, "route string, departure_date date, currency_code string, fare_class string, price decimal(12,2)")
    assert sorted((r.month, r.rows, r.avg_price) for r in monthly_baseline(df).collect()) == [(7, 2, 15.0), (8, 1, 50.0)]
    assert verified_prices(fares(spark)).count() == 16


def test_layers_take_new_columns_and_odd_route_names(spark, scratch):
    append_evolving(spark.createDataFrame([(1,)], "a int"), f"{scratch}/evolving")
    append_evolving(spark.createDataFrame([(2, "x")], "a int, b string"), f"{scratch}/evolving")
    assert sorted(map(tuple, read_layer(spark, f"{scratch}/evolving", merge_schema=True).collect())) == [(1, None), (2, "x")]
    routes = ["A:B/C", "D-E", "F G"]
    fact = spark.createDataFrame([(route, k) for k, route in enumerate(routes)], "route string, n int")
    for _ in range(2):  # exporting again replaces
        export_fact(fact, f"{scratch}/fact")
    assert sorted(read_layer(spark, f"{scratch}/fact").select("route", "n").collect()) == sorted(fact.collect())
    assert all(os.path.isdir(partition_folder(f"{scratch}/fact", "route", route)) for route in routes)
    assert [r.n for r in read_layer(spark, f"{scratch}/fact", routes=["D-E"]).collect()] == [1]
    replace_routes(fact.where("false"), f"{scratch}/fact", ["A:B/C"])
    assert sorted(r.route for r in read_layer(spark, f"{scratch}/fact").collect()) == ["D-E", "F G"]


def test_pages_and_dates_that_got_lost(spark):
    day = D(2023, 7, 14)
    attempts = spark.createDataFrame([(k, "A-B", day + dt.timedelta(days=k), status) for k, status in enumerate([200, 200, 200, 503, 200, 200])],
                                     "request_id bigint, route string, departure_date date, http_status int")
    responses = spark.createDataFrame([(0, 200, 2), (1, 200, 3), (2, 200, None), (4, 200, 1)], "request_id bigint, http_status int, total_pages int")
    docs = documents_df(spark, [document(1, [element()], request_id=0), document(2, [], request_id=0, page=2), document(3, None, request_id=1, page=2),
                                document(4, [], request_id=2), document(5, [element()], request_id=5)])
    found = {r.request_id: (r.expected_pages, r.landed_pages, r.missing_pages, r.status) for r in page_completeness(attempts, responses, docs).collect()}
    assert found == {0: (2, 2, [], "complete"), 1: (3, 1, [1, 3], "partial"), 2: (None, 1, None, "unknown"), 3: (None, 0, None, "not_landed"),
                     4: (1, 0, [1], "not_landed"), 5: (None, 1, None, "unknown")}
    verified = spark.createDataFrame([("A-B", day)], "route string, departure_date date")
    lost = {r.departure_date.day - 14: r.lost_at for r in lost_dates(attempts, docs, verified).collect()}
    assert lost == {1: "service_error", 2: "no_offers", 3: "fetch", 4: "landing", 5: "validation"}


def test_damaged_and_unreadable_files_are_named(spark, scratch):
    write_landing(documents_df(spark, [document(1, [element()]), document(2, [element()], month=8)]), scratch)
    folder = f"{scratch}/year=2023/route=LHR-CDG/month=8"
    with open(f"{folder}/cut.json", "w") as file:
        file.write('{"doc_id": 9, "page": 1}\n{"doc_id": 10, "data": [')  # cut short for this test
    open(f"{folder}/nothing.json", "w").close()
    assert [(r.path.rsplit("/", 1)[1], r.documents, r.damaged_lines) for r in damaged_files(spark, scratch).collect()] == [("cut.json", 1, 1)]

    path = "raw/fares-2023/route:A-B/Month=01/x.json"
    # Texts made up for this test; most are deliberately broken.
    texts = {'{"data": []}': "read", ' {"errors": [{"title": "text"}]}\n': "read", '{"data": []}] broken {': "unreadable", '{"data": []}, {"data": []}': "unreadable",
             '{"data": [': "unreadable", "[]": "unreadable", " \t\n": "empty", "": "empty", "{}": "read", '{"data": []} x': "unreadable", "<html>": "unreadable"}
    files = spark.createDataFrame([(path, text) for text in texts] + [(path, None), ("other.json", "{}")], "path string, body string")
    status = {(r.path, r.body): r.status for r in parse_files(files).collect()}
    assert status == {**{(path, text): expected for text, expected in texts.items()}, (path, None): "empty", ("other.json", "{}"): "bad_path"}
