import datetime as dt
import json

from helpers import document, documents_df, element, ts
from farelake.plans.bronze import import_files
from farelake.plans.deliveries import correct_holidays, deliver, reprocess_routes
from farelake.operators.holidays import enrich_holidays
from farelake.operators.offers import flatten_offers
from farelake.operators.verified import VERIFIED_KEY, verified_batch
from farelake.sources.layers import overwrite_table

AIRPORTS = "iata_code string, airport_name string, country_code string"
CALENDAR = "country_code string, holiday_date date, holiday_name string"


def lookups(spark):
    return (spark.createDataFrame([("LHR", "Heathrow ", "GB"), ("CDG", "Roissy", "FR")], AIRPORTS),
            spark.createDataFrame([("FR", dt.date(2023, 7, 14), "Fête nationale")], CALENDAR))


def table(spark, path):
    df = spark.read.parquet(path)
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_deliveries_add_only_new_dates_and_finish_stopped_runs(spark, scratch):
    first = document(1, [element(date="2023-07-14")])
    newer = document(2, [element(date="2023-07-14", amounts=("1.00", "2.00", "3.00", "4.00")), element(date="2023-07-15")],
                     fetched=ts(2023, 6, 9))
    airports, cal = lookups(spark)
    deliver(spark, documents_df(spark, []), airports, cal, scratch, 1)
    deliver(spark, documents_df(spark, [first]), airports, cal, scratch, 2)
    deliver(spark, documents_df(spark, [first, newer]), airports, cal, scratch, 3)
    names = ("verified", "enriched", "fact_flight")
    before = [table(spark, f"{scratch}/{name}") for name in names]
    deliver(spark, documents_df(spark, [first, newer]), airports, cal, scratch, 4)
    assert [table(spark, f"{scratch}/{name}") for name in names] == before
    rows = {r.departure_date.day: r for r in spark.read.parquet(f"{scratch}/fact_flight").collect()}
    assert {day: (r.added_in_run, str(r.economy), r.holiday_name) for day, r in rows.items()} == {
        14: (2, "62.50", "Fête nationale"), 15: (3, "62.50", None)}
    assert rows[14].origin_airport_name == "Heathrow"

    # A run that stopped after the verified table is finished by the next one.
    other = f"{scratch}/stopped"
    spark.read.parquet(f"{scratch}/verified").write.parquet(f"{other}/verified")
    deliver(spark, documents_df(spark, [first]), airports, cal, other, 4)
    assert [table(spark, f"{other}/{name}") for name in names] == before


def test_reprocessing_replaces_chosen_routes_only(spark, scratch):
    old = [document(1, [element()]), document(2, [element()], route="CDG-AMS"), document(3, [element()], route="BCN-FCO")]
    new = [document(4, [element(amounts=("1.00", "2.00", "3.00", "4.00"))], route=route, fetched=ts(2023, 6, 9))
           for route in ("LHR-CDG", "CDG-AMS")]
    airports, cal = lookups(spark)
    reprocess_routes(spark, documents_df(spark, old), airports, cal, scratch, ["LHR-CDG", "CDG-AMS", "BCN-FCO"])
    for _ in range(2):
        reprocess_routes(spark, documents_df(spark, new), airports, cal, scratch, ["LHR-CDG", "BCN-FCO"])
        for name in ("verified", "enriched"):
            rows = spark.read.parquet(f"{scratch}/{name}")
            assert {r.route: str(r.economy) for r in rows.collect()} == {"LHR-CDG": "1.00", "CDG-AMS": "62.50"}
            assert rows.groupBy(*VERIFIED_KEY).count().where("count > 1").isEmpty()


def test_import_quarantines_files_that_cannot_be_read(spark, scratch):
    # File texts made up for this test, some deliberately broken.
    good = json.dumps({"meta": {"count": 2}, "data": [element(), element(date="2023-07-15")]}, indent=2)
    path = "raw/fares-2023/route:LHR-CDG/Month=07/a.json"
    files = {
        1: (path, f" \n{good}\n"), 2: (path, good[:-20]), 3: (path, ""), 4: (path, None), 5: (path, "<html></html>"),
        6: (path, good + good), 7: (path, f"[{good}]"), 8: ("raw/fares/a.json", good), 9: (path, '{"data": []}'),
        10: (path, '{"errors": [{"status": 503, "title": "Unavailable"}]}'), 11: (path, good + "," + good), 12: (path, "{}"),
    }
    df = spark.createDataFrame([(k, p, ts(2023, 6, 1), body) for k, (p, body) in files.items()],
                               "response_id bigint, path string, fetched_at timestamp, body string")
    rows = import_files(spark, df, scratch).orderBy("element_no").collect()
    assert [(r.response_id, r.element_no, r.year, r.route, r.month, str(r.first)) for r in rows] == [
        (1, 1, 2023, "LHR-CDG", 7, "410.00"), (1, 2, 2023, "LHR-CDG", 7, "410.00")]
    reasons = {r.response_id: r.reason for r in spark.read.parquet(f"{scratch}/quarantine").collect()}
    assert reasons == {k: "text" for k in (2, 3, 4, 5, 6, 7, 11)} | {8: "path", 10: "Unavailable"}


def test_corrected_calendar_corrects_stored_fares_once(spark, scratch):
    airports, cal = lookups(spark)
    docs = [document(1, [element(date="2023-07-14"), element(date="2023-07-15")]), document(2, [element("LHR", "LHR")], route="LHR-LHR")]
    fares = verified_batch(flatten_offers(documents_df(spark, docs)))
    old = spark.createDataFrame([("FR", dt.date(2023, 7, 15), "Wrong day")], CALENDAR)
    overwrite_table(enrich_holidays(fares, airports, old), f"{scratch}/fares", ["route"])
    changes = {r.departure_date.day: tuple(r)[2:] for r in correct_holidays(spark, f"{scratch}/fares", airports, cal).collect()}
    assert changes == {14: (None, None, None, "Fête nationale"), 15: (None, None, "Wrong day", None)}
    assert correct_holidays(spark, f"{scratch}/fares", airports, cal).count() == 0
    overwrite_table(enrich_holidays(fares, airports, cal), f"{scratch}/right", ["route"])
    assert table(spark, f"{scratch}/fares") == table(spark, f"{scratch}/right")
