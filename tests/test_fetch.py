import datetime as dt
import json
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from farelake.sources.fetch import fetch_one, fetch_pages, land_fetched, pages_as_documents
from farelake.sources.runs import PAGE_COLUMNS, land_run, latest_pages, read_runs
from helpers import ts


def made_up_transport():
    """A fake price service made up for this test: request 1 has two pages, request 2 fails twice,
    request 3 always times out."""
    def call(request, page, attempt):
        rid = request["request_id"]
        if rid == 2 and attempt <= 2:
            return {"status": 503, "error_code": "UNAVAILABLE"}
        if rid == 3:
            return {"status": None, "error_code": "TIMEOUT"}
        body = {"meta": {"count": 1, "links": {"self": f"r{rid}p{page}"}},
                "data": [{"origin": {"iataCode": "LHR"}, "destination": {"iataCode": "CDG"},
                          "departureDate": str(request["departure_date"]), "currencyCode": "EUR", "oneWay": True,
                          "priceMetrics": [{"amount": "10.00"}] * 4}]}
        return {"status": 200, "body": json.dumps(body), "has_next": rid == 1 and page == 1}
    return call


def test_fetch_one_retries_and_pages():
    transport = made_up_transport()
    req = {"request_id": 2, "route": "LHR-CDG", "departure_date": dt.date(2024, 7, 1)}
    rows = list(fetch_one(transport, req, max_attempts=10, wait_seconds=0))
    attempts = [(r["attempt_no"], r["http_status"], r["error_code"]) for r in rows if r["kind"] == "attempt"]
    assert attempts == [(1, 503, "UNAVAILABLE"), (2, 503, "UNAVAILABLE"), (3, 200, None)]
    given_up = list(fetch_one(transport, {**req, "request_id": 3}, max_attempts=10, wait_seconds=0))
    assert len(given_up) == 10 and all(r["http_status"] is None for r in given_up)


def test_fetched_pages_of_each_run_stay_and_a_replay_adds_nothing(spark, scratch):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # ship the made-up transport to the workers
    requests = spark.createDataFrame([(i, "LHR-CDG", dt.date(2024, 7, i)) for i in (1, 2, 3)],
                                     "request_id long, route string, departure_date date")
    fetched = fetch_pages(requests, made_up_transport, parallelism=3, wait_seconds=0)
    fetched.write.parquet(f"{scratch}/fetched")
    fetched = spark.read.parquet(f"{scratch}/fetched")
    pages = sorted((r.request_id, r.page) for r in fetched.where("kind = 'page'").collect())
    assert pages == [(1, 1), (1, 2), (2, 1)]
    assert fetched.where("kind = 'attempt' and request_id = 3").count() == 10
    for run in ("2024/1", "2024/2", "2024/2"):  # both runs ask for the same requests
        land_fetched(fetched, f"{scratch}/runs", run)
    landed = read_runs(spark, f"{scratch}/runs")
    assert sorted((r.run_id, r.request_id, r.page) for r in landed.collect()) == [
        (run, *page) for run in ("2024/1", "2024/2") for page in pages]
    assert landed.select("response_id").distinct().count() == 6
    docs = pages_as_documents(landed.where("run_id = '2024/1'")).collect()
    assert sorted((d.request_id, d.year, d.month, d.data[0].priceMetrics[0].amount) for d in docs) == [
        (1, 2024, 7, "10.00"), (1, 2024, 7, "10.00"), (2, 2024, 7, "10.00")]


def test_landed_runs_keep_the_latest_answer_and_finish_stopped_deliveries(spark, scratch):
    day, path = dt.date(2024, 7, 1), f"{scratch}/runs"
    answers = [("A-B", day, 1, 1, 10, ts(2024, 6, 1, 9), "old"), ("A-B", day, 1, 2, 11, ts(2024, 6, 1, 9, 0, 0, 5), None),
               ("A-B", day, 2, 1, 12, ts(2024, 6, 1, 9), "{"), ("A-B", day, 2, 1, 13, ts(2024, 6, 1, 9), "")]
    june = spark.createDataFrame(answers, PAGE_COLUMNS)
    july = june.where("page = 2").withColumn("body", F.lit("july"))
    land_run(june.where("response_id in (10, 13)"), path, "2024-06")  # a run that stopped halfway
    for pages, run in ((june, "2024-06"), (july, "2024-07"), (june, "2024-06")):
        land_run(pages, path, run)
    assert read_runs(spark, path).count() == 6
    rows = latest_pages(read_runs(spark, path)).orderBy("run_id", "page").collect()
    assert [(r.run_id, r.page, r.response_id, r.body) for r in rows] == [
        ("2024-06", 1, 11, None), ("2024-06", 2, 13, ""), ("2024-07", 2, 13, "july")]
