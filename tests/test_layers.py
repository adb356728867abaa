import datetime as dt
import os

from pyspark.sql import functions as F

from farelake.operators.offers import flatten_offers
from farelake.operators.verified import verified_batch
from farelake.plans.bronze import folder_report, tolerant_month_report
from farelake.plans.verified import VerifiedRun, run_verified_job
from farelake.sources.bronze import read_landing, split_error_documents, write_landing
from farelake.sources.layers import append_new_keys
from helpers import document, documents_df, element


def docs(spark):
    return documents_df(spark, [
        document(1, [element(date="2023-07-14")], month=7),
        document(2, [element(date="2023-08-01")], month=8),
        document(2, [element(date="2023-08-01")], month=8),
        document(3, None, month=9, errors=[{"status": 503, "code": 2, "title": "Unavailable", "detail": "later"}]),
        document(4, [element(origin="CDG", destination="AMS", date="2022-01-03")], route="CDG-AMS", year=2022, month=1),
    ])


def test_keyed_append_is_idempotent(spark, scratch):
    path = f"{scratch}/verified"
    batch = verified_batch(flatten_offers(docs(spark)))
    append_new_keys(spark, batch, path, ["route", "departure_date"], ["route"])
    first = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    append_new_keys(spark, batch, path, ["route", "departure_date"], ["route"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == first
    assert len(first) == 3


def test_verified_job_reruns_without_duplicates(spark, scratch):
    d = docs(spark)
    counts = {r.route: r.rows for r in run_verified_job(spark, d, scratch, "first").collect()}
    again = {r.route: r.rows for r in run_verified_job(spark, d, scratch, "second").collect()}
    assert counts == again == {"LHR-CDG": 2, "CDG-AMS": 1}
    reports = spark.read.parquet(VerifiedRun(scratch).gate_reports)
    assert reports.count() == 4 and reports.where("passed").count() == 4


def test_landing_rewrite_replaces_folders(spark, scratch):
    root = f"{scratch}/raw"
    write_landing(docs(spark), root)
    before = sorted(tuple(r) for r in folder_report(read_landing(spark, root)).collect())
    write_landing(docs(spark), root)
    after = sorted(tuple(r) for r in folder_report(read_landing(spark, root)).collect())
    assert before == after
    assert os.path.isdir(f"{root}/year=2023/route=LHR-CDG/month=8")
    back = read_landing(spark, root).where("doc_id = 1").first()
    assert back.data[0].priceMetrics[0].amount == "62.50" and back.fetched_at == dt.datetime(2023, 6, 1, 12)


def test_tolerant_read_survives_corrupt_file_and_missing_months(spark, scratch):
    root = f"{scratch}/raw"
    write_landing(docs(spark), root)
    bad = f"{root}/year=2023/route=LHR-CDG/month=10"
    os.makedirs(bad)
    with open(f"{bad}/part-broken.json", "w") as f:
        f.write('{"doc_id": 99, "data": [\n')  # deliberately truncated JSON made up for this test
    read = read_landing(spark, root, years=[2023], tolerant=True)
    loaded, rejected = split_error_documents(read)
    assert sorted(r.doc_id for r in loaded.select("doc_id").collect() if r.doc_id != 99) == [1, 2, 2]
    assert [r.doc_id for r in rejected.where(F.col("doc_id").isNotNull() & (F.col("doc_id") != 99)).collect()] == [3]
    report = {(r.route, r.year, r.month): r.status for r in
              tolerant_month_report(spark, read.where(F.col("doc_id") != 99), years=[2023]).collect()}
    assert report[("LHR-CDG", 2023, 7)] == "loaded"
    assert report[("LHR-CDG", 2023, 9)] == "rejected_only"
    assert report[("LHR-CDG", 2023, 1)] == "missing"
    assert len(report) == 12
