import calendar
import datetime as dt
import hashlib

from dateutil.easter import easter
from pyspark.sql import functions as F

from farelake.functions.calendar import easter_sunday, fixed_date, nth_weekday
from farelake.functions.columns import (
    clean_code, hash_bucket, normalise_fare_class, parse_amount, strict_iso_date, utc_date,
)
from helpers import ts


def test_parse_amount(spark):
    rows = [("62.50",), (" 62.5",), ("12,50",), ("n/a",), ("",), (None,), ("7",), ("1.234",), ("-3.00",)]
    got = [r[0] for r in spark.createDataFrame(rows, "a string").select(parse_amount("a")).collect()]
    assert [None if g is None else float(g) for g in got] == [62.5, 62.5, None, None, None, None, 7.0, None, None]


def test_strict_iso_date(spark):
    rows = [("2023-07-14",), ("2023-02-30",), ("14/07/2023",), (None,), ("2024-02-29",), ("2023-7-14",)]
    got = [r[0] for r in spark.createDataFrame(rows, "d string").select(strict_iso_date("d")).collect()]
    assert got == [dt.date(2023, 7, 14), None, None, None, dt.date(2024, 2, 29), None]


def test_clean_code_and_fare_class(spark):
    rows = [(" lhr ", "economy"), ("", "BUSINESS "), (None, "Premium Economy"), ("cdg", " first"), ("AMS", "Basic")]
    got = spark.createDataFrame(rows, "c string, f string").select(clean_code("c"), normalise_fare_class("f")).collect()
    assert [tuple(r) for r in got] == [("LHR", "Economy"), (None, "Business"), (None, "PremiumEconomy"),
                                       ("CDG", "First"), ("AMS", None)]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(ts(2023, 1, 1, 23, 30),), (ts(2023, 1, 2, 0, 0),)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = [r[0] for r in df.select(utc_date("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [dt.date(2023, 1, 1), dt.date(2023, 1, 2)]


def test_hash_bucket_matches_md5(spark):
    texts = ["LHR-CDG|2023-07-14|Economy|42", "a", "", "Ünïcode|x"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(hash_bucket(F.col("t"))).collect()]
    assert got == [int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % 100 for t in texts]


def test_easter_matches_reference_computus(spark):
    years = spark.range(1900, 2101).select(F.col("id").cast("int").alias("y"))
    got = {r.y: r.e for r in years.select("y", easter_sunday(F.col("y")).alias("e")).collect()}
    assert got == {y: easter(y) for y in range(1900, 2101)}


def test_nth_weekday_and_fixed_dates(spark):
    cases = [(y, m, wd, n) for y in (2019, 2023, 2024) for m in (1, 2, 5, 12) for wd in range(1, 8) for n in (1, 2, -1)]
    df = spark.createDataFrame(cases, "y int, m int, wd int, n int")
    got = {(r.y, r.m, r.wd, r.n): r.d for r in
           df.select("*", nth_weekday(F.col("y"), F.col("m"), F.col("wd"), F.col("n")).alias("d")).collect()}
    for (y, m, wd, n), d in got.items():
        days = [dt.date(y, m, k) for k in range(1, calendar.monthrange(y, m)[1] + 1) if dt.date(y, m, k).isoweekday() == wd]
        assert d == (days[-1] if n == -1 else days[n - 1])
    fixed = spark.createDataFrame([(2023, 2, 30), (2024, 2, 29), (2023, 12, 25)], "y int, m int, d int")
    assert [r[0] for r in fixed.select(fixed_date(F.col("y"), F.col("m"), F.col("d"))).collect()] == [
        None, dt.date(2024, 2, 29), dt.date(2023, 12, 25)]
