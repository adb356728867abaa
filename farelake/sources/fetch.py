"""Fetch price documents from the price-metrics service: paged, retried, distributed over tasks.

The HTTP client is supplied by the caller as a *transport factory*: a
picklable function that builds a transport on the executor. A transport is
called as ``transport(request, page, attempt)`` with the request's row as a
dict and returns a dict with ``status`` (int or None on timeout), ``body``
(the page's JSON text on success), ``error_code`` and ``has_next``.

Requests are spread over ``parallelism`` tasks; each task works through its
requests one by one, so the parallelism also caps the request rate. A task
retry repeats its calls, so fetched pages are landed before any reuse.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.sources.layers import table_exists
from farelake.sources.raw_files import FILE_BODY
from farelake.sources.runs import land_run, read_runs

MAX_ATTEMPTS = 10
RETRY_WAIT_SECONDS = 30.0

FETCH_SCHEMA = ("request_id long, route string, departure_date date, kind string, attempt_no int, page int, "
                "started_at timestamp, finished_at timestamp, http_status int, error_code string, body string")


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _fetch_partition(make_transport: Callable, max_attempts: int, wait_seconds: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make_transport()
        for requests in batches:
            for request in requests.to_dict("records"):
                for row in fetch_one(transport, request, max_attempts, wait_seconds):
                    yield pd.DataFrame([row], columns=[c.split()[0] for c in FETCH_SCHEMA.split(", ")])
    return run


def fetch_one(transport: Callable, request: dict, max_attempts: int = MAX_ATTEMPTS,
              wait_seconds: float = RETRY_WAIT_SECONDS) -> Iterator[dict]:
    """All pages of one request, each as soon as it came. One 'attempt' row per try; one 'page' row per page received.

    An attempt walks the pages from where the previous attempt stopped; a
    failed page fails the attempt, and after ``max_attempts`` failures the
    request is given up.
    """
    base = {"request_id": request["request_id"], "route": request["route"],
            "departure_date": request["departure_date"]}
    page = 1
    for attempt in range(1, max_attempts + 1):
        started = _now()
        ok = True
        status, error = None, None
        while True:
            reply = transport(request, page, attempt)
            status, error = reply.get("status"), reply.get("error_code")
            if status != 200:
                ok = False
                break
            yield {**base, "kind": "page", "attempt_no": attempt, "page": page, "started_at": started,
                   "finished_at": _now(), "http_status": 200, "error_code": None, "body": reply.get("body")}
            if not reply.get("has_next"):
                break
            page += 1
        yield {**base, "kind": "attempt", "attempt_no": attempt, "page": page, "started_at": started,
               "finished_at": _now(), "http_status": status, "error_code": None if ok else error, "body": None}
        if ok:
            break
        if attempt < max_attempts and wait_seconds > 0:
            time.sleep(wait_seconds)


def fetch_pages(requests: DataFrame, make_transport: Callable, parallelism: int = 8,
                max_attempts: int = MAX_ATTEMPTS, wait_seconds: float = RETRY_WAIT_SECONDS) -> DataFrame:
    """Fetch every request (columns request_id, route, departure_date, plus whatever the transport reads).

    Returns attempt and page rows (``kind``); Arrow moves whole batches between
    the JVM and Python.
    """
    fn = _fetch_partition(make_transport, max_attempts, wait_seconds)
    return requests.repartition(parallelism).mapInPandas(fn, FETCH_SCHEMA)


def pages_as_documents(pages: DataFrame) -> DataFrame:
    """Landed pages as documents, filed by their departure year, route and month."""
    body = F.from_json("body", FILE_BODY).alias("b")
    return pages.select(
        F.col("response_id").alias("doc_id"), "request_id", "page", F.year("departure_date").alias("year"), "route",
        F.month("departure_date").alias("month"), F.col("received_at").alias("fetched_at"),
        F.current_timestamp().alias("landed_at"), body).select(
        "doc_id", "request_id", "page", "year", "route", "month", "fetched_at", "landed_at", "b.meta", "b.data",
        "b.errors")


def land_fetched(fetched: DataFrame, path: str, run_id: str) -> None:
    """Land the pages of a fetch run; landing the same ones again adds nothing.

    ``fetched`` is read from storage, as computing it anew would fetch again. Pages are
    numbered after the largest number of the table, so that no two share one.
    """
    spark = fetched.sparkSession
    last = read_runs(spark, path).agg(F.max("response_id")).first()[0] if table_exists(spark, path) else None
    pages = fetched.where(F.col("kind") == "page").withColumn("received_at", F.col("finished_at")).withColumn(
        "response_id", F.monotonically_increasing_id() + F.lit((last or 0) + 1))
    land_run(pages, path, run_id, answer=("request_id", "page", "received_at"))
