"""Fetch planning and fetch-log reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import utc_date
from farelake.operators.fetch import attempt_summary, lost_dates, page_completeness, request_grid, retry_backlog
from farelake.plans import common
from farelake.session import job_folder
from farelake.sources import tables
from farelake.sources.bronze import VERIFIED_YEARS
from farelake.sources.layers import overwrite_table, read_layer

DEFAULT_RUN_DATE = date(2024, 6, 1)
DEFAULT_AS_OF = date(2025, 1, 1)
STALE_AFTER_DAYS = 7


def fare_request_grid(spark: SparkSession, root: str, run_date: date = DEFAULT_RUN_DATE) -> DataFrame:
    """One planned price request per active tracked route and departure date."""
    return request_grid(tables.watched_routes(spark, root), run_date)


def fetch_retry_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Requests a restarted fetch run must retry, and those given up; written as the resume list."""
    path = f"{job_folder(spark, 'fetch_backlog')}/resume"
    overwrite_table(retry_backlog(tables.fetch_attempts(spark, root)), path)
    return read_layer(spark, path)


def fetch_attempt_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily fetch health per route."""
    return attempt_summary(tables.fetch_attempts(spark, root))


def route_freshness_report(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """For each active tracked route, its latest fetch and departure date and whether it is stale."""
    routes = tables.watched_routes(spark, root).where(F.col("active")).select(
        "route_id", F.concat_ws("-", "origin", "destination").alias("route"))
    fetched = common.documents(spark, root).groupBy("route").agg(F.max("fetched_at").alias("last_fetched_at"))
    departures = common.offers(spark, root).groupBy("route").agg(F.max("departure_date").alias("last_departure_date"))
    out = routes.join(fetched, "route", "left").join(departures, "route", "left")
    days = F.datediff(F.lit(as_of), utc_date("last_fetched_at"))
    return out.select("route_id", "route", "last_fetched_at", "last_departure_date", days.alias("days_since_fetch"),
                      (F.col("last_fetched_at").isNull() | (days > STALE_AFTER_DAYS)).alias("stale"))


def fetch_page_completeness(spark: SparkSession, root: str) -> DataFrame:
    """For every fetch request, the announced pages that never landed."""
    return page_completeness(tables.fetch_attempts(spark, root), tables.service_responses(spark, root),
                             common.documents(spark, root))


def lost_departure_dates(spark: SparkSession, root: str, years=VERIFIED_YEARS) -> DataFrame:
    """Requested departure dates of the verified years without a verified fare, and where their prices were lost."""
    attempts = tables.fetch_attempts(spark, root).where(F.year("departure_date").isin(list(years)))
    return lost_dates(attempts, common.documents(spark, root), common.verified(spark, root))
