"""Fetch planning and the fetch-attempt log: request grid, retry backlog and daily health."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import micros_between, utc_date

MAX_ATTEMPTS = 10
HTTP_OK = 200


def request_grid(routes: DataFrame, run_date: date) -> DataFrame:
    """One request per active tracked route and departure date within its fetch horizon.

    Each tracked route expands to its own date range (a generator, no join);
    a pair tracked twice yields each date once.
    """
    run = F.lit(run_date)
    active = routes.where(F.col("active"))
    start = F.greatest(run, F.col("tracked_from"))
    end = F.date_add(run, F.col("max_lead_days"))
    end = F.when(F.col("tracked_until").isNotNull(), F.least(end, F.col("tracked_until"))).otherwise(end)
    spans = active.select(F.concat_ws("-", "origin", "destination").alias("route"), "origin", "destination",
                          start.alias("_start"), end.alias("_end")).where(F.col("_start") <= F.col("_end"))
    dates = spans.withColumn("departure_date", F.explode(F.sequence("_start", "_end")))
    return (dates.groupBy("route", "departure_date")
            .agg(F.first("origin").alias("origin"), F.first("destination").alias("destination"))
            .select("route", "origin", "destination", "departure_date",
                    F.datediff("departure_date", run).alias("lead_days")))


def retry_backlog(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Requests without a successful attempt: 'retry' (with the next attempt number) or 'exhausted'."""
    last = F.struct("attempt_no", "started_at")
    per_request = attempts.groupBy("request_id").agg(
        F.max(F.coalesce(F.col("http_status") == HTTP_OK, F.lit(False))).alias("_done"),
        F.first("route").alias("route"), F.first("departure_date").alias("departure_date"),
        F.count(F.lit(1)).alias("attempts"), F.max("started_at").alias("last_started_at"),
        F.max_by("error_code", last).alias("last_error"))
    open_requests = per_request.where(~F.col("_done"))
    status = F.when(F.col("attempts") >= max_attempts, F.lit("exhausted")).otherwise(F.lit("retry"))
    return open_requests.select(
        "request_id", "route", "departure_date", "attempts", "last_started_at", "last_error", status.alias("status"),
        F.when(F.col("attempts") < max_attempts, F.col("attempts") + 1).cast("bigint").alias("next_attempt_no"))


def attempt_summary(attempts: DataFrame) -> DataFrame:
    """Daily fetch health per route, aggregated in two steps (per request, then per day) so the
    distinct request counts need no duplicate-row expansion."""
    ok = F.coalesce(F.col("http_status") == HTTP_OK, F.lit(False))
    duration_ms = micros_between("finished_at", "started_at") / F.lit(1000.0)
    per_request = (attempts.withColumn("attempt_day", utc_date("started_at"))
                   .groupBy("route", "attempt_day", "request_id").agg(
                       F.count(F.lit(1)).alias("_attempts"), F.max(ok).alias("_ok"),
                       F.count_if(~ok).alias("_failed"), F.sum(duration_ms).alias("_dur"),
                       F.count(duration_ms).alias("_timed")))
    out = per_request.groupBy("route", "attempt_day").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("_attempts").alias("attempts"),
        F.count_if("_ok").alias("succeeded"), F.sum("_failed").alias("failed_attempts"),
        F.sum("_dur").alias("_dur"), F.sum("_timed").alias("_timed"))
    return out.select("route", "attempt_day", "requests", "attempts", "succeeded", "failed_attempts",
                      F.when(F.col("_timed") > 0, F.col("_dur") / F.col("_timed")).alias("mean_duration_ms"))


def page_completeness(attempts: DataFrame, responses: DataFrame, docs: DataFrame) -> DataFrame:
    """Per fetch request: the pages that the service announced against those that landed.

    A page counts as landed whatever its content, and once however often it landed.
    """
    requests = attempts.groupBy("request_id").agg(F.min("route").alias("route"), F.min("departure_date").alias("departure_date"))
    expected = (responses.where(F.col("http_status") == HTTP_OK).groupBy("request_id")
                .agg(F.max("total_pages").alias("expected_pages")))
    landed = docs.groupBy("request_id").agg(F.collect_set("page").alias("pages"))
    none = F.array().cast("array<int>")
    pages = F.when(F.col("expected_pages") > 0, F.sequence(F.lit(1), "expected_pages")).otherwise(none)
    missing = F.array_except(pages, "pages")
    rows = (requests.join(expected, "request_id", "left").join(landed, "request_id", "left")
            .withColumn("pages", F.coalesce("pages", none)).withColumn("landed_pages", F.size("pages"))
            .withColumn("missing_pages", F.when(F.col("expected_pages").isNotNull(), missing)))
    status = (F.when(F.col("landed_pages") == 0, "not_landed").when(F.col("expected_pages").isNull(), "unknown")
              .when(F.size("missing_pages") > 0, "partial").otherwise("complete"))
    return rows.select("request_id", "route", "departure_date", "expected_pages", "landed_pages", "missing_pages",
                       status.alias("status"))


def lost_dates(attempts: DataFrame, docs: DataFrame, verified: DataFrame) -> DataFrame:
    """Requested (route, departure_date) pairs without a verified fare, and the stage that lost their prices.

    Stages in order: fetch, landing, service_error, no_offers, validation. Answers are
    reduced to one row per request before they meet the attempts.
    """
    requests = attempts.groupBy("route", "departure_date", "request_id").agg(
        F.coalesce(F.bool_or(F.col("http_status") == HTTP_OK), F.lit(False)).alias("fetched"))
    elements = F.col("data.oneWay")  # one leaf is enough to count elements
    answers = docs.groupBy("request_id").agg(
        F.count_distinct("doc_id").alias("documents"), F.bool_or(elements.isNotNull()).alias("answered"),
        F.bool_or(F.coalesce(F.size(elements), F.lit(0)) > 0).alias("offered"))
    dates = requests.join(answers, "request_id", "left").groupBy("route", "departure_date").agg(
        F.count("*").alias("requests"), F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"),
        *[F.coalesce(F.bool_or(flag), F.lit(False)).alias(flag) for flag in ("fetched", "answered", "offered")])
    lost_at = (F.when(~F.col("fetched"), "fetch").when(F.col("documents") == 0, "landing")
               .when(~F.col("answered"), "service_error").when(~F.col("offered"), "no_offers").otherwise("validation"))
    return dates.join(verified.select("route", "departure_date"), ["route", "departure_date"], "left_anti").select(
        "route", "departure_date", "requests", "documents", lost_at.alias("lost_at"))
