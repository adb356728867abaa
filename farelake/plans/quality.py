"""Quality reports over the landed documents and their offers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import PRICE_COLUMNS, clean_code, micros_between
from farelake.operators.offers import distinct_offers, flatten_offers
from farelake.operators.quality import (
    duplicate_keys, duplicate_rows, null_counts, passing_rows, quality_gate, row_counts,
)
from farelake.plans import common
from farelake.session import job_folder
from farelake.sources import tables
from farelake.sources.bronze import VERIFIED_YEARS
from farelake.sources.layers import append_new_keys, read_layer

_DAY_MICROS = 24 * 3600 * 1_000_000


def critical_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per route, missing values in each class price column of the offers."""
    return null_counts(common.offers(spark, root), ["route"], PRICE_COLUMNS)


def duplicate_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Per route, offers that exactly repeat another offer in the fare columns."""
    return duplicate_rows(common.offers(spark, root), ["route"])


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Departure dates that occur more than once within a route's offers."""
    return duplicate_keys(common.offers(spark, root), ["route", "departure_date"])


def route_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Pass or reject each route's raw offers as a whole; append passing batches and keep the report."""
    return gate_batch(spark, common.offers(spark, root), job_folder(spark, "route_gate"))


def gate_batch(spark: SparkSession, batch: DataFrame, folder: str) -> DataFrame:
    """Gate ``batch`` by route, append the routes that pass to ``verified`` in ``folder``, and return the report.

    Each run adds its report to ``gate_reports`` under an id of its own. Failing routes write no rows.
    """
    run_id = uuid.uuid4().hex
    report = quality_gate(batch, ["route"])
    report.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{folder}/gate_reports")
    kept = read_layer(spark, f"{folder}/gate_reports").where(F.col("run_id") == run_id).drop("run_id")
    append_new_keys(spark, passing_rows(batch, kept, ["route"]), f"{folder}/verified", ["route", "departure_date"], ["route"])
    return kept


def route_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per route: documents merged, offers flattened and verified rows saved."""
    docs = common.documents(spark, root)
    in_years = docs.where(F.col("year").isin(list(VERIFIED_YEARS)))
    doc_counts = row_counts(in_years, ["route"], "documents")
    offer_counts = row_counts(flatten_offers(in_years), ["route"], "offers")
    verified_counts = row_counts(common.verified(spark, root), ["route"], "verified_rows")
    routes = docs.select("route").distinct()
    return (routes.join(doc_counts, "route", "left").join(offer_counts, "route", "left")
            .join(verified_counts, "route", "left").fillna(0, ["documents", "offers", "verified_rows"]))


def data_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One quality line per route over all landed documents."""
    docs = common.documents(spark, root)
    per_route = docs.groupBy("route").agg(F.count(F.lit(1)).alias("documents"),
                                          F.count_distinct("doc_id").alias("_distinct_docs"))
    # Project each document to its flags before de-duplicating, so the shuffle carries a few columns only.
    unique_docs = docs.select(
        "doc_id", "route", F.col("data").isNull().alias("_error"), (F.size("data") == 0).alias("_empty"),
        (micros_between("landed_at", "fetched_at") > _DAY_MICROS).alias("_late")).dropDuplicates(["doc_id"])
    doc_flags = unique_docs.groupBy("route").agg(
        F.count_if("_error").alias("error_documents"),
        F.count_if(F.coalesce(F.col("_empty"), F.lit(False))).alias("empty_documents"),
        F.count_if("_late").alias("late_documents"))
    known = tables.airports(spark, root).select(F.col("iata_code").alias("_code")).distinct()
    offers = distinct_offers(flatten_offers(docs))
    offers = (offers.join(known.withColumnRenamed("_code", "_o"), F.col("origin") == F.col("_o"), "left")
              .join(known.withColumnRenamed("_code", "_d"), F.col("destination") == F.col("_d"), "left"))
    any_price_missing = F.lit(False)
    for c in PRICE_COLUMNS:
        any_price_missing = any_price_missing | F.col(c).isNull()
    offer_flags = offers.groupBy("route").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_if(F.col("departure_date").isNull()).alias("bad_dates"),
        F.count_if(any_price_missing).alias("missing_price_offers"),
        F.count_if(F.col("_o").isNull() | F.col("_d").isNull()).alias("unknown_airport_offers"))
    out = (per_route.join(doc_flags, "route", "left").join(offer_flags, "route", "left")
           .fillna(0, ["offers", "bad_dates", "missing_price_offers", "unknown_airport_offers"]))
    return out.select("route", "documents", (F.col("documents") - F.col("_distinct_docs")).alias("duplicate_documents"),
                      "error_documents", "empty_documents", "late_documents", "offers", "bad_dates",
                      "missing_price_offers", "unknown_airport_offers")


def bronze_late_landings(spark: SparkSession, root: str) -> DataFrame:
    """Documents that reached the landing zone more than a day after they were fetched."""
    docs = common.documents(spark, root).select("doc_id", "route", "fetched_at", "landed_at")
    late = docs.where(micros_between("landed_at", "fetched_at") > _DAY_MICROS).dropDuplicates(["doc_id"])
    return late.withColumn("delay_hours", micros_between("landed_at", "fetched_at") / F.lit(3_600_000_000.0))


def unknown_airport_codes(spark: SparkSession, root: str) -> DataFrame:
    """Airport codes used in offers, quotes or tracked routes that the airport lookup does not know."""
    from farelake.operators.quotes import first_arrivals

    def codes(df: DataFrame, origin: str, destination: str, name: str) -> DataFrame:
        both = F.array_distinct(F.array_compact(F.array(clean_code(origin), clean_code(destination))))
        return df.select(F.explode(both).alias("code"), F.lit(name).alias("source"))

    offers = common.unique_offers(spark, root)
    quotes = first_arrivals(tables.ticket_quotes(spark, root))
    routes = tables.watched_routes(spark, root)
    used = (codes(offers, "origin", "destination", "offer_rows")
            .unionByName(codes(quotes, "origin", "destination", "quote_rows"))
            .unionByName(codes(routes, "origin", "destination", "route_rows")))
    known = tables.airports(spark, root).select(F.col("iata_code").alias("code"))
    unknown = used.join(known, "code", "left_anti")
    return unknown.groupBy("code").agg(*[F.count_if(F.col("source") == s).alias(s)
                                         for s in ("offer_rows", "quote_rows", "route_rows")])
