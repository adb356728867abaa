"""Jobs that keep the verified, enriched and fact tables between runs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.holidays import enrich_holidays
from farelake.operators.offers import flatten_offers
from farelake.operators.star import dim_airport, dim_holiday, fact_flight, new_holiday_keys
from farelake.operators.verified import VERIFIED_COLUMNS, VERIFIED_KEY, verified_batch
from farelake.plans import common
from farelake.plans.holidays import ENRICHED_COLUMNS, calendar
from farelake.plans.star import FACT_COLUMNS
from farelake.plans.verified import STORED_BATCH
from farelake.session import job_folder
from farelake.sources import tables
from farelake.sources.bronze import VERIFIED_YEARS, landed_before
from farelake.sources.layers import append_new_keys, append_rows, overwrite_partitions, overwrite_table, read_layer, replace_routes, table_exists, unseen

# Landing times (UTC) that end the first and the second delivery; the third takes everything.
DELIVERIES = (datetime(2023, 1, 1, tzinfo=timezone.utc), datetime(2024, 1, 1, tzinfo=timezone.utc), None)
REPROCESSED_ROUTES = ("LHR-CDG", "CDG-AMS", "LHR-AMS", "BCN-FCO")


def deliver(spark: SparkSession, docs: DataFrame, airports: DataFrame, cal: DataFrame, folder: str, run: int) -> None:
    """Add what ``docs`` has new to the verified, enriched and fact tables in ``folder``.

    Each table takes the rows of the one before that it lacks. A run that stopped
    between two tables is therefore finished by the next, and a repeated run adds nothing.
    The tables have no route folders: small deliveries to many routes would leave a tiny file in each.
    """
    verified, enriched, fact = (f"{folder}/{name}" for name in ("verified", "enriched", "fact_flight"))
    batch = verified_batch(flatten_offers(docs)).withColumn("added_in_run", F.lit(run))
    append_new_keys(spark, batch, verified, VERIFIED_KEY)
    stored = read_layer(spark, verified, schema=f"{STORED_BATCH}, added_in_run int").select(*VERIFIED_COLUMNS, "added_in_run")
    append_rows(enrich_holidays(unseen(spark, stored, enriched, VERIFIED_KEY), airports, cal), enriched)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in enrich_holidays(stored, airports, cal).schema)
    fares = unseen(spark, read_layer(spark, enriched, schema=columns), fact, VERIFIED_KEY).select(*ENRICHED_COLUMNS, "added_in_run")
    append_rows(fact_flight(fares, dim_airport(fares, airports)), fact)


def layer_delivery_update(spark: SparkSession, root: str) -> DataFrame:
    """Carry three successive deliveries through the stored tables; returns the fact table with the run that added each row."""
    folder, docs = job_folder(spark, "deliveries"), common.documents(spark, root, VERIFIED_YEARS)
    for run, end in enumerate(DELIVERIES, 1):
        deliver(spark, landed_before(docs, end), tables.airports(spark, root), calendar(spark, root), folder, run)
    return read_layer(spark, f"{folder}/fact_flight").select(*FACT_COLUMNS, "added_in_run")


HOLIDAY_COLUMNS = ["is_origin_holiday", "is_destination_holiday", "origin_holiday_name", "destination_holiday_name", "is_holiday_route",
                   "holiday_name"]


def correct_holidays(spark: SparkSession, path: str, airports: DataFrame, cal: DataFrame) -> DataFrame:
    """Correct the holidays of a stored fare table (partitioned by route) after its calendar changed; returns each change.

    Fares are compared with the calendar and not with another table, so that every table
    can be corrected by itself, and a run that stopped between two of them is finished by the next.
    Only routes with a change are written.
    """
    stored, fresh = read_layer(spark, path), job_folder(spark, "corrected_holidays")
    names = ("origin_holiday_name", "destination_holiday_name")
    kept = stored.select(
        *[c for c in stored.columns if c not in HOLIDAY_COLUMNS], *[F.col(c).alias(f"old_{c}") for c in names])
    changed = ~(F.col("old_origin_holiday_name").eqNullSafe(F.col("origin_holiday_name"))
                & F.col("old_destination_holiday_name").eqNullSafe(F.col("destination_holiday_name")))
    overwrite_table(enrich_holidays(kept, airports, cal).withColumn("changed", changed), f"{fresh}/fares")
    corrected = read_layer(spark, f"{fresh}/fares")
    routes = corrected.where("changed").select("route").distinct()
    overwrite_partitions(corrected.join(routes, "route", "left_semi").select(*stored.columns), path, ["route"])
    return corrected.where("changed").select("route", "departure_date", *[c for name in names for c in (f"old_{name}", name)])


def refresh_holidays(spark: SparkSession, fares: DataFrame, path: str, run: int) -> None:
    """Add the holiday combinations of enriched ``fares`` that the dimension at ``path`` lacks; stored keys never change.

    A repeated refresh adds nothing.
    """
    columns = "holiday_key bigint, holiday_name string, origin_holiday_name string, destination_holiday_name string, holiday_date date"
    stored = read_layer(spark, path) if table_exists(spark, path) else spark.createDataFrame([], columns)
    append_rows(new_holiday_keys(dim_holiday(fares), stored).withColumn("added_in_run", F.lit(run)), path)


def holiday_key_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh one stored holiday dimension with each of three deliveries; returns it with the run that added each row."""
    path, docs = f"{job_folder(spark, 'holiday_keys')}/dim_holiday", common.documents(spark, root, VERIFIED_YEARS)
    for run, end in enumerate(DELIVERIES, 1):
        fares = verified_batch(flatten_offers(landed_before(docs, end)))
        refresh_holidays(spark, enrich_holidays(fares, tables.airports(spark, root), calendar(spark, root)), path, run)
    return read_layer(spark, path)


def reprocess_routes(spark: SparkSession, docs: DataFrame, airports: DataFrame, cal: DataFrame, folder: str,
                     routes: list[str]) -> None:
    """Replace the rows of ``routes`` in the stored verified and enriched tables by those computed from ``docs``."""
    fresh = job_folder(spark, "reprocessed")
    chosen = docs.where(F.col("route").isin(routes))
    overwrite_table(verified_batch(flatten_offers(chosen)), f"{fresh}/verified")
    verified = read_layer(spark, f"{fresh}/verified")
    overwrite_table(enrich_holidays(verified, airports, cal), f"{fresh}/enriched")
    replace_routes(verified, f"{folder}/verified", routes)
    replace_routes(read_layer(spark, f"{fresh}/enriched"), f"{folder}/enriched", routes)


def route_reprocessing(spark: SparkSession, root: str, routes=REPROCESSED_ROUTES) -> DataFrame:
    """Store fares of an early delivery, then rebuild chosen routes from all documents; returns the enriched table."""
    folder, docs = job_folder(spark, "reprocessing"), common.documents(spark, root, VERIFIED_YEARS)
    airports, cal = tables.airports(spark, root), calendar(spark, root)
    overwrite_table(verified_batch(flatten_offers(landed_before(docs, DELIVERIES[0]))), f"{folder}/verified", ["route"])
    stored = read_layer(spark, f"{folder}/verified", schema=STORED_BATCH).select(*VERIFIED_COLUMNS)
    overwrite_table(enrich_holidays(stored, airports, cal), f"{folder}/enriched", ["route"])
    reprocess_routes(spark, docs, airports, cal, folder, list(routes))
    return read_layer(spark, f"{folder}/enriched").select(
        *ENRICHED_COLUMNS, F.col("route").isin(list(routes)).alias("reprocessed"))
