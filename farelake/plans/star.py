"""The star-schema job and its parts: dimensions, fact, Parquet export and schema evolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.star import dim_airport, dim_currency, dim_date, dim_holiday, fact_flight
from farelake.plans import common
from farelake.plans.holidays import ENRICHED_COLUMNS, calendar, enriched, run_enrichment_job
from farelake.session import job_folder
from farelake.sources import tables
from farelake.sources.layers import append_evolving, overwrite_partitions, overwrite_table, read_layer

FACT_COLUMNS = [*ENRICHED_COLUMNS, "origin_code", "origin_airport_name", "destination_code",
                "destination_airport_name"]


def dim_date_build(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension of every observed departure date."""
    return dim_date(enriched(spark, root))


def dim_airport_build(spark: SparkSession, root: str) -> DataFrame:
    """Airport dimension of every code seen, with its display name."""
    return dim_airport(enriched(spark, root), tables.airports(spark, root))


def dim_holiday_build(spark: SparkSession, root: str) -> DataFrame:
    """Holiday dimension with a data-ordered surrogate key."""
    return dim_holiday(enriched(spark, root))


def dim_currency_build(spark: SparkSession, root: str) -> DataFrame:
    """Currency dimension of the verified fares."""
    return dim_currency(common.verified(spark, root))


def fact_flight_build(spark: SparkSession, root: str) -> DataFrame:
    """Fact table: enriched fares with both airports' codes and names."""
    fares = enriched(spark, root)
    return fact_flight(fares, dim_airport(fares, tables.airports(spark, root))).select(*FACT_COLUMNS)


def publish_star_schema(spark: SparkSession, fares: DataFrame, airports: DataFrame, folder: str) -> DataFrame:
    """Write the four dimensions and the fact (each replaced whole) plus the fact's Parquet export.

    ``fares`` should be read from storage (the enriched table) so that every
    table is derived from the same snapshot. Returns (table_name, rows) as read back.
    """
    airport_dim_path = f"{folder}/dim_airport"
    overwrite_table(dim_airport(fares, airports), airport_dim_path)
    airport_dim = read_layer(spark, airport_dim_path)
    outputs = {
        "dim_date": dim_date(fares),
        "dim_holiday": dim_holiday(fares),
        "dim_currency": dim_currency(fares),
        "fact_flight": fact_flight(fares, airport_dim).select(*FACT_COLUMNS),
    }
    for name, df in outputs.items():
        overwrite_table(df, f"{folder}/{name}", ["route"] if name == "fact_flight" else None)
    export_fact(read_layer(spark, f"{folder}/fact_flight").select(*FACT_COLUMNS), f"{folder}/export/fact_flight")
    counts = None
    for name in ["dim_date", "dim_airport", "dim_holiday", "dim_currency", "fact_flight"]:
        part = read_layer(spark, f"{folder}/{name}").groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").alias("rows"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def star_schema_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Enrich every verified fare, then rebuild and publish all dimensions and the fact in one run."""
    folder = job_folder(spark, "star_schema")
    fares = run_enrichment_job(spark, common.verified(spark, root), tables.airports(spark, root),
                               calendar(spark, root), f"{folder}/enriched")
    return publish_star_schema(spark, fares, tables.airports(spark, root), folder)


def export_fact(fact: DataFrame, path: str) -> None:
    """Plain Parquet folders per route; exporting a route again replaces its folder."""
    overwrite_partitions(fact, path, ["route"])


def fact_parquet_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the fact table by route and read the export back."""
    path = f"{job_folder(spark, 'fact_export')}/fact_flight"
    export_fact(fact_flight_build(spark, root), path)
    return read_layer(spark, path).select(*FACT_COLUMNS)


def dimension_schema_evolution(spark: SparkSession, root: str, split_year: int = 2022) -> DataFrame:
    """Write the date dimension up to split_year, append later years with a new is_weekend column,
    and read the table back with merged schemas (older rows show null)."""
    path = f"{job_folder(spark, 'dim_evolution')}/dim_date"
    dates = dim_date_build(spark, root)
    append_evolving(dates.where(F.col("year") <= split_year), path)
    append_evolving(dates.where(F.col("year") > split_year)
                    .withColumn("is_weekend", F.col("day_of_week").isin(1, 7)), path)
    return read_layer(spark, path, merge_schema=True).select(
        "date", "departure_date", "day_of_week", "month", "year", "is_weekend")
