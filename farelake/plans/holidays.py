"""Holiday calendar, the enrichment job and holiday reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import PRICE_COLUMNS, fare_class_rows
from farelake.operators.holidays import CALENDAR_YEARS, enrich_holidays, holiday_calendar
from farelake.operators.verified import VERIFIED_KEY
from farelake.plans import common
from farelake.session import job_folder
from farelake.sources import tables
from farelake.sources.layers import append_new_keys, overwrite_table, read_layer

ENRICHED_COLUMNS = ["route", "origin", "destination", "departure_date", "currency_code", "one_way", "fetched_at",
                    *PRICE_COLUMNS, "is_origin_holiday", "is_destination_holiday", "origin_holiday_name",
                    "destination_holiday_name", "is_holiday_route", "holiday_name"]


def calendar(spark: SparkSession, root: str) -> DataFrame:
    return holiday_calendar(tables.holiday_rules(spark, root), *CALENDAR_YEARS)


def holiday_calendar_build(spark: SparkSession, root: str) -> DataFrame:
    """National holidays per country and date for the calendar years; written unique on country and date."""
    path = f"{job_folder(spark, 'holiday_calendar')}/calendar"
    overwrite_table(calendar(spark, root), path)
    return read_layer(spark, path).select("country_code", "holiday_date", "holiday_name")


def holiday_calendar_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Holiday dates per country and year, including countries and years with none."""
    cal = calendar(spark, root)
    countries = (cal.select("country_code")
                 .unionByName(tables.airports(spark, root).select(F.upper(F.trim("country_code")).alias("country_code")))
                 .where(F.col("country_code").isNotNull()).distinct())
    grid = countries.select("country_code", F.explode(F.sequence(F.lit(CALENDAR_YEARS[0]),
                                                                 F.lit(CALENDAR_YEARS[1]))).alias("year"))
    counts = cal.groupBy("country_code", F.year("holiday_date").alias("year")).agg(
        F.count(F.lit(1)).alias("holiday_dates"))
    return grid.join(counts, ["country_code", "year"], "left").fillna(0, ["holiday_dates"])


def enriched(spark: SparkSession, root: str) -> DataFrame:
    """Verified fares with holiday flags and names, computed without writing."""
    return enrich_holidays(common.verified(spark, root), tables.airports(spark, root), calendar(spark, root)).select(
        *ENRICHED_COLUMNS)


def run_enrichment_job(spark: SparkSession, verified: DataFrame, airports: DataFrame, cal: DataFrame,
                       path: str) -> DataFrame:
    """Append enriched fares by key (a rerun adds nothing) and return the table read back."""
    append_new_keys(spark, enrich_holidays(verified, airports, cal).select(*ENRICHED_COLUMNS), path,
                    VERIFIED_KEY, ["route"])
    return read_layer(spark, path).select(*ENRICHED_COLUMNS)


def holiday_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """The enrichment job over every verified fare; returns the enriched table."""
    path = f"{job_folder(spark, 'enrichment')}/enriched"
    return run_enrichment_job(spark, common.verified(spark, root), tables.airports(spark, root),
                              calendar(spark, root), path)


def holiday_departures(spark: SparkSession, root: str) -> DataFrame:
    """Departures on a holiday at either end, with their prices."""
    return enriched(spark, root).where(F.col("holiday_name").isNotNull()).select(
        "route", "origin", "destination", "departure_date", "is_holiday_route", "holiday_name", *PRICE_COLUMNS)


def holiday_fare_premium(spark: SparkSession, root: str) -> DataFrame:
    """Average verified price on holiday-route dates against other dates, per route and class."""
    rows = fare_class_rows(enriched(spark, root), ["route", "is_holiday_route"])
    price = F.col("price").cast("double")
    out = rows.groupBy("route", "fare_class").agg(
        F.count_if(F.col("is_holiday_route") == 1).alias("holiday_days"),
        F.count_if(F.col("is_holiday_route") == 0).alias("other_days"),
        F.avg(F.when(F.col("is_holiday_route") == 1, price)).alias("holiday_avg_price"),
        F.avg(F.when(F.col("is_holiday_route") == 0, price)).alias("other_avg_price"))
    return out.withColumn("premium", F.try_divide("holiday_avg_price", "other_avg_price") - 1)
