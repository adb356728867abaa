"""Star schema: date, airport, holiday and currency dimensions and the flight fact.

Dimensions are built across all routes at once from the enriched fares.
Natural keys are kept; the one surrogate key (holiday) is numbered in a
data-defined order so it never depends on partitioning or run order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


UNKNOWN_AIRPORT = "Unknown"


def dim_date(enriched: DataFrame) -> DataFrame:
    """Every observed departure date with weekday (Sunday = 1), month and year; gaps are not filled."""
    dates = enriched.select(F.col("departure_date").alias("date")).where(F.col("date").isNotNull()).distinct()
    return dates.select("date", F.date_format("date", "yyyy-MM-dd").alias("departure_date"),
                        F.dayofweek("date").alias("day_of_week"), F.month("date").alias("month"),
                        F.year("date").alias("year"))


def airport_codes(fares: DataFrame) -> DataFrame:
    """Distinct non-null codes seen as origin or destination."""
    return (fares.select(F.explode(F.array("origin", "destination")).alias("iata_code"))
            .where(F.col("iata_code").isNotNull()).distinct())


def dim_airport(enriched: DataFrame, airports: DataFrame) -> DataFrame:
    """Every code seen, with its trimmed display name or 'Unknown'."""
    names = airports.select(
        "iata_code", F.regexp_replace("airport_name", r"^\s+|\s+$", "").alias("_name"))
    return airport_codes(enriched).join(names, "iata_code", "left").select(
        "iata_code", F.coalesce("_name", F.lit(UNKNOWN_AIRPORT)).alias("airport_name"))


HOLIDAY_NATURAL_KEY = ["holiday_date", "holiday_name", "origin_holiday_name", "destination_holiday_name"]


def dim_holiday(enriched: DataFrame) -> DataFrame:
    """Distinct holiday combinations met on holiday-route departures, keyed 1, 2, ... in natural-key order.

    The distinct set is bounded by the holiday calendar (dates x name
    combinations), so numbering it in one ordered window is cheap.
    """
    combos = (enriched.where(F.col("is_holiday_route") == 1)
              .select(F.col("departure_date").alias("holiday_date"), "holiday_name", "origin_holiday_name",
                      "destination_holiday_name").distinct())
    order = Window.orderBy(*[F.col(c).asc_nulls_first() for c in HOLIDAY_NATURAL_KEY])
    return combos.select(F.row_number().over(order).cast("bigint").alias("holiday_key"), "holiday_name",
                         "origin_holiday_name", "destination_holiday_name", "holiday_date")


def new_holiday_keys(found: DataFrame, stored: DataFrame) -> DataFrame:
    """The combinations of ``found`` (a holiday dimension) that ``stored`` lacks, with the keys after its largest one.

    They keep the order in which ``found`` numbers them. Nulls compare equal.
    """
    held = stored.select(F.struct(*HOLIDAY_NATURAL_KEY).alias("held"))
    new = found.join(held, F.struct(*HOLIDAY_NATURAL_KEY) == F.col("held"), "left_anti")
    last = stored.agg(F.coalesce(F.max("holiday_key"), F.lit(0)).alias("last_key"))
    place = F.row_number().over(Window.orderBy("holiday_key"))
    return new.join(F.broadcast(last)).select((place + F.col("last_key")).alias("holiday_key"), *[c for c in found.columns if c != "holiday_key"])


def dim_currency(verified: DataFrame) -> DataFrame:
    """Currencies of the verified fares with the routes and rows using them."""
    return verified.groupBy("currency_code").agg(F.count_distinct("route").alias("routes"),
                                                 F.count(F.lit(1)).alias("rows"))


def fact_flight(enriched: DataFrame, airport_dim: DataFrame) -> DataFrame:
    """Enriched fares with both airports' codes and display names; exact duplicates removed.

    The airport dimension is joined twice, in its origin and destination roles.
    """
    dim = airport_dim
    origin = dim.select(F.col("iata_code").alias("origin_code"), F.col("airport_name").alias("origin_airport_name"))
    dest = dim.select(F.col("iata_code").alias("destination_code"),
                      F.col("airport_name").alias("destination_airport_name"))
    joined = (enriched.join(origin, F.col("origin") == F.col("origin_code"), "left")
              .join(dest, F.col("destination") == F.col("destination_code"), "left"))
    return joined.select(*enriched.columns, "origin_code", "origin_airport_name", "destination_code",
                         "destination_airport_name").dropDuplicates()
