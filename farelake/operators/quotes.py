"""Ticket quotes: redelivery collapse, normalisation and validation, and model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import clean_code, normalise_fare_class, route_of, utc_date
from farelake.operators.holidays import holiday_flag

QUOTE_COLUMNS = ["quote_id", "submitted_at", "ingested_at", "origin", "destination", "fare_class", "booking_date",
                 "travel_date", "price", "currency_code", "channel"]
VALIDATED_COLUMNS = ["quote_id", "submitted_at", "origin", "destination", "fare_class", "booking_date",
                     "travel_date", "price", "currency_code", "valid", "reasons"]
HORIZONS = (0, 15, 45, 60, 90)


def first_arrivals(quotes: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per quote_id: the earliest-ingested copy (copies with equal ingested_at are identical).

    A max/min over a struct lets Spark combine copies map-side before the shuffle.
    """
    rest = [c for c in QUOTE_COLUMNS if c not in ("quote_id", "ingested_at")]
    first = F.min(F.struct("ingested_at", *rest)).alias("_first")
    aggs = [first] + ([F.count(F.lit(1)).alias("copies")] if with_copies else [])
    out = quotes.groupBy("quote_id").agg(*aggs)
    cols = [F.col("quote_id")] + [F.col(f"_first.{c}").alias(c) for c in QUOTE_COLUMNS if c != "quote_id"]
    return out.select(*cols, *(["copies"] if with_copies else []))


def normalise_quotes(quotes: DataFrame) -> DataFrame:
    """Codes and currency trimmed and upper-cased (empty = null); fare class matched to its canonical name."""
    return quotes.withColumns({
        "origin": clean_code("origin"), "destination": clean_code("destination"),
        "currency_code": clean_code("currency_code"), "fare_class": normalise_fare_class("fare_class")})


def validate_quotes(quotes: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``reasons`` (failed checks in a fixed order) and ``valid`` to normalised quotes."""
    known = airports.select("iata_code").distinct()
    o = known.select(F.col("iata_code").alias("_known_o"))
    d = known.select(F.col("iata_code").alias("_known_d"))
    joined = (quotes.join(o, F.col("origin") == F.col("_known_o"), "left")
              .join(d, F.col("destination") == F.col("_known_d"), "left"))
    checks = [
        F.when(F.col("_known_o").isNull(), F.lit("origin")),
        F.when(F.col("_known_d").isNull(), F.lit("destination")),
        F.when(F.col("origin") == F.col("destination"), F.lit("same_airport")),
        F.when(F.col("fare_class").isNull(), F.lit("fare_class")),
        F.when(F.col("booking_date").isNull(), F.lit("booking_date")),
        F.when(F.col("travel_date").isNull(), F.lit("travel_date")),
        F.when(F.col("travel_date") < F.col("booking_date"), F.lit("travel_before_booking")),
        F.when(F.col("price").isNull() | (F.col("price") <= 0), F.lit("price")),
    ]
    reasons = F.array_compact(F.array(*checks))
    return (joined.withColumn("reasons", reasons).drop("_known_o", "_known_d")
            .withColumn("valid", F.size("reasons") == 0))


def booking_features(valid: DataFrame, airports: DataFrame, calendar: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lead time in days, travel weekday (Sunday = 1), month, year and the holiday flag at either end.

    ``keep`` names columns of the quotes to carry along.
    """
    flagged = holiday_flag(valid, airports, calendar, "travel_date")
    return flagged.select(
        "quote_id", *keep, "fare_class",
        F.datediff("travel_date", "booking_date").alias("days_until_departure"),
        F.dayofweek("travel_date").alias("day_of_week"), F.month("travel_date").alias("month"),
        F.year("travel_date").alias("year"), "holiday_flag")


def horizon_rows(features: DataFrame, horizons=HORIZONS, key: str = "quote_id") -> DataFrame:
    """Five feature rows per quote, one per horizon, with days_until_departure = horizon."""
    return features.select(
        key, F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon"), "fare_class",
        "month", "day_of_week", "holiday_flag").select(
        key, "horizon", "fare_class", F.col("horizon").alias("days_until_departure"), "month",
        "day_of_week", "holiday_flag")


def nearest_horizon(days, horizons=HORIZONS):
    """The horizon closest to ``days``; ties go to the smaller horizon."""
    best = F.lit(horizons[0])
    for h in horizons[1:]:
        best = F.when(F.abs(days - F.lit(h)) < F.abs(days - best), F.lit(h)).otherwise(best)
    return best


def asof_latest_observation(quotes: DataFrame, observed: DataFrame) -> DataFrame:
    """Add ``observed_price`` and ``observed_at`` to each quote: the latest observation of the same route,
    class and departure date whose fetch day (UTC) is on or before the booking date.

    Observations and quotes are first reduced to one row per flight, class and day (map-side
    combined aggregations), so that the ordered pass over a flight sees its days and not its
    rows, however popular it is. The quotes then look up their day.
    """
    flight = ["route", "fare_class", "departure_date"]
    best = F.struct(F.col("fetched_at").alias("t"), F.col("doc_id").alias("d"), (-F.col("element_no")).alias("e"),
                    F.col("price").alias("p"))
    fetched = (observed.withColumn("day", utc_date("fetched_at"))
               .groupBy(*flight, "day").agg(F.max(best).alias("obs"))
               .select(*flight, "day", F.lit(0).alias("kind"), "obs"))
    asked = quotes.select("route", "fare_class", F.col("travel_date").alias("departure_date"), F.col("booking_date").alias("day"),
                          F.lit(1).alias("kind"), F.lit(None).cast(fetched.schema["obs"].dataType).alias("obs")).distinct()
    days = (Window.partitionBy(*flight).orderBy("day", "kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = fetched.unionByName(asked).withColumn("latest", F.max("obs").over(days)).where(F.col("kind") == 1).select(
        F.struct(*flight, "day").alias("asked"), F.col("latest.p").alias("observed_price"), F.col("latest.t").alias("observed_at"))
    day = F.struct("route", "fare_class", F.col("travel_date").alias("departure_date"), F.col("booking_date").alias("day"))
    return quotes.withColumn("asked", day).join(known, "asked", "left").drop("asked")


def later_prices(quotes: DataFrame, observed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The lowest price fetched for each quote's flight, class and currency after its submission, up to the day of travel.

    ``quotes`` needs ``quote_id``, ``route``, ``fare_class``, ``currency_code``, ``travel_date`` and ``submitted_at``; ``keep`` names
    further columns to carry along. Quotes without a later price give no row. One running minimum from a flight's
    latest fetch back answers all its quotes, so that no quote is paired with every price.
    """
    flight, rest = ["route", "fare_class", "currency_code", "travel_date"], ["quote_id", *keep]
    prices = (observed.withColumnRenamed("departure_date", "travel_date").where(utc_date("fetched_at") <= F.col("travel_date"))
              .groupBy(*flight, F.col("fetched_at").alias("at")).agg(F.min("price").alias("price")))
    asked = quotes.na.drop(subset=flight).select(*flight, F.col("submitted_at").alias("at"), F.struct(*rest).alias("quote"))
    events = asked.unionByName(prices, allowMissingColumns=True)
    # A price fetched at the moment of submission isn't later, so that moment's quotes come first.
    later = (Window.partitionBy(*flight).orderBy(F.desc("at"), F.col("quote").isNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.withColumn("lowest_later_price", F.min("price").over(later)).where("quote is not null and lowest_later_price is not null")
            .select("quote.*", "lowest_later_price"))


def quote_route(df: DataFrame) -> DataFrame:
    return df.withColumn("route", route_of("origin", "destination"))
