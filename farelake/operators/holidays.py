"""Public-holiday calendars from rules, and the holiday enrichment of fares.

The calendar is a small table (country, holiday_date, holiday_name), unique on
country and date, so enrichment is two equi-joins instead of per-row Python
calls; Spark keeps them inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.calendar import easter_sunday, fixed_date, nth_weekday

# Years the calendar covers by default: every departure and travel year in use.
CALENDAR_YEARS = (2018, 2026)
NAME_SEPARATOR = "; "


def holiday_calendar(rules: DataFrame, first_year: int = CALENDAR_YEARS[0],
                     last_year: int = CALENDAR_YEARS[1]) -> DataFrame:
    """Dated national holidays per country for the years first_year..last_year.

    Each rule is expanded over the years it applies (a generator, not a join),
    its date computed by kind, and same-day names are merged, sorted by code
    point and joined with '; ' — so a rule entered twice adds nothing.
    """
    national = rules.where(F.col("region").isNull()).select(
        F.upper(F.trim("country_code")).alias("country_code"), F.trim("holiday_name").alias("holiday_name"),
        "kind", "month", "day", "weekday", "nth", "easter_offset", "holiday_date",
        F.greatest(F.lit(first_year), F.coalesce("first_year", F.lit(first_year))).alias("_from"),
        F.least(F.lit(last_year), F.coalesce("last_year", F.lit(last_year))).alias("_to"))
    yearly = (national.where(F.col("_from") <= F.col("_to"))
              .withColumn("year", F.explode(F.sequence("_from", "_to"))))
    y = F.col("year")
    date = (F.when(F.col("kind") == "fixed", fixed_date(y, F.col("month"), F.col("day")))
            .when(F.col("kind") == "easter", F.date_add(easter_sunday(y), F.col("easter_offset")))
            .when(F.col("kind") == "nth_weekday", nth_weekday(y, F.col("month"), F.col("weekday"), F.col("nth")))
            .when((F.col("kind") == "dated") & (F.year("holiday_date") == y), F.col("holiday_date")))
    dated = yearly.select("country_code", date.alias("holiday_date"), "holiday_name").where(
        F.col("holiday_date").isNotNull())
    return dated.groupBy("country_code", "holiday_date").agg(
        F.concat_ws(NAME_SEPARATOR, F.array_sort(F.collect_set("holiday_name"))).alias("holiday_name"))


def airport_countries(airports: DataFrame) -> DataFrame:
    """(iata_code, country_code) for airports with a known country."""
    return airports.select("iata_code", F.upper(F.trim("country_code")).alias("country_code")).where(
        F.col("country_code").isNotNull())


def airport_holidays(airports: DataFrame, calendar: DataFrame) -> DataFrame:
    """Holidays reached by airport code: (iata_code, holiday_date, holiday_name).

    Both inputs are lookups of fixed size, so the result is bounded by
    airports x holidays per country.
    """
    return airport_countries(airports).join(calendar, "country_code").select(
        "iata_code", "holiday_date", "holiday_name")


def enrich_holidays(fares: DataFrame, airports: DataFrame, calendar: DataFrame,
                    date_column: str = "departure_date") -> DataFrame:
    """Add origin/destination holiday flags and names, the route flag and the route's holiday name.

    One output row per input row: the lookup is unique on (code, date), and
    unknown airports or dates simply find no match (flags false, names null).
    """
    lookup = airport_holidays(airports, calendar)
    origin = lookup.select(F.col("iata_code").alias("_o_code"), F.col("holiday_date").alias("_o_date"),
                           F.col("holiday_name").alias("origin_holiday_name"))
    dest = lookup.select(F.col("iata_code").alias("_d_code"), F.col("holiday_date").alias("_d_date"),
                         F.col("holiday_name").alias("destination_holiday_name"))
    joined = (fares
              .join(origin, (F.col("origin") == F.col("_o_code")) & (F.col(date_column) == F.col("_o_date")), "left")
              .join(dest, (F.col("destination") == F.col("_d_code")) & (F.col(date_column) == F.col("_d_date")),
                    "left"))
    is_origin = F.col("_o_code").isNotNull()
    is_dest = F.col("_d_code").isNotNull()
    return joined.select(
        *[F.col(c) for c in fares.columns],
        is_origin.alias("is_origin_holiday"), is_dest.alias("is_destination_holiday"),
        "origin_holiday_name", "destination_holiday_name",
        F.when(is_origin | is_dest, 1).otherwise(0).alias("is_holiday_route"),
        F.coalesce("origin_holiday_name", "destination_holiday_name").alias("holiday_name"))


def holiday_flag(df: DataFrame, airports: DataFrame, calendar: DataFrame, date_column: str,
                 origin: str = "origin", destination: str = "destination") -> DataFrame:
    """Add ``holiday_flag`` = 1 when ``date_column`` is a holiday at either airport, else 0."""
    lookup = airport_holidays(airports, calendar).select("iata_code", "holiday_date")
    o = lookup.select(F.col("iata_code").alias("_ho_code"), F.col("holiday_date").alias("_ho_date"))
    d = lookup.select(F.col("iata_code").alias("_hd_code"), F.col("holiday_date").alias("_hd_date"))
    joined = (df.join(o, (F.col(origin) == F.col("_ho_code")) & (F.col(date_column) == F.col("_ho_date")), "left")
              .join(d, (F.col(destination) == F.col("_hd_code")) & (F.col(date_column) == F.col("_hd_date")), "left"))
    flag = F.when(F.col("_ho_code").isNotNull() | F.col("_hd_code").isNotNull(), 1).otherwise(0)
    return joined.select(*[F.col(c) for c in df.columns], flag.alias("holiday_flag"))
