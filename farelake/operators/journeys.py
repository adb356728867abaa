"""Journeys with one change, from the fares of single flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEG = ["origin", "destination", "departure_date", "currency_code", "fare_class"]


def one_stop_journeys(prices: DataFrame) -> DataFrame:
    """The cheapest change of planes between two airports on a date, next to the direct fare.

    ``prices`` has the columns of ``LEG`` and ``price``. Each pair of airports is first reduced to its
    lowest price, so that a join over an airport of change meets at most one row for each neighbour.
    """
    legs = prices.where("origin != destination").groupBy(*LEG).agg(F.min("price").alias("price"))
    same = ["departure_date", "currency_code", "fare_class", "via"]
    onward = legs.select(F.col("origin").alias("via"), "destination", *same[:-1], F.col("price").alias("onward_price"))
    journeys = legs.withColumnRenamed("destination", "via").join(onward, same).where("origin != destination")
    cheapest = journeys.groupBy(*LEG).agg(F.min(F.struct((F.col("price") + F.col("onward_price")).alias("price"), "via")).alias("best"))
    return cheapest.join(legs.withColumnRenamed("price", "direct_price"), LEG, "left").select(
        *LEG, "best.via", F.col("best.price").cast("decimal(13,2)").alias("price"), "direct_price")
