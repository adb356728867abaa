"""Formula forecast: monthly baseline, deviation, forecasted increase, optimal price and the deal verdict.

All values are fractions (0.10 is ten percent). The baseline of a fare is the
average verified price of its route, currency and class in the same month of
year, across years, so future dates have a baseline too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import clip, money_round

# Uplift added on a holiday route, and the bounds of the forecasted increase.
HOLIDAY_UPLIFT = 0.10
INCREASE_BOUNDS = (-0.5, 0.5)
GOOD_DEAL = "Good Deal"
NOT_A_GOOD_DEAL = "Not a Good Deal"
BASELINE_KEY = ["route", "currency_code", "fare_class", "month"]


def monthly_baseline(prices: DataFrame) -> DataFrame:
    """Average price per route, currency, class and month of year (rows = prices averaged)."""
    return (prices.withColumn("month", F.month("departure_date"))
            .groupBy(*BASELINE_KEY)
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col("price").cast("double")).alias("avg_price")))


def deviation(price: Column, baseline: Column) -> Column:
    """(price - baseline) / baseline; null when the baseline is 0 or missing."""
    return F.when(baseline != 0, (price.cast("double") - baseline) / baseline)


def forecasted_increase(pct_change: Column, holiday: Column, uplift: float = HOLIDAY_UPLIFT,
                        bounds: tuple[float, float] = INCREASE_BOUNDS) -> Column:
    """pct_change plus the holiday uplift, limited to bounds; null stays null."""
    return clip(pct_change + F.lit(uplift) * holiday.cast("double"), *bounds)


def optimal_price(baseline: Column, increase: Column) -> Column:
    """baseline * (1 + increase), rounded half up to cents."""
    return money_round(baseline * (F.lit(1.0) + increase))


def verdict(price: Column, optimal: Column) -> Column:
    """'Good Deal' when the price is strictly below the optimal price; null without an optimal price."""
    return F.when(optimal.isNull(), F.lit(None).cast("string")).when(price < optimal, F.lit(GOOD_DEAL)).otherwise(
        F.lit(NOT_A_GOOD_DEAL))


def with_baseline(df: DataFrame, baseline: DataFrame, date_column: str) -> DataFrame:
    """Attach ``baseline`` (avg_price) for the row's route, currency, class and month of date_column."""
    b = baseline.select(*[F.col(c).alias(f"_b_{c}") for c in BASELINE_KEY], F.col("avg_price").alias("baseline"))
    cond = ((F.col("route") == F.col("_b_route")) & (F.col("currency_code") == F.col("_b_currency_code"))
            & (F.col("fare_class") == F.col("_b_fare_class")) & (F.month(date_column) == F.col("_b_month")))
    return df.join(b, cond, "left").drop(*[f"_b_{c}" for c in BASELINE_KEY])
