"""Fare analytics over observed and verified prices: trends, lead-time curve, windows and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.columns import MONEY, PRICE_COLUMNS, fare_class_rows, utc_date
from farelake.operators.journeys import one_stop_journeys
from farelake.operators.offers import observations
from farelake.operators.verified import verified_prices
from farelake.plans import common
from farelake.plans.holidays import enriched

# Lead-time buckets (inclusive day bounds; None = open).
LEAD_BUCKETS = [("0-6", 0, 6), ("7-13", 7, 13), ("14-29", 14, 29), ("30-59", 30, 59), ("60-89", 60, 89),
                ("90-179", 90, 179), ("180+", 180, None)]


def _avg_double(c: str = "price"):
    return F.avg(F.col(c).cast("double"))


def route_monthly_fare_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly count, min, mean and max of observed one-way prices per route and class."""
    obs = common.unique_observations(spark, root)
    return obs.groupBy("route", "fare_class", F.year("departure_date").alias("year"),
                       F.month("departure_date").alias("month")).agg(
        F.count(F.lit(1)).alias("observations"), F.min("price").alias("min_price"),
        _avg_double().alias("avg_price"), F.max("price").alias("max_price"))


def lead_bucket(days):
    out = F.lit(None).cast("string")
    for name, lo, hi in reversed(LEAD_BUCKETS):
        cond = days >= lo if hi is None else (days >= lo) & (days <= hi)
        out = F.when(cond, F.lit(name)).otherwise(out)
    return out


def lead_time_price_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean observed price by days-before-departure bucket, per route and class."""
    obs = common.unique_observations(spark, root).withColumn(
        "lead_days", F.datediff("departure_date", utc_date("fetched_at")))
    obs = obs.where(F.col("lead_days") >= 0).withColumn("lead_bucket", lead_bucket(F.col("lead_days")))
    return obs.groupBy("route", "fare_class", "lead_bucket").agg(
        F.count(F.lit(1)).alias("observations"), _avg_double().alias("avg_price"))


def weekday_fare_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean observed price by departure weekday (Sunday = 1), per route and class."""
    obs = common.unique_observations(spark, root)
    return obs.groupBy("route", "fare_class", F.dayofweek("departure_date").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("observations"), _avg_double().alias("avg_price"))


def _verified_class_prices(spark: SparkSession, root: str) -> DataFrame:
    return verified_prices(common.verified(spark, root), ["route", "departure_date"])


def cheapest_dates(prices: DataFrame, k: int = 3) -> DataFrame:
    """Per route, class and departure month: the k cheapest dates, ties to the earlier date."""
    prices = prices.withColumns({"year": F.year("departure_date"), "month": F.month("departure_date")})
    w = Window.partitionBy("route", "fare_class", "year", "month").orderBy("price", "departure_date")
    return (prices.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("route", "fare_class", "year", "month", "rank", "departure_date", "price"))


def cheapest_departures_top3(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k cheapest verified departure dates per route, class and departure month."""
    return cheapest_dates(_verified_class_prices(spark, root), k)


def previous_date_change(prices: DataFrame) -> DataFrame:
    """Each price against the previous date of its route and class (gaps allowed)."""
    w = Window.partitionBy("route", "fare_class").orderBy("departure_date")
    rows = prices.withColumns({"prev_departure_date": F.lag("departure_date").over(w),
                               "prev_price": F.lag("price").over(w)})
    change = (F.col("price") - F.col("prev_price")).cast(MONEY)
    return rows.select("route", "fare_class", "departure_date", "price", "prev_departure_date", "prev_price",
                       change.alias("change"),
                       F.when(F.col("prev_price") != 0, change.cast("double") / F.col("prev_price").cast("double"))
                       .alias("pct_change"))


def fare_day_over_day_change(spark: SparkSession, root: str) -> DataFrame:
    """Each verified price against the previous verified departure date of its route and class."""
    return previous_date_change(_verified_class_prices(spark, root))


def rolling_week_average(prices: DataFrame, days: int = 7) -> DataFrame:
    """Mean price over the ``days`` calendar days ending at each date (a range frame over day numbers)."""
    prices = prices.withColumn("_day", F.unix_date("departure_date"))
    w = Window.partitionBy("route", "fare_class").orderBy("_day").rangeBetween(-(days - 1), 0)
    return prices.select("route", "fare_class", "departure_date", "price",
                         F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
                         F.avg(F.col("price").cast("double")).over(w).alias("avg_7d"))


def fare_rolling_week_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean verified price over the seven calendar days ending at each departure date."""
    return rolling_week_average(_verified_class_prices(spark, root))


def cabin_price_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean premium-cabin price over mean economy price, per route."""
    v = common.verified(spark, root)
    out = v.groupBy("route", F.year("departure_date").alias("year"), F.month("departure_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), *[_avg_double(c).alias(f"_avg_{c}") for c in PRICE_COLUMNS])
    return out.select("route", "year", "month", "rows",
                      *[F.try_divide(f"_avg_{c}", "_avg_economy").alias(f"{c}_ratio") for c in PRICE_COLUMNS[1:]])


def fill_daily(verified: DataFrame) -> DataFrame:
    """A row for every calendar day of each route's verified span, carrying the last known prices forward.

    Each verified date is expanded to the days until the route's next verified
    date (a generator over one row, no join), so the work is linear in output.
    """
    w = Window.partitionBy("route").orderBy("departure_date")
    spans = verified.withColumn("_next", F.lead("departure_date").over(w))
    last_day = F.coalesce(F.date_sub("_next", 1), F.col("departure_date"))
    days = spans.withColumn("day", F.explode(F.sequence("departure_date", last_day)))
    return days.select("route", F.col("day").alias("departure_date"), F.col("departure_date").alias("source_date"),
                       (F.col("day") != F.col("departure_date")).alias("filled"), *PRICE_COLUMNS)


def daily_fare_series_fill(spark: SparkSession, root: str) -> DataFrame:
    """Complete daily price series per route from its verified fares."""
    return fill_daily(common.verified(spark, root))


def fare_percentiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of observed prices per route and class."""
    obs = common.unique_observations(spark, root)
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    out = obs.groupBy("route", "fare_class").agg(F.count(F.lit(1)).alias("observations"), q.alias("_q"))
    return out.select("route", "fare_class", "observations", F.col("_q")[0].cast(MONEY).alias("p50"),
                      F.col("_q")[1].cast(MONEY).alias("p90"))


def distinct_departures_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct departure dates and fetch requests per route (HyperLogLog++)."""
    docs = common.documents(spark, root)
    requests = docs.groupBy("route").agg(F.approx_count_distinct("request_id", rsd).alias("requests"))
    dates = common.offers(spark, root).groupBy("route").agg(
        F.approx_count_distinct("departure_date", rsd).alias("departure_dates"))
    return requests.join(dates, "route", "left").fillna(0, ["departure_dates"]).select(
        "route", "departure_dates", "requests")


def fare_volatility(prices: DataFrame, threshold: float = 0.30) -> DataFrame:
    """Standard deviation of the relative change from date to date, per route and class.

    Prices in another currency, or of the other ticket kind (one-way or return), are not
    comparable: such a change is left out, and no earlier date takes its place.
    """
    dates = Window.partitionBy("route", "fare_class").orderBy("departure_date")
    before = prices.withColumn("before", F.lag(F.struct("price", "currency_code", "one_way")).over(dates))
    comparable = (F.col("currency_code").eqNullSafe(F.col("before.currency_code"))
                  & F.col("one_way").eqNullSafe(F.col("before.one_way")) & (F.col("before.price") != 0))
    change = F.when(comparable, (F.col("price") - F.col("before.price")).cast("double") / F.col("before.price").cast("double"))
    spread = before.groupBy("route", "fare_class").agg(F.count(change).alias("changes"), F.stddev_samp(change).alias("volatility"))
    return spread.withColumn("unstable", F.coalesce(F.col("volatility") > threshold, F.lit(False)))


def route_fare_volatility(spark: SparkSession, root: str, threshold: float = 0.30) -> DataFrame:
    """How much verified prices jump from one departure date to the next, per route and class."""
    keep = ["route", "departure_date", "currency_code", "one_way"]
    return fare_volatility(verified_prices(common.verified(spark, root), keep), threshold)


BACKTEST_YEARS = (2022, 2023, 2024)
HOLIDAY_UPLIFT = 0.10


def forecast_errors(fares: DataFrame, years=BACKTEST_YEARS) -> DataFrame:
    """Mean relative error of forecasts for ``years`` that know only the years before, per year, route and class.

    The forecast is the mean price of the same month in all earlier years, with and
    without the uplift on holiday routes. ``fares`` is the enriched table.
    """
    prices = fare_class_rows(fares.withColumn("test_year", F.year("departure_date")),
                             ["test_year", "route", "currency_code", "departure_date", "is_holiday_route"])
    earlier = (Window.partitionBy("route", "currency_code", "fare_class", F.month("departure_date"))
               .orderBy("test_year").rangeBetween(Window.unboundedPreceding, -1))
    known = prices.withColumn("baseline", F.avg(F.col("price").cast("double")).over(earlier)).where(
        F.col("test_year").isin(list(years)))
    price = F.col("price").cast("double")
    usable = F.col("baseline").isNotNull() & (price > 0)
    error = lambda forecast: F.avg(F.when(usable, F.abs(forecast - price) / price))
    return known.groupBy("test_year", "route", "fare_class").agg(
        F.count("*").alias("prices"), F.count_if(usable).alias("forecasts"), error(F.col("baseline")).alias("baseline_error"),
        error(F.col("baseline") * (1 + HOLIDAY_UPLIFT * F.col("is_holiday_route"))).alias("forecast_error"))


def fare_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well earlier years would have forecast the verified fares of later ones."""
    return forecast_errors(enriched(spark, root))


def price_drops(offers: DataFrame) -> DataFrame:
    """Fetched one-way prices at least a tenth below the fetch before, for the same flight date, currency and class.

    The lowest price of a fetch counts, so documents that landed twice need no removal.
    """
    series = ["route", "departure_date", "currency_code", "fare_class"]
    fetched = (observations(offers).where(F.col("currency_code").isNotNull())
               .groupBy(*series, "fetched_at").agg(F.min("price").alias("price")))
    order = Window.partitionBy(*series).orderBy("fetched_at")
    compared = fetched.withColumns({"previous_fetched_at": F.lag("fetched_at").over(order),
                                    "previous_price": F.lag("price").over(order)})
    dropped = (F.col("previous_price") > 0) & (F.col("price") * 10 <= F.col("previous_price") * 9)
    share = (F.col("previous_price") - F.col("price")).cast("double") / F.col("previous_price").cast("double")
    return compared.where(dropped).select(*series, "fetched_at", "price", "previous_fetched_at", "previous_price",
                                          share.alias("drop_share"))


def one_stop_fares(spark: SparkSession, root: str) -> DataFrame:
    """Cheapest journey with one change between any two airports on a date, next to the direct fare."""
    legs = common.verified(spark, root).where("one_way")
    return one_stop_journeys(verified_prices(legs, ["origin", "destination", "departure_date", "currency_code"]))


def fare_drop_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every fetched price that fell by a tenth or more since the fetch before."""
    return price_drops(common.offers(spark, root))
