"""Quote jobs and reports: dedupe, validation with quarantine, features, as-of match and formula verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.columns import utc_date
from farelake.operators import pricing
from farelake.operators.quotes import (
    VALIDATED_COLUMNS, asof_latest_observation, booking_features as features_of, first_arrivals, horizon_rows,
    normalise_quotes, quote_route, validate_quotes,
)
from farelake.operators.verified import verified_prices
from farelake.plans import common
from farelake.plans.holidays import calendar
from farelake.session import job_folder
from farelake.sources import tables
from farelake.sources.layers import overwrite_table, read_layer


def quote_redelivery_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One row per quote, from its first arrival, with the number of copies received."""
    return first_arrivals(tables.ticket_quotes(spark, root), with_copies=True)


def validated_quotes(spark: SparkSession, root: str) -> DataFrame:
    quotes = normalise_quotes(first_arrivals(tables.ticket_quotes(spark, root)))
    return validate_quotes(quotes, tables.airports(spark, root)).select(*VALIDATED_COLUMNS)


def valid_quotes(spark: SparkSession, root: str) -> DataFrame:
    return validated_quotes(spark, root).where("valid")


def quarantine_quotes(validated: DataFrame, folder: str) -> tuple[str, str]:
    """Write valid quotes (for scoring) and rejects (with their reasons) to separate tables."""
    valid_path, reject_path = f"{folder}/quotes_valid", f"{folder}/quotes_rejected"
    overwrite_table(validated.where("valid"), valid_path)
    overwrite_table(validated.where(~F.col("valid")), reject_path)
    return valid_path, reject_path


def quote_validation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Normalise quotes, write valid ones and quarantine rejects; returns both, read back."""
    valid_path, reject_path = quarantine_quotes(validated_quotes(spark, root), job_folder(spark, "quote_validation"))
    return read_layer(spark, valid_path).unionByName(read_layer(spark, reject_path)).select(*VALIDATED_COLUMNS)


def booking_features(spark: SparkSession, root: str) -> DataFrame:
    """Model features of each valid quote."""
    return features_of(valid_quotes(spark, root), tables.airports(spark, root), calendar(spark, root))


def quote_horizon_expansion(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows of each valid quote at 0, 15, 45, 60 and 90 days before departure."""
    return horizon_rows(booking_features(spark, root))


def quote_fare_asof_match(spark: SparkSession, root: str) -> DataFrame:
    """Latest observed price of each valid quote's flight and class known on its booking date."""
    quotes = quote_route(valid_quotes(spark, root))
    matched = asof_latest_observation(quotes, common.unique_observations(spark, root))
    return matched.select(
        "quote_id", "route", "observed_price", "observed_at",
        F.datediff("travel_date", utc_date("observed_at")).alias("observed_lead_days"),
        (F.try_divide(F.col("price").cast("double"), F.col("observed_price").cast("double")) - 1).alias("price_ratio"))


def formula_verdicts(quotes: DataFrame, verified: DataFrame, features: DataFrame) -> DataFrame:
    """Judge quotes against the formula forecast of their flight's verified price history."""
    prices = verified_prices(verified, ["route", "departure_date", "currency_code"])
    baseline = pricing.monthly_baseline(prices)
    history = prices.select("route", F.col("departure_date").alias("travel_date"), "fare_class",
                            F.col("price").alias("historical_price"))
    rows = (quotes.join(history, ["route", "travel_date", "fare_class"], "left")
            .join(features.select("quote_id", "holiday_flag"), "quote_id", "left"))
    rows = pricing.with_baseline(rows, baseline, "travel_date")
    pct = pricing.deviation(F.col("historical_price"), F.col("baseline"))
    rows = rows.withColumn("pct_change", pct).withColumn(
        "forecasted_increase", pricing.forecasted_increase(F.col("pct_change"), F.col("holiday_flag")))
    rows = rows.withColumn("optimal_price", pricing.optimal_price(F.col("baseline"), F.col("forecasted_increase")))
    return rows.select("quote_id", "route", "fare_class", "travel_date", "price", "historical_price", "baseline",
                       "pct_change", "forecasted_increase", "optimal_price",
                       pricing.verdict(F.col("price"), F.col("optimal_price")).alias("verdict"))


def deal_verdict_formula(spark: SparkSession, root: str) -> DataFrame:
    """Every valid quote judged against the formula forecast, without a model."""
    quotes = quote_route(valid_quotes(spark, root))
    features = features_of(quotes, tables.airports(spark, root), calendar(spark, root))
    return formula_verdicts(quotes, common.verified(spark, root), features)


def quote_deal_rate_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Share of judged quotes that are good deals, per route, class and travel month."""
    v = deal_verdict_formula(spark, root)
    out = v.groupBy("route", "fare_class", F.year("travel_date").alias("year"),
                    F.month("travel_date").alias("month")).agg(
        F.count(F.lit(1)).alias("quotes"), F.count("verdict").alias("judged"),
        F.count_if(F.col("verdict") == pricing.GOOD_DEAL).alias("good_deals"))
    return out.withColumn("good_share", F.when(F.col("judged") > 0, F.col("good_deals") / F.col("judged")))


def quote_lead_time_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of booking lead time per fare class (rank error at most n / accuracy)."""
    q = F.percentile_approx("days_until_departure", [0.25, 0.5, 0.75], accuracy)
    out = booking_features(spark, root).groupBy("fare_class").agg(F.count(F.lit(1)).alias("quotes"), q.alias("_q"))
    return out.select("fare_class", "quotes", *[F.col("_q")[i].cast("int").alias(n)
                                                for i, n in enumerate(["q25", "q50", "q75"])])


def top_quoted_routes_approx(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most-quoted routes among valid quotes (counts are exact, which is within any tolerance)."""
    counts = quote_route(valid_quotes(spark, root)).groupBy("route").agg(F.count(F.lit(1)).alias("quotes"))
    top = counts.orderBy(F.desc("quotes"), F.asc("route")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("quotes"), F.asc("route")))
    return top.select(rank.alias("rank"), "route", "quotes")
