"""Flatten landed price documents into offers, and the offer-level cleansing steps.

A landed document carries a ``data`` array of price elements; each element
becomes one offer row with four class prices taken from ``priceMetrics``
positions 1 to 4.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import (
    FARE_CLASSES, PRICE_COLUMNS, clean_code, fare_class_rows, parse_amount, strict_iso_date,
)

OFFER_COLUMNS = ("doc_id", "element_no", "route", "fetched_at", "origin", "destination", "departure_date",
                 "currency_code", "one_way", *PRICE_COLUMNS)
# Columns that describe a fare independent of which document carried it.
FARE_VALUE_COLUMNS = ("currency_code", "departure_date", "destination", "one_way", "origin", *PRICE_COLUMNS)
REQUIRED_FIELDS = ("origin", "destination", "departure_date", "currency_code")


def flatten_offers(docs: DataFrame, extra: tuple[str, ...] = (), with_metric_count: bool = False) -> DataFrame:
    """One row per element of ``data``; null or empty arrays give no row, repeats stay repeated.

    ``extra`` names further document columns to carry along (e.g. ``landed_at``).
    """
    # Zip only the leaf fields used, so the Parquet scan prunes the rest of each element.
    fields = F.arrays_zip(
        F.col("data.origin.iataCode").alias("origin"), F.col("data.destination.iataCode").alias("destination"),
        F.col("data.departureDate").alias("departure_date"), F.col("data.currencyCode").alias("currency"),
        F.col("data.oneWay").alias("one_way"),
        F.transform(F.col("data.priceMetrics"), lambda m: m["amount"]).alias("amounts"))
    exploded = docs.select("doc_id", "route", "fetched_at", *extra, F.posexplode(fields).alias("pos", "offer"))
    offer = F.col("offer")
    amounts = offer["amounts"]
    columns: list[Column] = [
        F.col("doc_id"),
        (F.col("pos") + 1).cast("int").alias("element_no"),
        F.col("route"),
        F.col("fetched_at"),
        clean_code(offer["origin"]).alias("origin"),
        clean_code(offer["destination"]).alias("destination"),
        strict_iso_date(offer["departure_date"]).alias("departure_date"),
        clean_code(offer["currency"]).alias("currency_code"),
        offer["one_way"].alias("one_way"),
    ]
    columns += [parse_amount(F.get(amounts, i)).alias(name) for i, name in enumerate(PRICE_COLUMNS)]
    columns += [F.col(c) for c in extra]
    if with_metric_count:
        columns.append(F.when(amounts.isNotNull(), F.size(amounts)).otherwise(F.lit(0)).alias("price_metric_count"))
    return exploded.select(*columns)


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Each doc_id once: a file that landed twice holds identical rows."""
    return docs.dropDuplicates(["doc_id"])


def distinct_offers(offers: DataFrame) -> DataFrame:
    """Offers of each document once, after projection (cheaper than de-duplicating whole documents)."""
    return offers.dropDuplicates(["doc_id", "element_no"])


def validation_reasons(offers: DataFrame) -> Column:
    """Failed required-field checks, in a fixed order; empty when the offer is valid."""
    checks = [F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS]
    checks.append(F.when(F.col("price_metric_count") < 1, F.lit("price_metrics")))
    return F.array_compact(F.array(*checks))


def validate_offers(offers_with_counts: DataFrame) -> DataFrame:
    """Add ``reasons`` and ``valid`` to offers flattened with ``with_metric_count=True``."""
    return (offers_with_counts
            .withColumn("reasons", validation_reasons(offers_with_counts))
            .withColumn("valid", F.size("reasons") == 0))


def drop_missing_fares(offers: DataFrame, columns=PRICE_COLUMNS) -> DataFrame:
    """Keep offers that carry every listed price."""
    return offers.na.drop(how="any", subset=list(columns))


def fill_defaults(offers: DataFrame, defaults: dict) -> DataFrame:
    """Replace nulls in the named columns by configured defaults; other columns are untouched."""
    return offers.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def unpivot_fares(offers: DataFrame, keep: list[str]) -> DataFrame:
    """One row per offer and fare class with its price (nulls kept)."""
    return fare_class_rows(offers, keep)


def observations(offers: DataFrame) -> DataFrame:
    """Observed one-way prices: offers of distinct documents, one row per class, dated and priced."""
    rows = unpivot_fares(
        offers.where(F.col("one_way") & F.col("departure_date").isNotNull()),
        ["doc_id", "element_no", "route", "fetched_at", "departure_date", "currency_code", "one_way"])
    return rows.where(F.col("price").isNotNull())


def latest_by_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the row with the latest fetched_at, then the larger doc_id, then the smaller element_no.

    Expressed as a max over a struct so Spark combines map-side before the
    shuffle; a hot key never gathers its raw rows in one task.
    """
    ordered = F.struct(F.col("fetched_at").alias("_t"), F.col("doc_id").alias("_d"),
                       (-F.col("element_no")).alias("_e"),
                       *[F.col(v) for v in values if v not in ("fetched_at", "doc_id")])
    best = df.groupBy(*keys).agg(F.max(ordered).alias("_best"))
    picked = [F.col("_best._t").alias("fetched_at") if v == "fetched_at"
              else F.col("_best._d").alias("doc_id") if v == "doc_id"
              else F.col(f"_best.{v}").alias(v) for v in values]
    return best.select(*[F.col(k) for k in keys], *picked)


def latest_class_prices(offers: DataFrame) -> DataFrame:
    """One price per (route, departure_date, fare_class): the most recently fetched one."""
    rows = unpivot_fares(offers, ["doc_id", "element_no", "route", "fetched_at", "departure_date"])
    rows = rows.where(F.col("departure_date").isNotNull() & F.col("price").isNotNull())
    return latest_by_key(rows, ["route", "departure_date", "fare_class"],
                         ["price", "fetched_at", "doc_id", "element_no"])


MASK_BANDS = {
    # Inclusive price bands (in cents) used when masking, in class order.
    "economy": (4000, 10000),
    "premium_economy": (15000, 18000),
    "business": (20000, 35000),
    "first": (38000, 50000),
}


def mask_fares(verified: DataFrame, seed: int = 42, bands: dict = MASK_BANDS) -> DataFrame:
    """Replace each class price by a seeded pseudo-random value inside its band.

    The value is a hash of (seed, route, departure date, class), so reruns and
    any partitioning produce the same output.
    """
    def masked(column: str, lo: int, hi: int) -> Column:
        key = F.concat_ws("|", F.lit(str(seed)), F.col("route"),
                          F.date_format("departure_date", "yyyy-MM-dd"), F.lit(column))
        offset = F.pmod(F.xxhash64(key), F.lit(hi - lo + 1))
        return ((F.lit(lo) + offset) / F.lit(100)).cast("decimal(12,2)")
    return verified.withColumns({c: masked(c, *bands[c]) for c in PRICE_COLUMNS})


__all__ = [
    "FARE_CLASSES", "PRICE_COLUMNS", "OFFER_COLUMNS", "FARE_VALUE_COLUMNS", "flatten_offers", "distinct_documents",
    "distinct_offers", "validate_offers", "drop_missing_fares", "fill_defaults", "unpivot_fares", "observations",
    "latest_by_key", "latest_class_prices", "mask_fares",
]
