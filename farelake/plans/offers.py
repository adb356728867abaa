"""Offer-level reports: flattening, validation, cleansing, reshaping and masking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import PRICE_COLUMNS
from farelake.operators.offers import (
    OFFER_COLUMNS, distinct_offers, drop_missing_fares, fill_defaults, flatten_offers, latest_class_prices,
    mask_fares, unpivot_fares, validate_offers,
)
from farelake.plans import common
from farelake.session import job_folder
from farelake.sources.layers import overwrite_table, read_layer


def offer_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Each landed document's price elements as flat offers with four class prices."""
    return common.offers(spark, root)


def validated_offers(spark: SparkSession, root: str) -> DataFrame:
    offers = distinct_offers(flatten_offers(common.documents(spark, root), with_metric_count=True))
    return validate_offers(offers)


def split_valid_offers(validated: DataFrame, folder: str) -> tuple[str, str]:
    """Write valid offers and rejects (with their reasons) to separate tables."""
    valid_path, reject_path = f"{folder}/offers_valid", f"{folder}/offers_rejected"
    overwrite_table(validated.where("valid").select(*OFFER_COLUMNS), valid_path, ["route"])
    overwrite_table(validated.where(~F.col("valid")).select(*OFFER_COLUMNS, "reasons"), reject_path, ["route"])
    return valid_path, reject_path


# Columns that the validation report reads from its two tables.
REPORTED = "doc_id bigint, element_no int, route string, reasons array<string>"


def offer_schema_validation(spark: SparkSession, root: str) -> DataFrame:
    """Required-field check of every offer; valid offers and rejects land in separate tables."""
    valid_path, reject_path = split_valid_offers(validated_offers(spark, root), job_folder(spark, "offer_validation"))
    valid = read_layer(spark, valid_path, schema=REPORTED).select("doc_id", "element_no", "route", F.lit(True).alias("valid"),
                                                 F.array().cast("array<string>").alias("reasons"))
    rejected = read_layer(spark, reject_path, schema=REPORTED).select("doc_id", "element_no", "route", F.lit(False).alias("valid"),
                                                     "reasons")
    return valid.unionByName(rejected)


def offer_missing_fare_drop(spark: SparkSession, root: str) -> DataFrame:
    """Offers that carry all four class prices."""
    return drop_missing_fares(common.offers(spark, root))


# Defaults for missing non-price offer fields.
OFFER_DEFAULTS = {"currency_code": "EUR", "one_way": True}


def offer_default_fill(spark: SparkSession, root: str, defaults: dict = OFFER_DEFAULTS) -> DataFrame:
    """Offers with a missing currency or one-way flag filled from configured defaults."""
    return fill_defaults(common.offers(spark, root), defaults)


def fare_class_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per offer and fare class."""
    return unpivot_fares(common.offers(spark, root),
                         ["doc_id", "element_no", "route", "fetched_at", "departure_date", "currency_code", "one_way"])


def fare_latest_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """The most recently fetched price per route, departure date and fare class."""
    return latest_class_prices(common.offers(spark, root))


def fare_price_masking(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Verified fares with prices replaced by seeded values inside fixed class bands."""
    return mask_fares(common.verified(spark, root), seed)


__all__ = ["offer_flatten", "offer_schema_validation", "offer_missing_fare_drop", "offer_default_fill",
           "fare_class_unpivot", "fare_latest_dedupe", "fare_price_masking", "PRICE_COLUMNS"]
