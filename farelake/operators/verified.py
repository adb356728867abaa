"""The verified fare: one cleaned price set per route and departure date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import PRICE_COLUMNS
from farelake.operators.offers import REQUIRED_FIELDS, latest_by_key

VERIFIED_KEY = ["route", "departure_date"]
VERIFIED_COLUMNS = ["route", "origin", "destination", "departure_date", "currency_code", "one_way", "fetched_at",
                    *PRICE_COLUMNS]


def usable_offers(offers: DataFrame) -> DataFrame:
    """Offers with every required field and all four class prices."""
    return offers.na.drop(how="any", subset=[*REQUIRED_FIELDS, *PRICE_COLUMNS])


def verified_batch(offers: DataFrame) -> DataFrame:
    """Latest usable offer per (route, departure_date): latest fetch, then larger doc_id, then first element."""
    values = [c for c in VERIFIED_COLUMNS if c not in VERIFIED_KEY]
    return latest_by_key(usable_offers(offers), VERIFIED_KEY, values).select(*VERIFIED_COLUMNS)


def verified_prices(verified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per verified fare and class, with ``fare_class`` and ``price``."""
    from farelake.functions.columns import fare_class_rows
    keep = keep or ["route", "departure_date", "currency_code"]
    return fare_class_rows(verified, keep)


def conform_verified(df: DataFrame) -> DataFrame:
    """Column order and types of the verified table (e.g. after reading a route-partitioned copy)."""
    return df.select(*[F.col(c) for c in VERIFIED_COLUMNS])
