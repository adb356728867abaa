"""Building blocks shared by the plans: documents, offers and the verified table from source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.offers import distinct_documents, distinct_offers, flatten_offers, observations
from farelake.operators.verified import verified_batch
from farelake.sources.bronze import VERIFIED_YEARS, read_documents
from farelake.sources.tables import table_path


def documents(spark: SparkSession, root: str, years=None) -> DataFrame:
    return read_documents(spark, table_path(root, "fare_responses"), years)


def offers(spark: SparkSession, root: str, years=None) -> DataFrame:
    """Flat offers of every landed document, repeats kept."""
    return flatten_offers(documents(spark, root, years))


def unique_offers(spark: SparkSession, root: str) -> DataFrame:
    """Flat offers with each landed document counted once."""
    return distinct_offers(offers(spark, root))


def unique_observations(spark: SparkSession, root: str) -> DataFrame:
    """Observed one-way class prices of distinct documents."""
    return observations(unique_offers(spark, root))


def verified(spark: SparkSession, root: str) -> DataFrame:
    """The verified fares of the verified years, computed without writing (same rows as the job)."""
    return verified_batch(offers(spark, root, VERIFIED_YEARS))


__all__ = ["documents", "offers", "unique_offers", "unique_observations", "verified", "distinct_documents"]
