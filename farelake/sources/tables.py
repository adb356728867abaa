"""Load the project's Parquet tables from a folder that holds one file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("fare_responses", "fetch_attempts", "service_responses", "ticket_quotes", "airports", "watched_routes", "holiday_rules")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def fare_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fare_responses")


def fetch_attempts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetch_attempts")


def service_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "service_responses")


def ticket_quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticket_quotes")


def airports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "airports")


def watched_routes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watched_routes")


def holiday_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "holiday_rules")


def stream_path(root: str, name: str) -> str:
    """A file-stream source path for one table file (the stream source needs a directory or a glob)."""
    return f"{root.rstrip('/')}/{name}[.]parquet"
