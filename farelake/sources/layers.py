"""Stored layers (snapshot, verified, enriched, dimensions, fact) and how they are written.

Parquet has no transactions, so every write here is idempotent instead:
partition overwrite replaces whole folders, keyed append adds only keys the
table does not hold yet, and a rerun after an interruption converges on the
same table.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_layer(spark: SparkSession, path: str, merge_schema: bool = False, schema: StructType | str | None = None,
               routes: list[str] | None = None) -> DataFrame:
    """Read a stored table, or only some routes of it.

    A partitioned table without rows has no files; with ``schema`` it reads as an empty table.
    """
    reader = spark.read.option("mergeSchema", str(merge_schema).lower())
    df = (reader.schema(schema) if schema is not None else reader).parquet(path)
    return df if routes is None else df.where(F.col("route").isin(list(routes)))


def clustered(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Cluster rows by the output partition columns before a partitioned write.

    A REBALANCE hint (not a plain repartition) lets adaptive execution split a
    hot partition value, e.g. a route holding a third of all rows, over several
    tasks and files while still writing few files per folder.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions present in df; other partitions stay as they are."""
    (clustered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table."""
    writer = clustered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def unseen(spark: SparkSession, df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """The rows of df whose key the table at ``path`` does not hold; all of them while there is no table."""
    if not table_exists(spark, path):
        return df
    return df.join(spark.read.parquet(path).select(*keys).distinct(), keys, "left_anti")


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append all rows of df."""
    writer = clustered(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_new_keys(spark: SparkSession, df: DataFrame, path: str, keys: list[str],
                    partition_by: list[str] | None = None) -> None:
    """Append the rows of df whose key the table does not hold yet; existing keys are never updated.

    Rerunning the same batch, or finishing an interrupted one, leaves the
    table identical: every key written by the first attempt is skipped.
    """
    append_rows(unseen(spark, df, path, keys), path, partition_by)


def partition_folder(path: str, column: str, value: str) -> str:
    """Where a table partitioned by ``column`` keeps the rows of one value."""
    return f"{path}/{column}={quote(value, safe=' ')}"


def replace_routes(df: DataFrame, path: str, routes: list[str]) -> None:
    """Make df the table's rows of ``routes``; other routes stay as they are.

    ``df`` holds rows of these routes only and is read from storage. A route without rows ends up empty.
    """
    overwrite_partitions(df, path, ["route"])
    held = {row["route"] for row in df.select("route").distinct().collect()}
    for route in sorted(set(routes) - held):
        df.where("false").drop("route").write.mode("overwrite").parquet(partition_folder(path, "route", route))


def append_evolving(df: DataFrame, path: str) -> None:
    """Append a batch that may carry new columns; read with ``merge_schema=True`` to see them."""
    df.write.mode("append").parquet(path)
