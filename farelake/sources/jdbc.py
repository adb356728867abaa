"""Relational database load and extract of the fact table through Spark's JDBC source.

The caller provides the database (URL, driver and credentials in
``properties``); nothing here starts one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column types declared when the table is created (the rest follow Spark's mapping).
FACT_COLUMN_TYPES = ("departure_date DATE, fetched_at TIMESTAMP, economy DECIMAL(12,2), premium_economy DECIMAL(12,2), "
                     "business DECIMAL(12,2), first DECIMAL(12,2), one_way BOOLEAN, is_origin_holiday BOOLEAN, "
                     "is_destination_holiday BOOLEAN, is_holiday_route INTEGER")
FACT_KEY = ["route", "departure_date"]


def read_table(spark: SparkSession, url: str, table: str, properties: dict, column: str | None = None,
               lower=None, upper=None, partitions: int = 1) -> DataFrame:
    """Read a table, split into ``partitions`` parallel ranges of ``column`` when given."""
    if column is None or partitions <= 1:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties)


def load_new_keys(spark: SparkSession, fact: DataFrame, url: str, table: str, properties: dict,
                  batch_size: int = 10_000, table_exists: bool = True) -> None:
    """Insert fact rows whose key is not in the SQL table yet, in batches; a reload adds nothing."""
    rows = fact
    if table_exists:
        existing = spark.read.jdbc(url, table, properties=properties).select(*FACT_KEY)
        rows = fact.join(existing, FACT_KEY, "left_anti")
    (rows.write.option("batchsize", batch_size).option("createTableColumnTypes", FACT_COLUMN_TYPES)
     .jdbc(url, table, mode="append", properties=properties))


def extract_fare_history(spark: SparkSession, url: str, table: str, properties: dict, date_from: date,
                         date_to: date, partitions: int = 8) -> DataFrame:
    """Fact rows with departure_date in [date_from, date_to], read as parallel date ranges.

    The range split only decides which task reads which rows; the filter makes
    the result independent of it.
    """
    df = read_table(spark, url, table, properties, "departure_date", date_from.isoformat(),
                    date_to.isoformat(), partitions)
    return df.where(F.col("departure_date").between(F.lit(date_from), F.lit(date_to)))
