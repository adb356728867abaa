"""The bronze landing zone: raw price documents as JSON lines under year/route/month folders.

Documents are always read with the declared schema below, never inferred, so
schema drift between folders cannot re-order or re-type fields and no extra
inference pass runs over the files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

PRICE_METRIC = StructType([StructField("amount", StringType()), StructField("quartileRanking", StringType())])
AIRPORT_REF = StructType([StructField("iataCode", StringType())])
PRICE_ELEMENT = StructType([
    StructField("type", StringType()),
    StructField("origin", AIRPORT_REF),
    StructField("destination", AIRPORT_REF),
    StructField("departureDate", StringType()),
    StructField("transportType", StringType()),
    StructField("currencyCode", StringType()),
    StructField("oneWay", BooleanType()),
    StructField("priceMetrics", ArrayType(PRICE_METRIC)),
])
SERVICE_ERROR = StructType([
    StructField("status", IntegerType()), StructField("code", IntegerType()),
    StructField("title", StringType()), StructField("detail", StringType()),
])
META = StructType([StructField("count", IntegerType()),
                   StructField("links", StructType([StructField("self", StringType())]))])

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"  # keeps microseconds

# Landing partition columns, in folder order.
LANDING_PARTITIONS = ("year", "route", "month")

DOCUMENT_SCHEMA = StructType([
    StructField("doc_id", LongType()),
    StructField("request_id", LongType()),
    StructField("page", IntegerType()),
    StructField("year", IntegerType()),
    StructField("route", StringType()),
    StructField("month", IntegerType()),
    StructField("fetched_at", TimestampType()),
    StructField("landed_at", TimestampType()),
    StructField("meta", META),
    StructField("data", ArrayType(PRICE_ELEMENT)),
    StructField("errors", ArrayType(SERVICE_ERROR)),
])
# The same fields without the folder columns: what a JSON file under year/route/month holds.
FILE_SCHEMA = StructType([f for f in DOCUMENT_SCHEMA.fields if f.name not in LANDING_PARTITIONS])

VERIFIED_YEARS = (2019, 2022, 2023, 2024)


def read_documents(spark: SparkSession, path: str, years=None) -> DataFrame:
    """Read documents stored as a Parquet table with the declared schema, optionally for some years."""
    df = spark.read.schema(DOCUMENT_SCHEMA).parquet(path)
    return df.where(F.col("year").isin(list(years))) if years is not None else df


def landed_before(docs: DataFrame, end: datetime | None) -> DataFrame:
    """Documents that landed before a moment, or all of them."""
    return docs if end is None else docs.where(F.col("landed_at") < F.timestamp_micros(F.lit(int(end.timestamp() * 1_000_000))))


def write_landing(docs: DataFrame, root: str) -> None:
    """Land documents as JSON lines under year=/route=/month= folders.

    Only the folders present in ``docs`` are replaced (dynamic partition
    overwrite), so landing the same documents again never doubles a folder.
    """
    (docs.select(*[f.name for f in DOCUMENT_SCHEMA.fields])
     .hint("rebalance", *LANDING_PARTITIONS)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*LANDING_PARTITIONS).option("timestampFormat", TIMESTAMP_FORMAT).json(root))


def _landing_reader(spark: SparkSession, tolerant: bool, *more: StructField):
    reader = (spark.read.schema(StructType(FILE_SCHEMA.fields + list(more) + [
        StructField("year", IntegerType()), StructField("route", StringType()), StructField("month", IntegerType())]))
        .option("timestampFormat", TIMESTAMP_FORMAT))
    if tolerant:
        reader = (reader.option("mode", "PERMISSIVE")
                  .option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true"))
    else:
        reader = reader.option("mode", "FAILFAST")
    return reader


def read_landing(spark: SparkSession, root: str, years=None, routes=None, tolerant: bool = False) -> DataFrame:
    """Read the landing zone with the declared schema; year and route filters prune folders."""
    df = _landing_reader(spark, tolerant).json(root)
    if years is not None:
        df = df.where(F.col("year").isin(list(years)))
    if routes is not None:
        df = df.where(F.col("route").isin(list(routes)))
    return df.select(*[f.name for f in DOCUMENT_SCHEMA.fields])


def damaged_files(spark: SparkSession, root: str) -> DataFrame:
    """Files of the landing zone that a tolerant read passes over, wholly or in part.

    Compares a listing of the files with the documents read from each. Returns ``path``, ``bytes``,
    ``documents`` (whole ones) and ``damaged_lines``. An empty file is not damaged.
    """
    path = F.col("_metadata.file_path").alias("path")
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json*").load(root)
              .select(path, F.col("length").alias("bytes")))
    broken = StructField("broken", StringType())
    read = (_landing_reader(spark, True, broken).option("columnNameOfCorruptRecord", "broken").json(root)
            .select(path, "broken", "doc_id").groupBy("path").agg(
                F.count_if(F.col("doc_id").isNotNull() & F.col("broken").isNull()).alias("documents"), F.count("broken").alias("damaged_lines")))
    counted = listed.join(read, "path", "left").fillna(0, ["documents", "damaged_lines"])
    return counted.where((F.col("damaged_lines") > 0) | ((F.col("documents") == 0) & (F.col("bytes") > 0)))


def split_error_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded, rejected): a document is rejected when data is null or the service returned errors."""
    rejected = F.col("data").isNull() | F.col("errors").isNotNull()
    return docs.where(~rejected), docs.where(rejected)
