"""Bronze landing-zone jobs: land documents by folder, read periods back, tolerate bad months."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import PRICE_COLUMNS
from farelake.operators.offers import flatten_offers
from farelake.plans import common
from farelake.session import job_folder
from farelake.sources.bronze import VERIFIED_YEARS, damaged_files, read_landing, split_error_documents, write_landing
from farelake.sources import tables
from farelake.sources.layers import append_rows, overwrite_partitions, overwrite_table, read_layer, unseen
from farelake.sources.raw_files import parse_files


def folder_report(docs: DataFrame) -> DataFrame:
    """Per landing folder: documents, distinct documents and first/last landing time."""
    return docs.groupBy("year", "route", "month").agg(
        F.count(F.lit(1)).alias("documents"), F.count_distinct("doc_id").alias("distinct_docs"),
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))


def bronze_landing_layout(spark: SparkSession, root: str) -> DataFrame:
    """Land every document as JSON lines under year/route/month and report the folders as read back.

    Landing the same documents again replaces their folders, so the report does not change.
    """
    landing = f"{job_folder(spark, 'landing')}/raw"
    write_landing(common.documents(spark, root), landing)
    return folder_report(read_landing(spark, landing))


def period_counts(docs: DataFrame) -> DataFrame:
    """Per route: documents, price elements and distinct (year, month) folders read."""
    elements = F.when(F.col("data").isNull(), F.lit(0)).otherwise(F.size("data"))
    return docs.groupBy("route").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(elements).cast("bigint").alias("offers"),
        F.count_distinct("year", "month").cast("int").alias("months_present"))


def bronze_period_read(spark: SparkSession, root: str, years=VERIFIED_YEARS) -> DataFrame:
    """Read landed documents of the chosen years (declared schema, year folders pruned) and count per route."""
    landing = f"{job_folder(spark, 'landing')}/raw"
    write_landing(common.documents(spark, root), landing)
    return period_counts(read_landing(spark, landing, years=years))


def tolerant_month_report(spark: SparkSession, docs: DataFrame, years=VERIFIED_YEARS) -> DataFrame:
    """Per route, year and month: loaded and rejected documents and the folder status."""
    flagged = docs.withColumn("_rejected", F.col("data").isNull() | F.col("errors").isNotNull())
    counts = flagged.groupBy("route", "year", "month").agg(
        F.count_if(~F.col("_rejected")).alias("loaded_docs"), F.count_if("_rejected").alias("rejected_docs"))
    months = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(m).alias("month"))
                       for y in years for m in range(1, 13)])
    grid = docs.select("route").distinct().select("route", F.inline(months))
    out = grid.join(counts, ["route", "year", "month"], "left").fillna(0, ["loaded_docs", "rejected_docs"])
    status = (F.when(F.col("loaded_docs") + F.col("rejected_docs") == 0, F.lit("missing"))
              .when(F.col("loaded_docs") == 0, F.lit("rejected_only")).otherwise(F.lit("loaded")))
    return out.select("route", "year", "month", "loaded_docs", "rejected_docs", status.alias("status"))


def bronze_tolerant_read(spark: SparkSession, root: str, years=VERIFIED_YEARS) -> DataFrame:
    """Load every readable month folder, quarantine error documents with their error title, name
    damaged files, and report missing months instead of failing."""
    folder = job_folder(spark, "tolerant_read")
    landing = f"{folder}/raw"
    docs = common.documents(spark, root)
    write_landing(docs, landing)
    read = read_landing(spark, landing, tolerant=True)
    _, rejected = split_error_documents(read.where(F.col("year").isin(list(years))))
    overwrite_partitions(rejected.select("doc_id", "route", "year", "month", "fetched_at", "landed_at",
                                         F.get("errors", F.lit(0))["title"].alias("error_title")),
                         f"{folder}/quarantine", ["route"])
    overwrite_table(damaged_files(spark, landing), f"{folder}/damaged_files")
    all_routes = read.select("route").distinct()
    in_years = read.where(F.col("year").isin(list(years)))
    report = tolerant_month_report(spark, in_years, years)
    # Routes whose documents all lie in other years still get their 48 (missing) months.
    missing_routes = all_routes.join(in_years.select("route").distinct(), "route", "left_anti")
    months = F.array(*[F.struct(F.lit(y).alias("year"), F.lit(m).alias("month")) for y in years for m in range(1, 13)])
    empty = missing_routes.select("route", F.inline(months)).select(
        "route", "year", "month", F.lit(0).cast("bigint").alias("loaded_docs"),
        F.lit(0).cast("bigint").alias("rejected_docs"), F.lit("missing").alias("status"))
    return report.unionByName(empty)


def import_files(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """Offers of raw text ``files`` (response_id, path, fetched_at, body); unusable files go to ``folder``/quarantine.

    Texts are parsed once, into ``folder``/files; offers and quarantine are read from there.
    """
    overwrite_table(parse_files(files), f"{folder}/files")
    parsed = read_layer(spark, f"{folder}/files")
    overwrite_table(parsed.where("reason is not null").select("response_id", "path", "fetched_at", "reason", "body"),
                    f"{folder}/quarantine")
    offers = flatten_offers(parsed.where("reason is null").withColumnRenamed("response_id", "doc_id"), extra=("year", "month"))
    return offers.select(F.col("doc_id").alias("response_id"), "element_no", "year", "route", "month", "fetched_at", "origin",
                         "destination", "departure_date", "currency_code", "one_way", *PRICE_COLUMNS)


def landing_zone_import(spark: SparkSession, root: str) -> DataFrame:
    """Load the text of every landed file into offers; files that can't be read never stop the others."""
    files = tables.service_responses(spark, root).where("file_path is not null").select(
        "response_id", F.col("file_path").alias("path"), F.col("received_at").alias("fetched_at"), "body")
    return import_files(spark, files, job_folder(spark, "file_import"))


# Time (UTC) before which the first run finds its files; the second finds all.
FIRST_FILES_END = datetime(2023, 1, 1, tzinfo=timezone.utc)


def read_new_files(spark: SparkSession, files: DataFrame, folder: str, run: int) -> None:
    """Read the ``files`` (response_id, path, body, ...) that the ledger in ``folder`` lacks, and enter them.

    A file's entry and its content are written together, so that a run that stopped has either both or neither.
    """
    new = unseen(spark, files, f"{folder}/files", ["response_id"])
    append_rows(parse_files(new).withColumn("read_in_run", F.lit(run)), f"{folder}/files")


def file_ledger(files: DataFrame, docs: DataFrame) -> DataFrame:
    """Each file read so far: when, how it went, and which landed document replaces it if it was of no use."""
    later = docs.groupBy("request_id", "page").agg(F.max("doc_id").alias("replacement"))
    good = F.col("status") == "read"
    return files.join(later, ["request_id", "page"], "left").select(
        "response_id", F.col("path").alias("file_path"), "read_in_run", "status",
        F.when(good, F.coalesce(F.array_size("data"), F.lit(0))).alias("elements"),
        F.when(~good, F.col("replacement")).alias("replaced_by_doc_id"))


def landing_file_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Two runs over the landed files, the second of which reads only what the first had not found; returns the ledger."""
    folder = job_folder(spark, "file_ledger")
    files = tables.service_responses(spark, root).where("file_path is not null").select(
        "response_id", "request_id", "page", F.col("file_path").alias("path"), "received_at", "body")
    early = F.col("received_at") < F.timestamp_micros(F.lit(int(FIRST_FILES_END.timestamp() * 1_000_000)))
    read_new_files(spark, files.where(early), folder, 1)
    read_new_files(spark, files, folder, 2)
    return file_ledger(read_layer(spark, f"{folder}/files"), common.documents(spark, root))
