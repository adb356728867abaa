"""The verified-silver job and its keyed append.

Landed documents of the verified years are read with the declared schema,
snapshotted per route, flattened, validated (rejects quarantined with their
reasons), cleaned to the latest usable offer per route and departure date,
gated per route, and appended to the verified table by key.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import MONEY, PRICE_COLUMNS
from farelake.operators.offers import OFFER_COLUMNS, flatten_offers, validate_offers
from farelake.operators.quality import passing_rows, quality_gate
from farelake.operators.verified import VERIFIED_COLUMNS, VERIFIED_KEY, conform_verified, verified_batch
from farelake.session import job_folder
from farelake.sources.bronze import DOCUMENT_SCHEMA, VERIFIED_YEARS, read_documents
from farelake.sources.layers import append_new_keys, overwrite_partitions, overwrite_table, read_layer
from farelake.sources.tables import table_path


# Columns of a stored batch and of the verified table, so that one without rows can be read too.
STORED_BATCH = ("route string, origin string, destination string, departure_date date, currency_code string, one_way boolean, "
                "fetched_at timestamp, run_id string, " + ", ".join(f"{name} {MONEY}" for name in PRICE_COLUMNS))


@dataclass
class VerifiedRun:
    """Where one run of the verified job wrote its tables."""
    folder: str

    @property
    def snapshot(self) -> str:
        return f"{self.folder}/silver_snapshot"

    def offers(self, run_id: str) -> str:
        return f"{self.folder}/checked_offers/{run_id}"

    @property
    def rejects(self) -> str:
        return f"{self.folder}/offer_rejects"

    @property
    def gate_reports(self) -> str:
        return f"{self.folder}/gate_reports"

    @property
    def batches(self) -> str:
        return f"{self.folder}/batches"

    @property
    def row_counts(self) -> str:
        return f"{self.folder}/row_counts"

    @property
    def verified(self) -> str:
        return f"{self.folder}/verified"


def run_verified_job(spark: SparkSession, docs: DataFrame, folder: str, run_id: str | None = None) -> DataFrame:
    """Run the job over ``docs`` into ``folder``; returns the read-back row count per route.

    1. Replace each route's cumulative snapshot of raw documents.
    2. Flatten the snapshot; quarantine offers that miss required fields, with reasons.
    3. Keep the latest usable offer per (route, departure_date).
    4. Gate each route's batch; append passing batches to the verified table by key.
    5. Store the verified table's row count per route beside the gate's report.

    Each run has an id of its own, so that an earlier run's report never lets a failing batch pass.
    """
    run_id = run_id or uuid.uuid4().hex
    run = VerifiedRun(folder)
    overwrite_partitions(docs.select(*[f.name for f in DOCUMENT_SCHEMA.fields]), run.snapshot, ["route"])
    snapshot = read_layer(spark, run.snapshot)

    overwrite_table(validate_offers(flatten_offers(snapshot, with_metric_count=True)).select(*OFFER_COLUMNS, "valid", "reasons"),
                    run.offers(run_id))
    checked = read_layer(spark, run.offers(run_id))
    overwrite_partitions(checked.where(~F.col("valid")).select(*OFFER_COLUMNS, "reasons"), run.rejects, ["route"])

    overwrite_partitions(verified_batch(checked.where("valid")).withColumn("run_id", F.lit(run_id)), run.batches, ["run_id", "route"])
    batch = conform_verified(read_layer(spark, run.batches, schema=STORED_BATCH).where(F.col("run_id") == run_id))
    report = quality_gate(batch, ["route"]).withColumn("run_id", F.lit(run_id))
    report.write.mode("append").parquet(run.gate_reports)
    gated = read_layer(spark, run.gate_reports).where(F.col("run_id") == run_id)
    append_new_keys(spark, passing_rows(batch, gated, ["route"]), run.verified, VERIFIED_KEY, ["route"])
    counts = read_layer(spark, run.verified, schema=STORED_BATCH).groupBy("route").agg(F.count(F.lit(1)).alias("rows"))
    counts.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(run.row_counts)
    return read_layer(spark, run.row_counts).where(F.col("run_id") == run_id).drop("run_id")


def bronze_to_verified(spark: SparkSession, root: str) -> DataFrame:
    """Run the verified job over all routes of the verified years; returns the verified table."""
    folder = job_folder(spark, "verified")
    docs = read_documents(spark, table_path(root, "fare_responses"), VERIFIED_YEARS)
    run_verified_job(spark, docs, folder)
    return conform_verified(read_layer(spark, VerifiedRun(folder).verified, schema=STORED_BATCH))


# Landing time (UTC) that separates the existing verified table from the new batch.
KEYED_APPEND_CUTOFF = datetime(2023, 1, 1, tzinfo=timezone.utc)


def verified_keyed_append(spark: SparkSession, root: str, cutoff: datetime = KEYED_APPEND_CUTOFF) -> DataFrame:
    """Build the verified table from documents landed before ``cutoff``, then append all documents by key."""
    folder = job_folder(spark, "verified_append")
    docs = read_documents(spark, table_path(root, "fare_responses"), VERIFIED_YEARS)
    early = docs.where(F.col("landed_at") < F.timestamp_micros(F.lit(int(cutoff.timestamp() * 1_000_000))))
    target = f"{folder}/verified"
    append_new_keys(spark, verified_batch(flatten_offers(early)), target, VERIFIED_KEY, ["route"])
    append_new_keys(spark, verified_batch(flatten_offers(docs)), target, VERIFIED_KEY, ["route"])
    return conform_verified(read_layer(spark, target))


__all__ = ["run_verified_job", "bronze_to_verified", "verified_keyed_append", "VERIFIED_COLUMNS"]
