"""From raw documents to training shards: quality, near copies, benchmark passages, source mix, shards.

Each stage takes the documents that its predecessor kept and returns those to go on
with. Its result is written and read back, so that a stage never repeats an earlier one.
Stages keep the columns of the documents; the last adds each document's shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.decontamination import find_contamination
from farelake.llm.mixing import mix_sources
from farelake.llm.near_duplicates import near_duplicates
from farelake.llm.quality_rules import passes, rule_ledger
from farelake.llm.sharding import assign_shards
from farelake.llm.staging import staged


def _whole(docs: DataFrame) -> DataFrame:
    """Each document as one value beside its text, to pass through an operator in place of an id."""
    return docs.select(F.struct("*").alias("document"), "text")


def _with_digest(docs: DataFrame) -> DataFrame:
    """Each document as one value with a 128-bit ``digest`` of all its columns, as ids may be missing or shared."""
    return docs.select(F.struct(F.xxhash64("*"), F.xxhash64(F.lit(1), "*")).alias("digest"), F.struct("*").alias("document"))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the current quality policy rejects."""
    return rule_ledger(_whole(docs), "document").where(passes("v1")).select("document.*")


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    # Stored, as the numbers would change with the number of executors.
    keyed = staged(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("document")), "keyed")
    first = near_duplicates(keyed.select("key", "document.text"), "key").where("key = component_id").select("key")
    return keyed.join(first, "key", "left_semi").select("document.*")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_contamination(_whole(docs), benchmark, "document").where("not contaminated").select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights; equal rows fare alike."""
    known = _with_digest(docs)
    copies = mix_sources(known.select("digest", "document.text", "document.source"), id_column="digest").groupBy("digest").agg(
        F.max("copies").cast("int").alias("copies"))
    taken = known.join(copies.where("copies > 0"), "digest")
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document, and each repetition of one, its ``shard`` and ``slot``; columns of these names are replaced."""
    known = _with_digest(docs.drop("shard", "slot"))
    places = assign_shards(known.select("digest", "document.text"), id_column="digest").groupBy("digest").agg(
        F.collect_list(F.struct("shard", "slot")).alias("places"))
    return known.dropDuplicates(["digest"]).join(places, "digest").select("document.*", F.inline("places"))


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("decontamination", decontaminate),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
