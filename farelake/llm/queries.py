"""The text-corpus jobs over a folder of source tables, each with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.decontamination import find_contamination
from farelake.llm.fill_in_middle import fill_in_middle, restored
from farelake.llm.language_mixtures import language_mixtures, train_language_model
from farelake.llm.licences import scan_licences, train_licence_model
from farelake.llm.line_templates import drop_template_lines
from farelake.llm.mixing import mix_sources
from farelake.llm.near_duplicates import near_duplicates
from farelake.llm.quality_rules import passes, rule_ledger
from farelake.llm.sharding import assign_shards
from farelake.llm.url_filters import judge_urls
from farelake.llm.web_archives import read_records, write_archives
from farelake.session import job_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of shingles and the smallest id of its group of near copies."""
    return near_duplicates(table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the words that the mix takes from it, next to its source's size and target."""
    mixed = mix_sources(table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight shards of near equal bytes."""
    placed = assign_shards(table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words inside benchmark passages, with a digest of the items found."""
    found = find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measurements and whether it passes the base rules and the current policy."""
    ledger = rule_ledger(table(spark, root, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base")).alias("base_failed"), (passes("base") & passes("v1")).alias("kept"), "failed")


# Rules of the URL filter: action, host and start of the path.
URL_RULES = [
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host and path, the rule that fits, and whether the page is allowed."""
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    return judge_urls(table(spark, root, "pages"), rules)


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives, read all records back by their index, and report each."""
    folder = job_folder(spark, "archives")
    index = write_archives(table(spark, root, "pages"), folder)
    return read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def line_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_template_lines(table(spark, root, "documents"))


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the licence families that its notices name."""
    docs = table(spark, root, "documents")
    return scan_licences(docs, train_licence_model(docs))


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every document's main language, by a model that three quarters of the labelled documents taught."""
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_mixtures(docs, train_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("share").alias("score"), "languages")


def middle_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle example or plain text, with digests of the output and of the text restored from it."""
    examples = fill_in_middle(table(spark, root, "documents"))
    return examples.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
