"""Text quality rules kept as a ledger: measure and judge once, then apply any policy to the stored bits.

Each rule owns a bit. The ledger stores, for each document, the measurements and
the bits of the rules it fails. A policy is a named set of rules, so that a new
version, or a what-if without one rule, reads the ledger and not the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.staging import staged

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"

# Rules in the order of their bits: name, and the condition under which a document fails.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
}
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def _mask(rules: tuple[str, ...]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _with_repeated_words(counted: DataFrame) -> DataFrame:
    """Replace ``words`` (hashes) by ``n_repeat_words``: those in three-word windows that a text holds twice or more.

    Texts without an equal pair of windows are done after one look. In the others, each
    window's hash goes with its place, so that one sort brings equal windows together.
    """
    at_most = F.lit(3)
    windows = F.slice(F.transform("words", lambda word, at: F.xxhash64(word, F.get("words", at + 1), F.get("words", at + 2))),
                      1, F.greatest(F.col("n_words") - 2, F.lit(0)).cast("int"))
    hashed = counted.withColumn("windows", windows).drop("words")
    numbered = hashed.withColumn("windows", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda window, at: F.struct(window.alias("hash"), at.alias("at"))))))
    repeated = F.filter("windows", lambda window, at: (
        (window["hash"] == F.get("windows", at + 1)["hash"]) | (window["hash"] == F.get("windows", at - 1)["hash"])))
    places = numbered.withColumn("places", F.sort_array(F.transform(repeated, lambda window: window["at"]))).drop("windows")
    reach = F.transform("places", lambda place, at: F.least(at_most, F.get("places", at + 1) - place))  # least skips null
    total = F.aggregate(reach, F.lit(0).cast("bigint"), lambda a, b: a + b)
    return places.withColumn("n_repeat_words", F.coalesce(total, F.lit(0))).drop("places")


def rule_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measure every document, judge it by all rules, and store the ledger in the shared folder.

    Returns a row for each row of ``docs``: the id, ``n_words`` (runs of anything but
    ASCII white space), ``word_chars`` (code points in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to
    an earlier line), ``n_repeat_words`` (words in three-word windows that occur twice
    or more) and ``failed``, with a bit for each of ``RULES``. A null text counts as
    empty, and an empty one measures 0 throughout. Equal rows give equal rows. Other columns are dropped.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    cut = docs.select(F.col(id_column), F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
                      lines.alias("lines"), F.split(F.btrim(text, F.lit(BLANKS)), BLANK_RUN).alias("words"))
    counted = cut.select(
        id_column, F.when(F.size("lines") > 0, F.size("words")).otherwise(0).cast("bigint").alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("bigint").alias("word_chars"), "n_symbols",
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("words"))
    measured = _with_repeated_words(counted)
    failed = sum((F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())), F.lit(0))
    return staged(measured.withColumn("failed", failed.cast("bigint")), "ledger")


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(_mask(POLICIES[policy])) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule does within a policy: documents that fail it, that fail it alone, and that stay without it.

    Counts once by the failed bits (a few dozen rows), and answers all rules from those counts.
    """
    mask, rules = _mask(POLICIES[policy]), list(RULES)
    counts = ledger.groupBy(F.col("failed").bitwiseAND(mask).alias("failed")).agg(F.count("*").alias("n"))
    bits = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << rules.index(r)).cast("bigint").alias("bit"))
                               for r in POLICIES[policy]])).alias("x")
    n = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return counts.select("failed", "n", bits).select("failed", "n", "x.*").groupBy("rule").agg(
        n(F.col("failed").bitwiseAND(F.col("bit")) != 0).alias("n_failed"),
        n(F.col("failed") == F.col("bit")).alias("n_failed_alone"),
        n(F.col("failed").bitwiseAND(F.bitwise_not("bit")) == 0).alias("n_kept_without"))
