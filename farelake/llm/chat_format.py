"""Chat training examples: one for each assistant turn, with all turns before it as context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.staging import staged

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def _escaped(text: Column) -> Column:
    r"""Part ``<|`` by a backslash, and double backslashes, so that no text holds a control string."""
    return F.regexp_replace(text, r"\\|(?<=<)\|", r"\\$0")


def _restored(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_examples(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                   text_column: str = "text") -> DataFrame:
    """Format conversations so that each assistant turn is an example of its own.

    An example has the turns up to its reply, each as ``<|im_start|>role``, a new line,
    the text and ``<|im_end|>``. Only the reply is trained: ``loss_start`` (code
    points from 0) and ``loss_length`` mark it. Turns after the last reply make one more example
    that trains nothing, so that the examples hold every turn.

    Returns the id, ``example`` (from 0), ``text``, ``loss_start`` and ``loss_length``.
    Null roles and texts count as empty; rows of one turn number are ordered by
    role and text, repeated rows included; rows without an id are one conversation. Other columns are dropped.
    """
    said = turns.select(F.col(id_column).alias("id"), F.struct(
        F.col(turn_column).alias("turn"), F.coalesce(F.col(role_column), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text")).alias("said"))
    grouped = said.groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    texts = grouped.select("id", F.transform("said", lambda x: x["role"] == TRAINED_ROLE).alias("trained"),
                           F.transform("said", lambda x: _escaped(x["text"])).alias("texts"),
                           F.transform("said", lambda x: F.regexp_replace(_escaped(x["role"]), "\n", "\\\\\n")).alias("roles"))
    formatted = texts.withColumn("parts", F.zip_with("roles", "texts", lambda role, text: F.concat(
        F.lit(START), role, F.lit("\n"), text, F.lit(END))))
    ends = F.filter(F.sequence(F.lit(1), F.size("parts")),
                    lambda k: F.element_at("trained", k) | (k == F.size("parts")))
    examples = formatted.select("id", "trained", "texts", "parts", F.posexplode(ends).alias("example", "turns"))
    trained = F.element_at("trained", F.col("turns"))
    reply = F.length(F.element_at("texts", F.col("turns")))
    joined = examples.select("id", "example", F.array_join(F.slice("parts", 1, F.col("turns")), "").alias("text"),
                             F.when(trained, reply).otherwise(0).alias("loss_length"))
    return joined.select(F.col("id").alias(id_column), "example", "text",
                         (F.length("text") - len(END) - F.col("loss_length")).alias("loss_start"), "loss_length")


def read_examples(examples: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Read conversations back from the output of ``reply_examples``.

    Returns the id, ``turns`` (role and text of every turn), ``trained`` (all trained
    texts, in order) and ``formatted_chars`` (code points of all examples).
    """
    trained = F.struct("example", _restored(F.substring(
        "text", F.col("loss_start") + 1, F.col("loss_length"))).alias("text"))
    whole = examples.groupBy(id_column).agg(
        F.max_by("text", "example").alias("text"), F.sort_array(F.collect_list(trained)).alias("trained"),
        F.sum(F.length("text")).cast("bigint").alias("formatted_chars"))
    parts = F.slice(F.split("text", r"<\|im_start\|>"), 2, 1 << 30)
    cut = whole.select(id_column, "trained", "formatted_chars", F.transform(
        parts, lambda part: F.substring(part, F.lit(1), F.length(part) - len(END))).alias("parts"))
    role = r"(?s)^((?:[^\\\n]|\\.)*+)\n.*"
    return cut.select(id_column, F.transform("parts", lambda part: F.struct(
        _restored(F.regexp_extract(part, role, 1)).alias("role"),
        _restored(F.substring(part, F.length(F.regexp_extract(part, role, 1)) + 2, F.length(part))).alias("text"))).alias("turns"),
        F.array_join(F.transform("trained", lambda x: x["text"]), "").alias("trained"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, store the examples, and report from them what each conversation says and what is trained."""
    read = read_examples(staged(reply_examples(turns), "examples"))
    said = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       "formatted_chars")
