"""Drop lines that follow a template which recurs across documents.

A tree of fixed depth parses the lines: by their number of words, then by each of their leading
words, with all words that hold a digit taken as one. Each level also has a branch for any
word, where templates hang that start with a field. Below this path, a line is cut into eight
parts, and its leaves stand for all of these parts but two, wherever they are. So up to two
dates, names or other fields don't hide a template, while lines that only begin alike share
none. A leaf counts only if enough constant words are left in it.

Lines of one template also agree in one of three fixed groups of parts, as only two parts
vary. Most lines share no group with others, and so get no leaves at all.

Lines that are equal as a whole recur too, whatever their length: a long one can't
recur by chance, while a short one has to stand in more documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.staging import staged
from farelake.llm.words import WordHasher, mixed, slices

PARTS = 8
# The parts that may vary, for lines too short for two or even one of them, and for all others.
VARYING = [list(combinations(range(PARTS), n)) for n in range(3)]
GROUPS = [[0, 1, 2], [3, 4, 5], [6, 7]]
LONG_WORDS = 50  # equal lines with more words recur from two documents on
NUMBER = 1  # hash of all words with a digit
SEEDS = np.array([0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)


def _sums(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Running sum over the words, each hashed with its place in the line."""
    place = (np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))).astype(np.uint64)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(words + place * SEEDS[0]), dtype=np.uint64)])


def _path(n: np.ndarray, leading: np.ndarray, fixed: list[int]) -> np.ndarray:
    """Where a template with these fixed parts hangs in the tree: on its leading words, or on the branch for any
    words if it starts with a field."""
    return mixed(n.astype(np.uint64) * SEEDS[1] + (leading if 0 in fixed else np.uint64(0)))


def _leaves(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    """The templates that a line may follow, from those whose first fixed group is the row's.

    At least ``least_words`` words of a template are fixed, and no more than half of these are numbers.
    """
    for batch in batches:
        n, group = batch.column("n").to_numpy(), batch.column("group").to_numpy()
        leading = batch.column("leading").to_numpy().view(np.uint64)
        sums = batch.column("sums").flatten().to_numpy().view(np.uint64).reshape(-1, PARTS)
        numbers = batch.column("numbers").flatten().to_numpy().reshape(-1, PARTS)
        sizes = np.diff(np.arange(PARTS + 1) * n[:, None] // PARTS, axis=1)
        free = np.minimum((n - least_words) // np.maximum(-(-n // PARTS), 1), 2)  # parts that may vary
        lines, leaves = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for count, choices in enumerate(VARYING):
            for k, varying in enumerate(choices):
                fixed = [part for part in range(PARTS) if part not in varying]
                first = next(g for g, parts in enumerate(GROUPS) if set(parts) <= set(fixed))
                at = np.flatnonzero((free == count) & (group == first))
                at = at[2 * numbers[at][:, fixed].sum(axis=1) <= sizes[at][:, fixed].sum(axis=1)]
                key = mixed(_path(n[at], leading[at], fixed) + np.uint64(PARTS * PARTS * count + k))
                lines.append(at)
                leaves.append(mixed(key + sums[at][:, fixed].sum(axis=1, dtype=np.uint64)))
        at = pa.array(np.concatenate(lines))
        yield pa.RecordBatch.from_arrays([*(batch.column(name).take(at) for name in ("id", "line", "n")), pa.array(np.concatenate(leaves).view(np.int64))],
                                         names=["id", "line", "n", "leaf"])


def _lines(batches: Iterator[pa.RecordBatch], depth: int, least_words: int) -> Iterator[pa.RecordBatch]:
    """Every line with words: its leaf as a whole, and its parts and their groups if it is long enough for a template."""
    hasher, exact = WordHasher(numbers_alike=True), WordHasher()
    for batch in slices(batches, "text"):
        lines = pc.split_pattern(batch.column("text").fill_null(""), "\n")
        words, bounds = hasher(lines.flatten())
        row = pc.list_parent_indices(lines).to_numpy()
        line = np.arange(len(row)) - lines.offsets.to_numpy()[row] + lines.offsets[0].as_py()
        total = _sums(*exact(lines.flatten()))
        whole = mixed(total[bounds[1:]] - total[bounds[:-1]] + SEEDS[0])
        n, total = np.diff(bounds), _sums(words, bounds)
        leading = mixed(total[np.minimum(bounds[:-1] + depth, bounds[1:])] - total[bounds[:-1]])
        cuts = bounds[:-1, None] + np.arange(PARTS + 1) * n[:, None] // PARTS
        sums = np.diff(total[cuts], axis=1)
        numbers = np.diff(np.concatenate([[0], np.cumsum(words == NUMBER)])[cuts], axis=1)
        groups = np.stack([mixed(_path(n, leading, parts) + np.uint64(g) + sums[:, parts].sum(axis=1, dtype=np.uint64))
                           for g, parts in enumerate(GROUPS)], axis=1)
        kept = np.flatnonzero(n)
        long = n[kept] >= least_words
        ends = lambda width: pa.array(np.concatenate([[0], np.cumsum(long * width)]), pa.int32())
        lists = lambda values, kind: pa.ListArray.from_arrays(ends(values.shape[1]), pa.array(values[kept[long]].reshape(-1).view(np.int64), kind))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(row[kept])), pa.array(line[kept], pa.int32()), pa.array(whole[kept].view(np.int64)),
             pa.array(n[kept], pa.int64()), pa.array(leading[kept].view(np.int64)), lists(sums, pa.int64()), lists(numbers, pa.int64()), lists(groups, pa.int64())],
            names=["id", "line", "leaf", "n", "leading", "sums", "numbers", "groups"])


def _recurring(lines: DataFrame, needs: Column, keep_first: bool = False) -> DataFrame:
    """The rows whose ``leaf`` stands in as many documents as it ``needs``; ``keep_first`` leaves out those of the smallest id."""
    leaves = (lines.select("id", "leaf", needs.alias("needs")).distinct().groupBy("leaf", "needs")
              .agg(F.count("*").alias("n_documents"), F.min("id").alias("first")).where("n_documents >= needs"))
    if keep_first:
        return lines.join(leaves.select("leaf", "first"), "leaf").where("id > first").drop("first")
    return lines.join(leaves.select("leaf"), "leaf")


def drop_template_lines(docs: DataFrame, least_documents: int = 3, least_words: int = 5, least_share: float = 1e-5, depth: int = 2,
                        keep_first: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove lines whose template recurs across documents.

    Lines share a template when they have equally many words and differ in at most two of eight equal
    parts of the line, the same ones in all of them, and at least ``least_words`` words are the same. Unless the first
    of these parts differs, the first ``depth`` words have to be the same too; words with a digit count as equal, but may not make up most of a template.

    A template of ``least_words`` words recurs if it stands in ``least_share`` of all documents, since
    short lines meet by chance the more often the larger the corpus is. Longer ones need fewer documents, in
    proportion to their words, but never fewer than ``least_documents``. Lines of fewer than ``least_words`` words only
    go if they are equal as a whole, and need more documents by the same proportion. Equal lines of more than
    ``LONG_WORDS`` words go from two documents on. Lines that one document repeats count once.

    All lines of a recurring template go; with ``keep_first``, those in the document with the smallest id stay.

    Returns a row for each row of ``docs``: the id, ``text`` without the dropped lines,
    ``n_lines`` and ``n_dropped``. A null text stays null and has no lines. Rows that
    share an id count as one document; a row without an id stays as it is. Other columns are dropped.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    lines = staged(texts.where("id is not null").mapInArrow(
        lambda batches: _lines(batches, depth, least_words),
        f"id {kind}, line int, leaf bigint, n bigint, leading bigint, sums array<bigint>, numbers array<bigint>, groups array<bigint>"), "lines")
    usual = max(least_documents, math.ceil(least_share * docs.count()))
    by_length = F.ceil(F.lit(usual * least_words) / F.col("n"))
    template = F.greatest(F.lit(least_documents), by_length)
    whole = F.when(F.col("n") > LONG_WORDS, min(2, least_documents)).when(F.col("n") >= least_words, template).otherwise(by_length)
    alike = _recurring(lines.select("id", "line", "n", "leading", "sums", "numbers", F.posexplode("groups").alias("group", "leaf")), template)
    leaves = staged(alike.select("id", "line", "n", "leading", "sums", "numbers", "group").mapInArrow(
        lambda batches: _leaves(batches, least_words), f"id {kind}, line int, n bigint, leaf bigint"), "line-leaves")
    recurring = _recurring(lines.select("id", "line", "leaf", whole.alias("needs")).union(leaves.select("id", "line", "leaf", template)),
                           F.col("needs"), keep_first)
    dropped = recurring.groupBy("id").agg(F.collect_set("line").alias("dropped"))

    @F.pandas_udf("string")
    def without(text: pd.Series, lines: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else "\n".join(np.delete(np.array(t.split("\n"), object), at)) for t, at in zip(text, lines, strict=True)], dtype=object)

    changed = F.col("dropped").isNotNull()
    return texts.join(dropped, "id", "left").select(
        F.col("id").alias(id_column), F.when(changed, without(F.when(changed, F.col("text")), "dropped")).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"))
