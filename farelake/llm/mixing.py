"""Mix sources to target weights by fitting whole documents into each source's budget.

A source whose budget exceeds its size repeats as a whole; what remains is a
subset-sum problem over document lengths. Only the count of documents by exact
length matters for it, so that a source of billions of documents is a list of a few
thousand lengths.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.quality_rules import BLANK_RUN, BLANKS
from farelake.llm.staging import staged

EXACT_WORDS = 100_000  # last part of a budget, which the dynamic programming fits
BUCKETS = 1024


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, BLANK_RUN))).cast("bigint")


def source_targets(totals: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """``totals`` (source, source_size) with each source's ``target``; all targets sum to all sizes.

    Weights repeat over the sources in order, null last. No target exceeds ``most``
    times its source, and what that cuts off goes to the others by weight.
    """
    every, cap = Window.partitionBy(), F.lit(float(most)) * F.col("source_size")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                       (F.pmod(place, F.lit(len(weights))) + 1).cast("int")))
    filled = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(cap).over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = ((F.sum("source_size").over(every) - before)
             / F.sum("weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    levels = weighed.withColumn("level", F.when(level * F.col("weight") <= cap, level))
    return levels.withColumn("level", F.max("level").over(every)).select(
        "source", "source_size", F.least(cap, F.col("level") * F.col("weight")).alias("target"))


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that they sum to ``budget``, or as near below it as found.

    All sizes give about the same share first, up to the last ``EXACT_WORDS``.
    Bounded-knapsack dynamic programming over the documents left then fits the rest.
    """
    order = np.argsort(-sizes)
    sizes, counts, taken = sizes[order].tolist(), counts[order].tolist(), [0] * len(sizes)
    total, carry, rest = sum(s * c for s, c in zip(sizes, counts, strict=True)), 0.0, budget
    shared = max(0, budget - EXACT_WORDS)
    for k, (size, count) in enumerate(zip(sizes, counts, strict=True)):
        if size:
            due = size * count * shared / total + carry
            taken[k] = max(0, min(count, int(due // size), rest // size))
            carry, rest = due - taken[k] * size, rest - taken[k] * size
    for k, size in enumerate(sizes):
        if size and rest > EXACT_WORDS:
            more = min(counts[k] - taken[k], rest // size, -(-(rest - EXACT_WORDS) // size))
            taken[k], rest = taken[k] + more, rest - more * size
    reach, steps, within = 1, [], (1 << rest + 1) - 1  # bit n: some choice sums to n
    for k, size in enumerate(sizes):
        left, part = min(counts[k] - taken[k], rest // size) if size else 0, 1
        while left and not reach >> rest & 1:
            part = min(part, left)
            steps.append((k, part, reach))
            reach |= reach << size * part & within
            left, part = left - part, part * 2
    best = reach.bit_length() - 1
    for k, part, before in reversed(steps):
        if not before >> best & 1:
            taken[k], best = taken[k] + part, best - part * sizes[k]
    out = np.empty(len(sizes), np.int64)
    out[order] = taken
    return out


def _fitted(lengths: pd.DataFrame) -> pd.DataFrame:
    """Whole passes over a source, and how many documents of each size one more pass takes."""
    target, total = lengths["target"].iloc[0], int(lengths["source_size"].iloc[0])
    passes = int(target // total) if total else 0
    budget = max(0, round(target) - passes * total)
    chosen = fit_budget(lengths["size"].to_numpy(), lengths["n"].to_numpy(), budget) if budget else 0
    return lengths.assign(passes=passes, chosen=chosen)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3, seed: int = 7,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often each document enters a mix in which the sources have target weights.

    The mix has as many words as ``docs``. Which documents of equal length are taken
    follows from a seeded hash of their ids, so that reruns agree.

    Returns a row for each row of ``docs``: the id, ``size`` (words), ``source_size``,
    ``target`` (words, of the source) and ``copies``, from 0 to ``most``. A null
    source is a source of its own, a null text has no words, and documents without words enter
    as often as their source repeats as a whole. Rows with one id are taken in any order. Other columns are dropped.
    """
    sizes = staged(docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
                               word_count(F.col(text_column)).alias("size"))
                   .withColumn("draw", F.xxhash64(F.lit(seed), "id"))
                   .withColumn("bucket", F.pmod("draw", F.lit(BUCKETS)).cast("int")), "sizes")
    lengths = sizes.groupBy("source", "size").agg(F.count("*").alias("n"))
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(totals, weights, most).withColumnRenamed("source", "of")
    plan = (lengths.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .groupBy("source").applyInPandas(_fitted, "source string, size bigint, n bigint, source_size bigint, "
                                                      "target double, passes bigint, chosen bigint"))
    # Hash buckets split a length that many documents share; only the bucket that the last one falls in is taken in part.
    earlier = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (sizes.groupBy("source", "size", "bucket").agg(F.count("*").alias("n"))
               .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n"))
    keys = lambda a, b, names: [a[name].eqNullSafe(b[name]) for name in names]
    plan = plan.drop("n")
    quotas = buckets.join(plan, keys(buckets, plan, ["source", "size"])).select(
        buckets["source"], buckets["size"], "bucket", "source_size", "target", "passes",
        (F.col("chosen") - F.col("before")).alias("quota"))
    ranked = sizes.withColumn("rank", F.row_number().over(
        Window.partitionBy("source", "size", "bucket").orderBy("draw", "id")))
    return ranked.join(quotas, keys(ranked, quotas, ["source", "size", "bucket"])).select(
        F.col("id").alias(id_column), ranked["size"], "source_size", "target",
        (F.col("passes") + (F.col("rank") <= F.col("quota")).cast("int")).alias("copies"))
