"""Shards of equal bytes: range partitioning at splitters drawn from a size-weighted sample."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.staging import staged

RANGES_PER_SHARD = 64
RANGE_ROWS = 200_000  # more ranges than that if they would hold more rows, about
SAMPLES = 32  # drawn for each range
SAME_TEXT_BITS = 24  # low bits of a key, which part documents of equal text


def _splitters(keyed: DataFrame, weight: Column, ranges: int, seed: int) -> np.ndarray:
    """Keys that cut ``keyed`` into about ``ranges`` parts of equal weight (weights sum to 1)."""
    wanted = F.lit(float(SAMPLES * ranges)) * weight
    draw = F.pmod(F.xxhash64(F.lit(seed), "key", "id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = keyed.where(draw < wanted).select("key", F.greatest(wanted, F.lit(1.0)).alias("weight")).toPandas().sort_values("key")
    total = sample["weight"].cumsum().to_numpy()
    at = np.searchsorted(total, np.arange(1, ranges) * (total[-1] / ranges)) if len(total) else []
    return np.unique(sample["key"].to_numpy(np.int64)[at])


def _ranges(keyed: DataFrame, splitters: np.ndarray) -> DataFrame:
    """``keyed`` with the number of each row's range."""
    shared = keyed.sparkSession.sparkContext.broadcast(splitters)

    @F.pandas_udf("int")
    def of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(shared.value, keys.to_numpy(np.int64), "right").astype(np.int32))

    return keyed.withColumn("range", of("key"))


def assign_shards(docs: DataFrame, shards: int = 8, seed: int = 11, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Put documents into ``shards`` shards of near equal bytes, with a place in each.

    Documents are ordered by a hash of their text, so that copies of a text stand
    together. Splitters from a sample weighted by size cut that order into many
    ranges; a range that turns out overfull is cut again. Exact sums over the ranges then
    give the shards' borders, which differ from equal shares by one document at most.

    Returns a row for each row of ``docs``: the id, ``size`` (bytes of the UTF-8 text and
    1), ``text_crc32``, ``shard`` from 0, and ``slot``, gapless from 0 in each shard. A null text counts
    as empty. Equal rows take neighbouring slots. Other columns are dropped.
    """
    text, low = F.coalesce(F.col(text_column), F.lit("")), (1 << SAME_TEXT_BITS) - 1
    keyed = staged(docs.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("crc"),
        F.xxhash64(text).bitwiseAND(~low).bitwiseOR(F.xxhash64(F.col(id_column)).bitwiseAND(low)).alias("key")), "keys")
    rows, size = keyed.agg(F.count("*"), F.sum("size")).first()
    ranges = max(RANGES_PER_SHARD * shards, (rows or 0) // RANGE_ROWS)
    # Half of the weight counts rows, so that no range gathers very many tiny documents.
    weight = (F.col("size") / F.lit(float(size or 1)) + F.lit(1.0 / (rows or 1))) / 2
    splitters = _splitters(keyed, weight, ranges, seed)
    while True:
        ranged = _ranges(keyed, splitters)
        held = ranged.groupBy("range").agg(F.count("*").alias("rows"), F.sum("size").alias("size"),
                                           F.sum(weight).alias("weight"), F.min("key").alias("low"),
                                           F.max("key").alias("high")).toPandas().sort_values("range")
        full = held[(held["weight"] > 3 / ranges) & (held["high"] > held["low"]) & (held["rows"] > 2)]
        if full.empty:
            break
        cuts = _splitters(ranged.where(F.col("range").isin(full["range"].tolist())), weight * (1 / full["weight"].sum()),
                          2 * int(np.ceil(full["weight"].sum() * ranges)), seed + len(splitters))
        grown = np.union1d(splitters, np.concatenate([cuts, full["high"].to_numpy(np.int64)]))
        splitters = grown
    starts = keyed.sparkSession.createDataFrame(
        held.assign(rows=held["rows"].cumsum() - held["rows"], size=held["size"].cumsum() - held["size"])
        [["range", "rows", "size"]].astype("int64"), "range int, rows_before bigint, size_before bigint")
    inside = Window.partitionBy("range").orderBy("key", "id")
    middle = (F.col("size_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
              - F.col("size") / 2)
    placed = staged(ranged.join(starts, "range").select(
        "id", "size", "crc", (F.col("rows_before") + F.row_number().over(inside)).alias("place"),
        F.least(F.lit(shards - 1), F.floor(middle * shards / float(size or 1))).cast("int").alias("shard")), "places")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        F.col("id").alias(id_column), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("place") - F.col("first")).alias("slot"))
