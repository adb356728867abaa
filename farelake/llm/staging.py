"""Intermediate tables in the shared folder, and a fixed-size filter for ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.session import job_folder

ID_BITS = 23


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back: later steps neither repeat nor lose the work."""
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_ids_among(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` may be among the single column of ``ids``; no row that is gets lost.

    The filter is a bitmap of fixed size, so that a join that follows shuffles few
    texts it doesn't need. With very many ids it lets all rows pass.
    """
    slot = F.pmod(F.xxhash64(F.col(ids.columns[0]).cast("bigint")), F.lit(1 << ID_BITS))
    words = (ids.select(slot.alias("slot"))
             .groupBy(F.shiftright("slot", 6).cast("int").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toPandas())
    bitmap = np.zeros(1 << (ID_BITS - 6), np.int64)
    bitmap[words["word"].to_numpy(int)] = words["bits"].to_numpy(np.int64)
    shared = df.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def may_be_among(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy(np.int64)
        return pd.Series((shared.value[at >> 6] >> (at & 63)) & 1 == 1)

    return df.where(may_be_among(F.pmod(F.xxhash64(F.col(column).cast("bigint")), F.lit(1 << ID_BITS))))


def by_group(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """The rows of each value of ``column``, for input sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(column).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), batch.num_rows]
        if held and held[-1].column(column)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for low, high in zip(cuts[:-2], cuts[1:-1], strict=True):
            yield pa.Table.from_batches([*held, batch.slice(low, high - low)])
            held = []
        held.append(batch.slice(cuts[-2]))
    if held:
        yield pa.Table.from_batches(held)
