"""Batch quality checks: repeated rows, repeated keys, missing prices and the per-route gate.

All checks for every route come out of one aggregation over the offers:
offers are first counted per distinct value combination (partial aggregation
shrinks repeats before the shuffle), and every per-route figure is derived
from that compact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import PRICE_COLUMNS
from farelake.operators.offers import FARE_VALUE_COLUMNS


def value_counts(offers: DataFrame, by: list[str], columns=FARE_VALUE_COLUMNS) -> DataFrame:
    """Rows per distinct combination of ``by`` and ``columns`` (nulls compare equal)."""
    return offers.groupBy(*by, *columns).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_rows(offers: DataFrame, by: list[str] = ["route"], columns=FARE_VALUE_COLUMNS) -> DataFrame:
    """Per group: total rows, distinct rows over ``columns`` and the difference."""
    counts = value_counts(offers, by, columns)
    return (counts.groupBy(*by)
            .agg(F.sum("_n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows")))


def duplicate_keys(offers: DataFrame, keys: list[str]) -> DataFrame:
    """Keys seen more than once, with their row counts; a null key is one group."""
    return (offers.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def null_counts(offers: DataFrame, by: list[str] = ["route"], columns=PRICE_COLUMNS) -> DataFrame:
    """Per group, the number of nulls in each column (named ``<column>_nulls``)."""
    return offers.groupBy(*by).agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in columns])


def row_counts(df: DataFrame, by: list[str], name: str = "rows") -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def quality_gate(offers: DataFrame, by: list[str] = ["route"], key: str = "departure_date",
                 columns=FARE_VALUE_COLUMNS, critical=PRICE_COLUMNS) -> DataFrame:
    """Pass or reject each group's batch as a whole.

    Checks run in order and the first failure decides: repeated rows over
    ``columns`` (detail = rows - distinct rows), repeated ``key`` values
    (detail = number of such keys), then a null in each ``critical`` column
    in turn (detail = its null count). Returns by..., rows, passed, reason, detail.
    """
    counts = value_counts(offers, by, columns)
    per_group = counts.groupBy(*by).agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        *[F.sum(F.when(F.col(c).isNull(), F.col("_n")).otherwise(F.lit(0))).alias(f"_null_{c}") for c in critical])
    repeated = (counts.groupBy(*by, key).agg(F.sum("_n").alias("_k")).where(F.col("_k") > 1)
                .groupBy(*by).agg(F.count(F.lit(1)).alias("_dup_keys")))
    report = per_group.join(repeated, list(by), "left").fillna(0, subset=["_dup_keys"])

    failures = [(F.col("rows") > F.col("_distinct"), "duplicate_rows", F.col("rows") - F.col("_distinct")),
                (F.col("_dup_keys") > 0, "duplicate_keys", F.col("_dup_keys"))]
    failures += [(F.col(f"_null_{c}") > 0, f"null_{c}", F.col(f"_null_{c}")) for c in critical]
    reason = F.lit(None).cast("string")
    detail = F.lit(None).cast("bigint")
    for test, name, value in reversed(failures):
        reason = F.when(test, F.lit(name)).otherwise(reason)
        detail = F.when(test, value.cast("bigint")).otherwise(detail)
    return report.select(*by, F.col("rows").cast("bigint").alias("rows"), reason.isNull().alias("passed"),
                         reason.alias("reason"), detail.alias("detail"))


def passing_rows(batch: DataFrame, report: DataFrame, by: list[str] = ["route"]) -> DataFrame:
    """Rows of batch whose group passed the gate."""
    return batch.join(report.where("passed").select(*by), list(by), "left_semi")
