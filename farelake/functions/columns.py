"""Column-level cleaning and arithmetic used throughout the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fare classes in price-metrics order (positions 1 to 4) and their column names.
FARE_CLASSES = ("Economy", "PremiumEconomy", "Business", "First")
PRICE_COLUMNS = ("economy", "premium_economy", "business", "first")
MONEY = "decimal(12,2)"

_MICROS_PER_DAY = 86_400_000_000
_AMOUNT_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?$"
_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_code(c: Column | str) -> Column:
    """Trim and upper-case a code; empty text becomes null."""
    return F.nullif(F.upper(F.trim(col(c))), F.lit(""))


def parse_amount(c: Column | str) -> Column:
    """Money text with at most two decimals (after trimming) as decimal(12,2), else null."""
    text = F.trim(col(c))
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(MONEY))


def strict_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text naming a real calendar date, else null."""
    text = col(c)
    return F.when(text.rlike(_ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    return F.unix_micros(col(later)) - F.unix_micros(col(earlier))


def route_of(origin: Column | str, destination: Column | str) -> Column:
    return F.concat_ws("-", col(origin), col(destination))


def clip(x: Column, lo: float, hi: float) -> Column:
    """Limit x to [lo, hi]; a null stays null (greatest/least would skip it)."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def money_round(x: Column) -> Column:
    """Round half up to two decimals and store as money.

    The double is first taken to 9 decimals, so a product such as
    261.19 * 1.5 (391.78499999... in binary) rounds as the exact 391.785 does.
    """
    return F.round(x.cast("decimal(38,9)"), 2).cast(MONEY)


def hash_bucket(text: Column, buckets: int = 100) -> Column:
    """First 8 hex digits of the MD5 of text, as an unsigned integer, modulo buckets.

    Portable across engines and independent of partitioning and row order.
    """
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def fare_class_rows(df: DataFrame, keep: list[str], price_columns=PRICE_COLUMNS,
                    classes=FARE_CLASSES, value_name: str = "price") -> DataFrame:
    """One row per input row and fare class (a null price keeps its row)."""
    pairs = F.array(*[F.struct(F.lit(cls).alias("fare_class"), F.col(c).alias(value_name))
                      for cls, c in zip(classes, price_columns)])
    return df.select(*keep, F.inline(pairs))


def normalise_fare_class(c: Column | str) -> Column:
    """Match a fare class case-insensitively with all white space removed; unknown gives null."""
    squeezed = F.lower(F.regexp_replace(col(c), r"\s+", ""))
    out = F.lit(None).cast("string")
    for cls in reversed(FARE_CLASSES):
        out = F.when(squeezed == F.lit(cls.lower()), F.lit(cls)).otherwise(out)
    return out
