"""Fill-in-the-middle examples: cut a text at two unit borders and move its middle to the end.

A unit is a word with the white space before it, or white space that ends the text. Units
are found eight bytes at a time: arithmetic on 64-bit words marks the last byte of each
unit, bit counts of those words give running totals, and a cut is found by a search in
the totals and a step inside one word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x80) * _ONES
_LOW7 = np.uint64(0x7F) * _ONES


def _blanks(words: np.ndarray) -> np.ndarray:
    """The high bit of each byte that is ASCII white space; no sum of seven-bit values carries into the next byte."""
    low = words & _LOW7
    from_9, from_14 = low + np.uint64(0x80 - 9) * _ONES, low + np.uint64(0x80 - 14) * _ONES
    space = ~((low ^ (np.uint64(0x20) * _ONES)) + _LOW7)
    return ((from_9 & ~from_14) | space) & ~words & _HIGH


class Marks:
    """Marked bytes (the high bits of 64-bit words), to be counted and found."""

    def __init__(self, marks: np.ndarray):
        self.marks = np.append(marks, np.uint64(0))
        self.totals = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def before(self, at: np.ndarray) -> np.ndarray:
        """Marks among the first ``at`` bytes."""
        inside = (np.uint64(1) << (np.uint64(8) * (at & 7).astype(np.uint64))) - np.uint64(1)
        return self.totals[at >> 3] + np.bitwise_count(self.marks[at >> 3] & inside)

    def end_of(self, number: np.ndarray) -> np.ndarray:
        """Where the byte of mark ``number`` (from 1) ends."""
        word = np.searchsorted(self.totals, number) - 1
        left = (number - self.totals[word]).astype(np.uint64)
        up_to = (self.marks[word] >> np.uint64(7)) * _ONES  # in each byte, the marks up to it
        reached = ((up_to | _HIGH) - left * _ONES) & _HIGH
        return word * 8 + 9 - np.bitwise_count(reached)


def find_cuts(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and the code points before its two cuts, which ``first`` and ``second`` modulo (units + 1) name."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    words = np.pad(data, (0, -len(data) % 8)).view("<u8").astype(np.uint64)
    blanks = _blanks(words)
    next_blank = (blanks >> np.uint64(8)) | (np.append(blanks[1:], np.uint64(0)) << np.uint64(56))[:len(words)]
    ends = ~blanks & next_blank & _HIGH
    last = offsets[1:][np.diff(offsets) > 0] - 1
    np.bitwise_or.at(ends, last >> 3, np.uint64(0x80) << (np.uint64(8) * (last & 7).astype(np.uint64)))
    units, characters = Marks(ends), Marks(_HIGH & ~(words & ~(words << np.uint64(1))))
    starts, held = offsets[:-1], units.before(offsets)
    n = np.diff(held)
    cuts = np.sort([first % (n + 1), second % (n + 1)], axis=0)
    at = np.where(cuts > 0, units.end_of(np.maximum(held[:-1] + cuts, 1)) if len(words) else 0, starts)
    return n, *(characters.before(at) - characters.before(starts))


def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    rows = pa.record_batch([text, first, second], ["text", "first", "second"])
    found = [find_cuts(part["text"], part["first"].to_numpy(), part["second"].to_numpy())
             for part in slices([rows], "text", 4 << 20)]
    columns = [np.concatenate(column) for column in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], ["units", "low", "high"])


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Turn about ``percent`` of the texts into fill-in-the-middle examples and leave the others plain.

    Returns a row for each row of ``docs``: the id, ``units``, ``form`` (``plain``; ``psm``: prefix, suffix,
    middle; ``spm``: suffix, prefix, middle), ``output``, ``prefix_chars`` and ``middle_chars`` (null if
    plain). All choices come from a hash of ``seed`` and the id, so that reruns agree and equal rows
    give equal rows. A null text counts as empty, a null id as an id of its own. Empty texts,
    and those that hold a marker themselves, stay plain. Other columns are dropped.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("bigint")
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), digest.alias("digest"))
    cuts = F.arrow_udf(_cuts, "units bigint, low bigint, high bigint")
    cut = rows.withColumn("cuts", cuts("text", draw(0), draw(1)))
    text, low, high = F.col("text"), F.col("cuts.low").cast("int"), F.col("cuts.high").cast("int")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (draw(2) % 100 >= percent), "plain")
            .when(draw(3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    prefix, middle = F.substring(text, F.lit(1), low), F.substring(text, low + 1, high - low)
    suffix = F.substring(text, high + 1, F.length(text))
    output = (F.when(F.col("form") == "plain", text)
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    moved = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        F.col("id").alias(id_column), F.col("cuts.units").alias("units"), "form", output.alias("output"),
        F.when(moved, F.col("cuts.low")).alias("prefix_chars"), F.when(moved, F.col("cuts.high") - F.col("cuts.low")).alias("middle_chars"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", 4)
    part = lambda k: F.get(parts, F.lit(k))
    return (F.when(form == "plain", output).when(form == "psm", F.concat(part(1), part(3), part(2)))
            .otherwise(F.concat(part(2), part(3), part(1))))
