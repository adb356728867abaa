"""Find benchmark passages in documents with a multi-pattern search over words.

The test strings are windows of consecutive words of the benchmark items. A
table tells, for the last few words before a place in a text, how far the next
possible end of a test string is, so that the search skips most places. Where it
can't skip, a bucket holds the test strings that end in those words, and each is
compared word by word.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.staging import staged
from farelake.llm.words import PUNCTUATION, WordHasher, runs, slices

BLOCK_WORDS = 3
SHIFT_BITS = 20
SEGMENT = 256
PART_BYTES = 32 << 20  # benchmark text that one search table is made from, about


class SearchTable:
    """Test strings of one length with their shift table and suffix buckets."""

    def __init__(self, strings: np.ndarray, items: np.ndarray):
        self.length = strings.shape[1]
        self.block = min(BLOCK_WORDS, self.length)
        self.far = self.length - self.block + 1
        self.shift = np.full(1 << SHIFT_BITS, self.far, np.int64)
        for end in range(self.block, self.length + 1):
            ending = self._slot(runs_at(strings[:, end - self.block:end]))
            self.shift[ending] = self.length - end
        suffix = runs_at(strings[:, -self.block:])
        order = np.argsort(suffix, kind="stable")
        self.strings, self.items, self.suffix = strings[order], items[order], suffix[order]

    @staticmethod
    def _slot(values: np.ndarray) -> np.ndarray:
        return (values >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)

    def find(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start of each occurrence within a text, and its test string.

        Texts are cut into segments, and one pass moves a place in each of them, so
        that a long text takes no more passes than a short one.
        """
        blocks = runs(words, self.block)
        first, last = bounds[:-1] + self.length, bounds[1:]  # ends that a test string can have
        n = np.maximum(0, -(-(last - first + 1) // SEGMENT))
        place = np.repeat(first, n) + SEGMENT * (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
        stop = np.minimum(place + SEGMENT - 1, np.repeat(last, n))
        starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(place):
            here = blocks[place - self.block]
            skip = self.shift[self._slot(here)]
            ends = np.flatnonzero(skip == 0)
            if len(ends):
                low = np.searchsorted(self.suffix, here[ends], "left")
                many = np.searchsorted(self.suffix, here[ends], "right") - low
                start = np.repeat(place[ends], many) - self.length
                string = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                for k in range(self.length):
                    equal = words[start + k] == self.strings[string, k]
                    start, string = start[equal], string[equal]
                starts.append(start)
                found.append(string)
            place = place + np.maximum(skip, 1)
            going = place <= stop
            place, stop = place[going], stop[going]
        return np.concatenate(starts), np.concatenate(found)


def runs_at(rows: np.ndarray) -> np.ndarray:
    """The hash of each row's words, as ``runs`` gives it."""
    return runs(rows.reshape(-1), rows.shape[1])[::rows.shape[1]]


def search_tables(texts: list[str | None], window: int) -> list[SearchTable]:
    """A table for each length of test strings; an item shorter than ``window`` words is one string."""
    words, bounds = WordHasher(PUNCTUATION)(pa.array(texts, pa.string()))
    strings, items = defaultdict(list), defaultdict(list)
    for item, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if high > low:
            length = min(window, high - low)
            rows = np.lib.stride_tricks.sliding_window_view(words[low:high], length)
            strings[length].append(rows)
            items[length].append(np.full(len(rows), item))
    return [SearchTable(np.concatenate(strings[n]), np.concatenate(items[n])) for n in sorted(strings)]


def _search(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """For each text: its number of words, the places of those inside an occurrence, and the items that occur."""
    hasher = WordHasher(PUNCTUATION)
    names, tables = shared.value
    for batch in slices(batches, "text"):
        words, bounds = hasher(batch.column("text"))
        change, seen = np.zeros(len(words) + 1, np.int64), [np.zeros((0, 2), np.int64)]
        for table in tables:
            starts, strings = table.find(words, bounds)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + table.length, -1)
            text = np.searchsorted(bounds, starts, "right") - 1
            seen.append(np.stack([text, table.items[strings]], axis=1))
        hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
        text = np.searchsorted(bounds, hit, "right") - 1
        pairs = np.unique(np.concatenate(seen), axis=0)
        lists = lambda owner, values, kind: pa.ListArray.from_arrays(
            pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)), pa.int32()), pa.array(values, kind))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("id"), pa.array(np.diff(bounds), pa.int64()),
             lists(text, hit - bounds[text], pa.int32()), lists(pairs[:, 0], names[pairs[:, 1]], pa.string())],
            names=["row", "id", "n_words", "hits", "item_ids"])


def _parts(items: DataFrame) -> Iterator[DataFrame]:
    """The benchmark's items in tables of about ``PART_BYTES``."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // PART_BYTES))
    for part in range(parts):
        yield items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text", window: int = 10) -> DataFrame:
    """Which words of each document stand inside a passage of the benchmark.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII,
    with A-Z as a-z. A passage is ``window`` consecutive words of an item, or a
    whole shorter item.

    Returns a row for each row of ``docs``: the id, ``n_words``, ``n_hit`` (words
    inside a passage), ``item_ids`` (sorted as strings, each once) and
    ``contaminated``. Null and empty texts have no words; items without words or id
    never occur. Equal rows give equal rows. Other columns are dropped.
    """
    spark = docs.sparkSession
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                        F.col(text_column).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text")).dropna()
    results, held = [], None
    for chosen in _parts(items):
        if held:  # there are several parts: finish one before the next takes its memory
            results[-1] = staged(results[-1], "passages")
            held.destroy()
        part = chosen.collect()
        names = np.array([item for item, _ in part], dtype=object)
        held = shared = spark.sparkContext.broadcast((names, search_tables([text for _, text in part], window)))
        results.append(texts.mapInArrow(lambda batches, shared=shared: _search(batches, shared),
                                        f"row bigint, id {kind}, n_words bigint, hits array<int>, item_ids array<string>"))
    if len(results) > 1:  # the same words can be hit by items of several parts
        every = results[0]
        for more in results[1:]:
            every = every.union(more)
        results = [every.groupBy("row", "id", "n_words").agg(
            F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.flatten(F.collect_list("item_ids")).alias("item_ids"))]
    return results[0].select(F.col("id").alias(id_column), "n_words", F.size("hits").cast("bigint").alias("n_hit"),
                             F.array_sort(F.array_distinct("item_ids")).alias("item_ids"),
                             (F.size("hits") > 0).alias("contaminated"))
