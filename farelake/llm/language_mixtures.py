"""The languages of a text and their proportions, for texts that may mix several.

A model holds, for each language, how often a byte follows the bytes before it in a word.
It gives each word of a text a likelihood in every language. Expectation-maximisation then
finds the proportions that explain the words best, and a penalty on each further language
decides how many of them the text holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.words import slices

UNDETERMINED = "und"
BUCKETS = 1 << 16  # of hashed byte runs
STEPS = 15  # of expectation-maximisation
PENALTY = 3.0  # for each language after the first, times the logarithm of the number of words

_CODES = np.arange(256, dtype=np.uint8)  # bytes of words: ASCII letters and everything outside ASCII
_CODES[[b for b in range(128) if not chr(b).isalpha()]] = 0


class _Text:
    """The bytes of many texts, in lower case, with their words numbered."""

    def __init__(self, texts: pa.Array):
        # Blanks after each text keep it apart from the next.
        blanks, nothing = (pa.scalar(value, pa.large_string()) for value in ("  ", ""))
        joined = pc.binary_join_element_wise(pc.utf8_lower(texts.fill_null("").cast(pa.large_string())), blanks, nothing)
        _, offsets, data = joined.buffers()
        offsets = np.frombuffer(offsets, np.int64)[joined.offset:joined.offset + len(joined) + 1]
        self.codes = np.concatenate([np.zeros(3, np.uint8), _CODES[np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]]])
        inside = self.codes > 0
        self.starts = np.flatnonzero(inside[3:] & ~inside[2:-1])
        self.bounds = np.searchsorted(self.starts, offsets - offsets[0])

    def runs(self, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each byte of a word and the blank after it: its word, and hashes of the bytes before it without and with it."""
        for at in range(0, len(self.codes) - 3, size):
            third, second, first, own = (self.codes[at + k:at + k + size][:len(self.codes) - 3 - at].astype(np.uint32) for k in range(4))
            second[first == 0] = 0
            third[second == 0] = 0
            used = np.flatnonzero((own > 0) | (first > 0))
            before = (third[used] << np.uint32(16)) | (second[used] << np.uint32(8)) | first[used]
            whole = (before << np.uint32(8)) | own[used]
            word = np.searchsorted(self.starts, used + at, "right") - 1
            yield word, (before * np.uint32(0x9E3779B1)) >> np.uint32(16), (whole * np.uint32(0x85EBCA77)) >> np.uint32(16)


@dataclass
class LanguageModel:
    """Languages, and for each hash of a byte run (row) and language (column) the logarithms of its counts."""
    languages: list[str]
    before: np.ndarray
    whole: np.ndarray

    def word_scores(self, text: _Text) -> np.ndarray:
        """The log-likelihood of each word (row) in each language (column)."""
        scores = np.zeros((len(text.starts), len(self.languages)), np.float32)
        for word, before, whole in text.runs((1 << 20) // len(self.languages)):
            if len(word):
                firsts = np.flatnonzero(np.diff(word, prepend=-1))
                scores[word[firsts]] += np.add.reduceat(self.whole[whole] - self.before[before], firsts)
        return scores

    def proportions(self, texts: pa.Array) -> np.ndarray:
        """The share of each language (column) in each text (row); all 0 for a text without words."""
        text = _Text(texts)
        shares = np.zeros((len(texts), len(self.languages)))
        n = np.diff(text.bounds)
        held = np.flatnonzero(n)
        if len(held):
            shares[held] = _mixtures(self.word_scores(text), n[held])
        return shares


def _fit(likelihoods: np.ndarray, n: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each text of ``n`` words, and the log-likelihood that they reach."""
    starts, owner = np.cumsum(n) - n, np.repeat(np.arange(len(n)), n)
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(STEPS):
        parts = likelihoods * shares[owner].astype(np.float32)
        parts /= parts.sum(1, keepdims=True)
        shares = np.add.reduceat(parts, starts, dtype=np.float64) / n[:, None]
    reached = np.log((likelihoods * shares[owner]).sum(1))
    return shares, np.add.reduceat(reached, starts)


def _mixtures(scores: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Proportions in each text under the set of languages with the best penalised likelihood."""
    scores -= scores.max(1, keepdims=True)
    alone = np.add.reduceat(scores, np.cumsum(n) - n, dtype=np.float64)
    best, reached = np.eye(scores.shape[1])[alone.argmax(1)], alone.max(1)
    likelihoods = np.maximum(np.exp(scores), np.float32(1e-30))
    ranks = None
    for size in range(2, scores.shape[1] + 1):
        # Texts that gain nothing by one more language are done.
        going = np.arange(len(n)) if ranks is None else going[gains]
        if not len(going):
            break
        words = np.repeat(np.isin(np.arange(len(n)), going), n)
        if ranks is None:
            everything, _ = _fit(likelihoods, n, np.ones_like(best))
            ranks = (-everything).argsort(1, kind="stable").argsort(1)
        shares, found = _fit(likelihoods[words], n[going], (ranks[going] < size).astype(float))
        found -= PENALTY * (size - 1) * np.log(n[going] + 1)
        gains = found > reached[going]
        best[going[gains]], reached[going[gains]] = shares[gains], found[gains]
    return best


def train_language_model(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Count byte runs over all texts with a language. Null languages and texts teach nothing.

    Each task adds up its counts first. The driver receives at most 131,072 counts for each language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            for language in pc.unique(batch["language"]).to_pylist():
                total = totals.setdefault(language, np.zeros(2 * BUCKETS, np.int64))
                for _, before, whole in _Text(batch["text"].filter(pc.equal(batch["language"], language))).runs(1 << 20):
                    total[:BUCKETS] += np.bincount(before, minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(whole, minlength=BUCKETS)
        for language, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.record_batch([pa.array([language] * len(at), pa.string()), pa.array(at), pa.array(total[at])], ["language", "run", "n"])

    labelled = docs.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")).dropna()
    counts = (labelled.mapInArrow(count, "language string, run bigint, n bigint")
              .groupBy("language", "run").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["language"].unique())
    table = np.zeros((2 * BUCKETS, len(languages)))
    table[counts["run"], np.searchsorted(languages, counts["language"])] = counts["n"]
    # Languages with few texts weigh as much as others, so that unknown words favour none.
    table *= 1e6 / np.maximum(table[:BUCKETS].sum(0), 1)
    return LanguageModel(languages, np.log(table[:BUCKETS] + 1).astype(np.float32),
                         np.log(table[BUCKETS:] + 1 / 64).astype(np.float32))


def language_mixtures(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The languages of each text, from its whole text alone.

    Returns a row for each row of ``docs``: the id, ``languages`` (an array of ``language`` and ``share``, largest share
    first, ties by name), ``language`` (the first of them) and ``share``. A text that is null or has no letters has no languages, and
    ``language`` is ``und`` with share 0; so has every text if the model has learned nothing. Equal rows give equal rows. Other columns are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def infer(texts: pa.Array) -> pa.Array:
        shares = [shared.value.proportions(part["text"]) for part in slices([pa.record_batch([texts], ["text"])], "text", 4 << 20)]
        rows = np.concatenate(shares) if shares else np.zeros((0, len(shared.value.languages)))
        return pa.array(list(rows), pa.list_(pa.float64()))

    text = F.col(text_column)
    written = F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
    names = F.array(*[F.lit(name) for name in model.languages]).cast("array<string>")
    shares = F.arrow_udf(infer, "array<double>")(text) if model.languages else F.array().cast("array<double>")
    pairs = F.filter(F.zip_with(names, "shares", lambda name, share: F.struct((-share).alias("order"), name.alias("language"), share.alias("share"))),
                     lambda pair: F.col("written") & (pair["share"] > 0))
    found = docs.select(F.col(id_column), written.alias("written"), shares.alias("shares")).select(
        id_column, F.transform(F.sort_array(pairs), lambda pair: F.struct(pair["language"].alias("language"), pair["share"].alias("share"))).alias("languages"))
    first = F.get("languages", F.lit(0))
    return found.select(id_column, "languages", F.coalesce(first["language"], F.lit(UNDETERMINED)).alias("language"),
                        F.coalesce(first["share"], F.lit(0.0)).alias("share"))
