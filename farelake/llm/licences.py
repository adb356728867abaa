"""Find licence notices with a classifier, and confirm them by their known wording.

A notice may be wrapped over several lines or stand inside a longer one. So the classifier
judges every run of words of a text, wherever lines end. Where one looks like a licence, the text
is compared with the known notices, and a passage that holds most of one's word pairs confirms it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.words import PUNCTUATION, WordHasher, runs, slices

# Common notices by licence family. The classifier learns from variations of them.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "Apache License Version 2.0, January 2004",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "creative-commons": [
        "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        "Distributed under the terms of the GPL v2.",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "mit": [
        "Released under the MIT License.", "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "mozilla": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain.",
    ],
}
# Short tags by licence family. One counts only if it stands there whole, as its last word alone names the licence.
TAGS = {
    "apache": ["SPDX-License-Identifier: Apache", "License: Apache", "License :: OSI Approved :: Apache"],
    "bsd": ["SPDX-License-Identifier: BSD", "License: BSD", "License :: OSI Approved :: BSD"],
    "creative-commons": ["SPDX-License-Identifier: CC-BY", "SPDX-License-Identifier: CC0", "License: CC-BY"],
    "gpl": ["SPDX-License-Identifier: GPL", "SPDX-License-Identifier: LGPL", "SPDX-License-Identifier: AGPL",
            "License: GPL", "License :: OSI Approved :: GNU"],
    "isc": ["SPDX-License-Identifier: ISC", "License: ISC", "Released under the ISC License", "License :: OSI Approved :: ISC"],
    "mit": ["SPDX-License-Identifier: MIT", "License: MIT", "License :: OSI Approved :: MIT"],
    "mozilla": ["SPDX-License-Identifier: MPL", "License: MPL", "License :: OSI Approved :: Mozilla"],
    "unlicense": ["SPDX-License-Identifier: Unlicense", "License: Unlicense", "Released under the Unlicense", "License :: OSI Approved :: The Unlicense"],
}
FAMILIES = list(NOTICES)
UNKNOWN = len(FAMILIES)
# Notices that name no known family: the classifier must not take any legal wording for a licence.
OTHER_NOTICES = [
    "All rights reserved.", "Used by permission of the author.", "This page is for general information and gives no legal advice.",
    "Subject to our terms of service and privacy policy.", "The license of this driver was revoked under the new general law.",
    "Copies of the documentation are available free of charge in the public library.",
    "SPDX-License-Identifier: Zlib", "License :: OSI Approved :: zlib/libpng License",
]
FEATURES = 1 << 14
SAMPLE_PARAGRAPHS = 4000  # corpus paragraphs that the classifier sees as unknown text; a third of them calibrate it
SAMPLE_CHARACTERS = 2000  # of each of them
VARIATIONS = 40  # of each notice
FALSE_ALARMS = 0.001  # share of unknown text that may pass as a family before the comparison
CONFIRMED = 0.6  # share of a notice's word pairs that a passage must hold
REACH = 2  # words that a passage may have for each word of its notice
WINDOWS = (4, 12, 32)  # words of the runs that the classifier judges; each starts at half of the one before
NOTABLE = 0.05  # probability of all families from which a run is compared with the notices


def _features(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the words and word pairs of each paragraph, and the paragraph of each."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inner = owner[1:] == owner[:-1]
    every = np.concatenate([words, runs(words, 2)[inner]])
    return (every >> np.uint64(64 - 14)).astype(np.int64), np.concatenate([owner, owner[1:][inner]])


def _vectors(texts: list[str]) -> list:
    words, bounds = WordHasher(PUNCTUATION)(pa.array(texts, pa.string()))
    feature, owner = _features(words, bounds)
    order = np.argsort(owner, kind="stable")
    cuts = np.searchsorted(owner[order], np.arange(len(texts) + 1))
    counted = [np.unique(feature[order[a:b]], return_counts=True) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return [Vectors.sparse(FEATURES, at, n / np.sqrt(n.sum())) for at, n in counted]


def _variations(notice: str, prose: list[str], rng: np.random.Generator) -> list[str]:
    """The notice with words left out, and with bits of other text around it."""
    out = [notice]
    for _ in range(VARIATIONS):
        words = [w for w in notice.split() if rng.random() > 0.08]
        around = [prose[rng.integers(len(prose))].split()[:rng.integers(0, 12)] if prose else [] for _ in range(2)]
        out.append(" ".join([*around[0], *words, *around[1]]))
    return out


class LicenceModel:
    """Weights of each class by feature, the probability that a family needs, and the notices' word pairs."""

    def __init__(self, weights: np.ndarray, intercept: np.ndarray, least: float):
        self.weights, self.intercept, self.least = weights, intercept, least
        hasher = WordHasher(PUNCTUATION)
        self.notices = []  # family, sorted word pairs, how many of them a passage needs, and its most words
        for label, family in enumerate(FAMILIES):
            for known, part in ((NOTICES, CONFIRMED), (TAGS, 1)):
                for words in (hasher(pa.array([text]))[0] for text in known[family]):
                    pairs = np.unique(runs(words, 2))
                    self.notices.append((label, pairs, int(np.ceil(part * len(pairs))), REACH * len(words)))
        self.pairs = np.unique(np.concatenate([pairs for _, pairs, _, _ in self.notices]))
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.pairs >> np.uint64(48)] = True

    def probabilities(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        feature, owner = _features(words, bounds)
        n = np.maximum(np.bincount(owner, minlength=len(bounds) - 1), 1)
        score = np.stack([np.bincount(owner, column[feature], len(bounds) - 1) for column in self.weights], axis=1)
        score = score / np.sqrt(n)[:, None] + self.intercept
        odds = np.exp(score - score.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def notable(self, words: np.ndarray) -> np.ndarray:
        """Which words lie in a run that looks like a licence, or near enough to belong to one that does."""
        table, n = np.ascontiguousarray(self.weights.T, np.float32), len(words)
        score = table[(words >> np.uint64(64 - 14)).astype(np.int64)]
        score[:-1] += table[(runs(words, 2) >> np.uint64(64 - 14)).astype(np.int64)]
        total = np.concatenate([np.zeros((1, score.shape[1])), np.cumsum(score, axis=0, dtype=np.float64)])
        edges, reach = np.zeros(n + 1, np.int64), max(reach for *_, reach in self.notices)
        for size in WINDOWS:
            low = np.arange(0, n, size // 2)
            high = np.minimum(low + size, n)
            odds = (total[high] - total[low]) / np.sqrt(2 * size) + self.intercept
            odds = np.exp(odds - odds.max(axis=1, keepdims=True))
            hit = odds[:, UNKNOWN] <= (1 - NOTABLE) * odds.sum(axis=1)
            np.add.at(edges, np.maximum(low[hit] - reach, 0), 1)
            np.add.at(edges, np.minimum(high[hit] + reach, n), -1)
        return np.cumsum(edges[:-1]) > 0

    def passages(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Passages among the notable words that hold enough of a notice: first word, end, family and number of its word pairs held."""
        pairs = runs(words, 2)
        at = np.flatnonzero(self.maybe[pairs >> np.uint64(48)] & self.notable(words)[:len(pairs)])
        at = at[np.isin(pairs[at], self.pairs)]
        text = np.searchsorted(bounds, at, "right") - 1
        at, text = at[at + 1 < bounds[text + 1]], text[at + 1 < bounds[text + 1]]
        place = at + text * max(reach for *_, reach in self.notices)  # texts lie out of each other's reach
        found = []
        for label, notice, least, reach in self.notices:
            hit = np.flatnonzero(np.isin(pairs[at], notice))
            end = np.searchsorted(place[hit], place[hit] + reach - 1)
            for k in np.flatnonzero(end - np.arange(len(hit)) >= least).tolist():
                here = at[hit[k:end[k]]]
                first = np.unique(pairs[here], return_index=True)[1]
                here = here[:first.max() + 1]  # a second copy that follows is a passage of its own
                if len(first) >= least and (pairs[here[1:]] != pairs[here[0]]).all():
                    found.append((here[0], here[-1] + 2, label, len(first)))
        return np.array(found, np.int64).reshape(-1, 4)

    def families(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word of each notice, in order, with its family and probability."""
        found = self.passages(words, bounds)
        low, size = found[:, 0], found[:, 1] - found[:, 0]
        ends = np.concatenate([[0], np.cumsum(size)])
        chance = self.probabilities(words[np.repeat(low - ends[:-1], size) + np.arange(ends[-1])], ends)
        best = chance[:, :UNKNOWN].argmax(axis=1)
        chance = chance[np.arange(len(best)), best]
        likely = np.flatnonzero((best == found[:, 2]) & (chance >= self.least))
        taken, kept = np.zeros((len(FAMILIES), len(words)), bool), []
        for k in likely[np.lexsort((low[likely], -found[likely, 3]))].tolist():
            start, end, label, _ = found[k]
            if not taken[label, start:end].any():
                taken[label, start:end] = True
                kept.append(k)
        at = np.array(kept, np.int64)
        at = at[np.lexsort((best[at], low[at]))]
        return low[at], best[at], chance[at]


def train_licence_model(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 5) -> LicenceModel:
    """Train on variations of the known notices against a bounded sample of the corpus's own paragraphs.

    The sample has at most ``SAMPLE_PARAGRAPHS`` paragraphs, from the documents with the
    smallest hashes. Paragraphs that hold a known notice are left out of it. A third is kept apart
    to set the probability from which text counts as a family.
    """
    drawn = F.pmod(F.xxhash64(F.lit(seed), id_column, text_column), F.lit(1 << 40)) / F.lit(float(1 << 40))
    wanted = SAMPLE_PARAGRAPHS // 2
    # About twice as many as wanted pass the threshold, however many documents there are.
    least = 2 * wanted / max(docs.count(), 1)
    line = lambda k: F.substring(F.element_at(F.split("text", "\n"), k), 1, SAMPLE_CHARACTERS)
    chosen = (docs.select(drawn.alias("draw"), F.col(text_column).alias("text")).where(F.col("draw") < least).dropna()
              .select("draw", line(-1).alias("last"), line(1).alias("first")).orderBy("draw", "first").limit(wanted).collect())
    prose = [text for row in chosen for text in (row["first"], row["last"])]
    blank = LicenceModel(np.zeros((UNKNOWN + 1, FEATURES)), np.zeros(UNKNOWN + 1), 0.0)
    hasher = WordHasher(PUNCTUATION)
    prose = [text for text in prose if np.isin(runs(hasher(pa.array([text]))[0], 2), blank.pairs).sum() < 2]
    kept, seen = prose[::3], [text for k, text in enumerate(prose) if k % 3]
    rng = np.random.default_rng(seed)
    rows = [(text, label) for label, family in enumerate(FAMILIES) for notice in NOTICES[family] + TAGS[family]
            for text in _variations(notice, seen, rng)]
    rows += [(text, UNKNOWN) for notice in OTHER_NOTICES for text in _variations(notice, seen, rng)]
    rows += [(text, UNKNOWN) for text in seen]
    vectors = _vectors([text for text, _ in rows])
    spark = docs.sparkSession
    data = spark.createDataFrame([(float(label), vector) for (_, label), vector in zip(rows, vectors, strict=True)],
                                 ["label", "features"]).coalesce(1)
    fitted = LogisticRegression(family="multinomial", regParam=1e-5, maxIter=30, standardization=False).fit(data)
    model = LicenceModel(fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray(), 0.5)
    if kept:
        chance = model.probabilities(*hasher(pa.array(kept, pa.string())))[:, :UNKNOWN].max(axis=1)
        model.least = max(0.5, float(np.quantile(chance, 1 - FALSE_ALARMS)))
    return model


def _scan(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    hasher, model = WordHasher(PUNCTUATION), shared.value
    for batch in slices(batches, "text", 2 << 20):
        paragraphs = pc.split_pattern(batch.column("text").fill_null(""), "\n")
        row = pc.list_parent_indices(paragraphs).to_numpy()
        words, bounds = hasher(paragraphs.flatten())
        first = paragraphs.offsets.to_numpy() - paragraphs.offsets[0].as_py()
        at, family, chance = model.families(words, bounds[first])
        at = np.searchsorted(bounds, at, "right") - 1
        found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for k, f, p in zip(at.tolist(), family.tolist(), chance.tolist(), strict=True):
            found[row[k]].append({"paragraph": int(k - first[row[k]]), "family": FAMILIES[f], "probability": p})
        kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64())]))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, kind)], names=["id", "notices"])


def scan_licences(docs: DataFrame, model: LicenceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence notices in each document.

    The model gives every run of words, on one line or over several, the probability of each family from
    its words and word pairs. Where a run may be a licence, passages that hold most of a known notice are
    judged by themselves. One counts if the notice's own family is the likeliest and reaches
    the model's threshold; all other text is unknown.

    Returns a row for each row of ``docs``: the id, ``families`` (sorted, each once) and
    ``notices`` (paragraph: the line it starts on, from 0; family; probability). Null and empty texts have none. Equal
    rows give equal rows. Other columns are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_column].dataType.simpleString()
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        lambda batches: _scan(batches, shared),
        f"id {kind}, notices array<struct<paragraph:int,family:string,probability:double>>")
    return found.select(F.col("id").alias(id_column), F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices")
