import collections
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import decontamination, licences
from farelake.llm.components import connected_components
from farelake.llm.decontamination import find_contamination
from farelake.llm.line_templates import drop_template_lines
from farelake.llm.mixing import fit_budget, mix_sources, source_targets
from farelake.llm.near_duplicates import near_duplicates
from farelake.llm.quality_rules import POLICIES, RULES, ablations, passes, rule_ledger
from farelake.llm.sharding import assign_shards
from farelake.llm.words import WordHasher
from corpus_helpers import BLANK_WORDS, ODD_TEXTS, PLAIN_WORDS, documents, lowered, sentence


def test_words_match_a_plain_split():
    words, bounds = WordHasher()(pa.array(ODD_TEXTS))
    expected = [BLANK_WORDS.findall(lowered(text)) for text in ODD_TEXTS]
    assert np.diff(bounds).tolist() == [len(x) for x in expected]
    by_word = dict(zip([w for x in expected for w in x], words.tolist(), strict=True))
    assert len(set(by_word.values())) == len(by_word)
    assert [by_word[w] for x in expected for w in x] == words.tolist()


def test_components_join_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(50, 60), (60, 60), (70, 60)], "a bigint, b bigint")
    found = {row["node"]: row["component"] for row in connected_components(links).collect()}
    assert found == {**{k: 1 for k in range(1, 41)}, 50: 50, 60: 50, 70: 50}


def groups_by_brute_force(texts, percent=75):
    sets = {}
    for k, text in texts:
        words = BLANK_WORDS.findall(lowered(text))
        n = min(5, len(words))
        sets[k] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    label = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return {k: (len(sets[k]), label[k]) for k in sets}


def test_near_duplicates_equal_all_pairs(spark):
    base = sentence(3, 60).split()
    copies = [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in range(0, 60, 4)]
    shifts = [" ".join(sentence(4, 200).split()[k:k + 60]) for k in range(0, 60, 5)]  # each like the next, ends unlike
    texts = [*ODD_TEXTS, *copies, *shifts]
    found = near_duplicates(documents(spark, texts)).collect()
    assert len(found) == len(texts) + 1
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == groups_by_brute_force(enumerate(texts))


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 50])
def test_contamination_equals_direct_search(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    items = [("b", sentence(5, 25)), ("a", "Short, item!"), ("c", None), ("d", "..."), ("e", sentence(5, 12)), ("e", sentence(5, 12))]
    texts = [*ODD_TEXTS, f"{sentence(6, 700)} {sentence(5, 25).upper()} end", "a short item and SHORT-item", sentence(5, 9)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = collections.defaultdict(set)
    for item, text in items:
        words = PLAIN_WORDS.findall(lowered(text))
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[k:k + n])].add(item)
    for row in find_contamination(documents(spark, texts), benchmark).collect():
        words, hit, found = PLAIN_WORDS.findall(lowered(texts[row["doc_id"]])), set(), set()
        for window, names in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= names
        assert tuple(row)[1:] == (len(words), len(hit), sorted(found), bool(hit))


def test_benchmark_parts_are_searched_one_by_one(spark, monkeypatch):
    steps, build, write = [], decontamination.search_tables, decontamination.staged
    monkeypatch.setattr(decontamination, "PART_BYTES", 400)
    monkeypatch.setattr(decontamination, "search_tables", lambda *a: steps.append("build") or build(*a))
    monkeypatch.setattr(decontamination, "staged", lambda *a: steps.append("write") or write(*a))
    benchmark = spark.createDataFrame([(str(k), sentence(k, 12)) for k in range(12)], "item_id string, text string")
    found = find_contamination(documents(spark, [sentence(k, 12) for k in range(12)]), benchmark)
    assert found.where("contaminated").count() == 13
    assert len(steps) > 2 and steps == ["build", *["write", "build"] * (len(steps) // 2)]


def test_quality_measures_equal_plain_counts(spark):
    ledger = rule_ledger(documents(spark))
    for row in ledger.collect():
        text = ODD_TEXTS[row["doc_id"]] or ""
        words = BLANK_WORDS.findall(text)
        windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        hit = {k + j for k in range(len(words) - 2) for j in range(3) if windows[tuple(words[k:k + 3])] > 1}
        lines = [line for line in text.split("\n") if BLANK_WORDS.search(line)]
        assert (row["n_words"], row["word_chars"], row["n_lines"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines), len(lines) - len(set(lines)), len(hit))
        assert row["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
    effects = {row["rule"]: row for row in ablations(ledger, "v1").collect()}
    failed = [row["failed"] for row in ledger.collect()]
    for bit, rule in enumerate(RULES):
        assert effects[rule]["n_failed"] == sum(f >> bit & 1 for f in failed)
        assert effects[rule]["n_failed_alone"] == sum(f == 1 << bit for f in failed)
        assert effects[rule]["n_kept_without"] == sum(f & ~(1 << bit) == 0 for f in failed)
    assert set(POLICIES["v1"]) == set(RULES)
    assert ledger.where(passes("v1")).count() == failed.count(0)


def test_budget_is_met_exactly_where_sizes_allow():
    sizes, counts = np.array([7, 11, 400, 900]), np.array([5, 9, 3, 2])
    for budget in (0, 7, 18, 411, 1307, 3000):
        taken = fit_budget(sizes, counts, budget)
        sums = {sum(n * s for n, s in zip(c, sizes, strict=True)) for c in np.ndindex(6, 10, 4, 3)}
        assert (taken <= counts).all() and int((taken * sizes).sum()) <= budget
        assert int((taken * sizes).sum()) == max(x for x in sums if x <= budget)


def test_source_targets_share_what_caps_cut_off(spark):
    totals = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size bigint")
    target = {row["source"]: row["target"] for row in source_targets(totals, (3, 2, 1), 3).collect()}
    assert target == pytest.approx({"a": 30, "b": 1980 * 2 / 3, "c": 1980 / 3, None: 0})


def test_mix_repeats_and_stays_near_targets(spark):
    docs = documents(spark, [*ODD_TEXTS, *[sentence(k, 20 + k) for k in range(300)]])
    rows = mix_sources(docs).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_sources(docs).collect()), key=str)
    taken, target = collections.Counter(), {}
    source = {row["doc_id"]: row["source"] for row in docs.collect()}
    for row in rows:
        taken[source[row["doc_id"]]] += row["size"] * row["copies"]
        target[source[row["doc_id"]]] = row["target"]
        assert 0 <= row["copies"] <= 3
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)


def test_shards_have_near_equal_bytes_and_gapless_slots(spark):
    texts = [*ODD_TEXTS, *["same text"] * 500, *[sentence(k, k % 90) for k in range(900)]]
    rows = assign_shards(documents(spark, texts), shards=4).collect()
    slots, sizes = collections.defaultdict(list), collections.Counter()
    for row in rows:
        data = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        slots[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(row["size"] for row in rows)


def test_lines_of_a_recurring_template_go(spark):
    texts = [f"{sentence(k, 30)}\nPosted on {k} March by user{k} in the news section\nok" for k in range(5)]
    texts += [None, "", "Posted on\nok", "\n".join(["five words in one line"] * 9)]
    found = {row["doc_id"]: row for row in drop_template_lines(documents(spark, texts)).collect()}
    for k in range(5):
        assert found[k]["text"] == f"{sentence(k, 30)}\nok" and (found[k]["n_lines"], found[k]["n_dropped"]) == (3, 1)
    assert [found[k]["text"] for k in range(5, 9)] == texts[5:]


def test_templates_need_enough_constant_words(spark):
    beach = ["We went to the beach", "We went to my school", "We went to buy bread"]
    fields = [f"Posted by {name} on {day} in the news section" for name, day in (("Ann", "Monday"), ("Bo", "Friday"), ("Cy", "Sunday"))]
    numbers = [f"{k} {k + 1} {k + 2} {k + 3} {k + 4} {k + 5}" for k in range(3)]
    texts = [f"{a}\n{b}\n{c}" for a, b, c in zip(beach, fields, numbers, strict=True)]
    found = [row["text"] for row in drop_template_lines(documents(spark, texts).distinct()).orderBy("doc_id").collect()]
    assert found == [f"{a}\n{c}" for a, c in zip(beach, numbers, strict=True)]


def test_equal_lines_recur_by_their_length(spark):
    long = sentence(11, 51)
    texts = [f"{sentence(k, 30)}\nAll rights reserved.\nyes" for k in range(20, 26)]
    texts += [f"{sentence(30, 20)}\n{long}", f"{long}\n{sentence(31, 20)}", f"{sentence(32, 50)}\na", f"{sentence(32, 50)}\nb"]
    found = [row["text"] for row in drop_template_lines(documents(spark, texts).distinct()).orderBy("doc_id").collect()]
    assert found == [*[f"{sentence(k, 30)}\nyes" for k in range(20, 26)], sentence(30, 20), sentence(31, 20), *texts[8:]]


def templates_by_brute_force(line):
    """The line as a whole, and every template that it may follow, each with the number of documents that it needs."""
    exact = tuple(BLANK_WORDS.findall(lowered(line)))
    words = ["0" if re.search("[0-9]", word) else word for word in exact]
    n = len(words)
    if n:
        yield exact, 2 if n > 50 else max(-(-15 // n), 3 if n >= 5 else 0)
    if n >= 5:
        for varying in combinations(range(8), min((n - 5) // -(-n // 8), 2)):
            cells = [None if part in varying else tuple(words[part * n // 8:(part + 1) * n // 8]) for part in range(8)]
            fixed = [word for cell in cells if cell for word in cell]
            if 2 * fixed.count("0") <= len(fixed):
                yield (n, None if 0 in varying else tuple(words[:2]), tuple(cells)), 3


def test_template_lines_match_brute_force(spark):
    draw = random.Random(4)
    forms = [[draw.choice("abcdefgh") * 2 for _ in range(draw.choice([2, 4, 5, 7, 9, 16, 23, 60]))] for _ in range(40)]

    def line():
        words = list(draw.choice(forms))
        for _ in range(draw.choice([0, 1, 1, 2, 3])):
            words[draw.randrange(len(words))] = draw.choice(["7", "8x", "yy", "zz"])
        return " ".join(words)

    texts = ["\n".join(line() for _ in range(6)) for _ in range(60)]
    found_in = collections.defaultdict(set)
    for k, text in enumerate(texts):
        for each in text.split("\n"):
            for template in templates_by_brute_force(each):
                found_in[template].add(k)
    kept = ["\n".join(each for each in text.split("\n") if all(len(found_in[t]) < t[1] for t in templates_by_brute_force(each))) for text in texts]
    found = drop_template_lines(documents(spark, texts).distinct()).orderBy("doc_id").collect()
    assert [row["text"] for row in found] == kept
    assert 60 < sum(row["n_dropped"] for row in found) < 300


def test_first_copy_can_stay_and_large_corpora_need_more_documents(spark):
    fields = [f"{name} wrote this on {day} in the news section of the paper" for name, day in (("Ann", "Monday"), ("Bo", "Friday"), ("Cy", "Sunday"))]
    docs = documents(spark, [*fields, "", None]).distinct()
    texts = lambda **more: [row["text"] for row in drop_template_lines(docs, **more).orderBy("doc_id").collect()]
    assert texts() == ["", "", "", "", None]
    assert texts(keep_first=True) == [fields[0], "", "", "", None]
    assert texts(least_share=2.0) == [*fields, "", None]  # 13 words need 5/13 of 10 documents


def test_licences_are_told_apart_on_held_out_notices(spark):
    held_out = [
        ("This repository is released under the MIT License.", ["mit"]), ("Code licensed under the Apache License, Version 2.0", ["apache"]),
        ("This manual is licensed under the GNU General Public License, version 3", ["gpl"]),
        ("Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/", ["apache"]), ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", ["gpl"]),
        ("Distributed under the terms of the GPL v2.", ["gpl"]), ("License: MIT", ["mit"]),
        ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted", ["isc"]),
        ("This is free and unencumbered software released into the public domain.", ["unlicense"]),
        ("He has a licence to drive and a version of the truth.", []), (sentence(9, 40), []), (None, []), ("", []),
    ]
    corpus = documents(spark, [*[sentence(k, 40) for k in range(200)], None, ""])
    model = licences.train_licence_model(corpus)
    found = {r["doc_id"]: r["families"] for r in licences.scan_licences(documents(spark, [x for x, _ in held_out]), model).collect()}
    assert found == {k: families for k, (_, families) in enumerate(held_out)}


def test_wrapped_notices_and_tags_are_found(spark):
    gpl = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */"""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:"""
    narrow = "// Permission is hereby\n// granted, free of\n// charge, to any\n// person obtaining a\n// copy of this software\n// and associated\n// documentation files"
    texts = [
        (gpl, [("gpl", 1)]), (f"{sentence(8, 30)}\n\n{bsd}\n{sentence(7, 30)}", [("bsd", 2)]), (narrow, [("mit", 0)]),
        ("# SPDX-License-Identifier: MIT\nimport os", [("mit", 0)]), ("// SPDX-License-Identifier: GPL-2.0-only", [("gpl", 0)]),
        ("/* SPDX-License-Identifier: Zlib */", []), ("Released under the MIT License.\n" * 2, [("mit", 0), ("mit", 1)]),
        (f"{sentence(6, 300)} Licensed under the Apache License, Version 2.0. {sentence(5, 300)}", [("apache", 0)]),
        ("Released under", []), ("the MIT License.", []),
    ]
    model = licences.train_licence_model(documents(spark, [*[sentence(k, 40) for k in range(200)], None, ""]))
    rows = licences.scan_licences(documents(spark, [x for x, _ in texts]), model).collect()
    assert {r["doc_id"]: [(n["family"], n["paragraph"]) for n in r["notices"]] for r in rows} == {k: x for k, (_, x) in enumerate(texts)}


def test_operators_take_empty_tables(spark):
    empty = documents(spark).where("false")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert near_duplicates(empty).count() == mix_sources(empty).count() == assign_shards(empty).count() == 0
    assert find_contamination(empty, benchmark).count() == rule_ledger(empty).count() == drop_template_lines(empty).count() == 0
    assert find_contamination(documents(spark), benchmark).where("contaminated").count() == 0
