import hashlib
import re

import numpy as np
from corpus_helpers import ODD_TEXTS, documents
from pyspark.sql import functions as F

from farelake.llm.fill_in_middle import fill_in_middle, restored
from farelake.llm.language_mixtures import language_mixtures, train_language_model
from farelake.llm.manifests import BLOCK, folded_root, row_digest, with_witnesses

UNITS = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made-up syllables of three invented languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "end", "ung", "cht"], "cc": ["éa", "ñi", "çou", "êt"]}


def speech(language, seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(SYLLABLES[language], rng.integers(1, 4))) for _ in range(n))


def cut_plainly(doc_id, text):
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    first, second, form, order = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    low, high = sorted([first % (len(units) + 1), second % (len(units) + 1)])
    if not text or re.search("<[PSM]>", text) or form % 100 >= 50:
        return len(units), text
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    return len(units), f"<S>{suffix}<P>{prefix}<M>{middle}" if order % 100 < 80 else f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_are_moved_and_restored(spark):
    marked = ["a <P> b", "<M>", "<S", "é ü \x1f x\x00y", "\x85 \x0b"]
    docs = documents(spark, (ODD_TEXTS + marked) * 7)
    rows = fill_in_middle(docs).withColumn("restored", restored(F.col("output"), F.col("form"))).collect()
    texts = {row["doc_id"]: row["text"] or "" for row in docs.collect()}
    assert len(rows) == docs.count() and {row["form"] for row in rows} == {"plain", "psm", "spm"}
    for row in rows:
        assert (row["units"], row["output"]) == cut_plainly(row["doc_id"], texts[row["doc_id"]])
        assert row["restored"] == texts[row["doc_id"]]
    assert fill_in_middle(docs.where("false")).count() == 0
    assert fill_in_middle(docs.withColumn("doc_id", F.lit(None).cast("bigint"))).count() == docs.count()


def test_mixed_texts_get_all_their_languages(spark):
    taught = [(speech(language, seed, 200), language) for language in SYLLABLES for seed in range(5)] + [(None, "aa"), ("kalo", None)]
    model = train_language_model(spark.createDataFrame(taught, "text string, lang string"))
    texts = {1: speech("bb", 90, 40), 2: speech("aa", 91, 60) + "\n" + speech("cc", 92, 30), 3: None, 4: " 12 → 3 ", 5: "LOMITU",
             6: speech("cc", 93, 400_000)}
    docs = spark.createDataFrame([(k, text, "aa", 0.5) for k, text in texts.items()] * 2, "doc_id int, text string, language string, share double")
    rows = language_mixtures(docs, model).collect()
    assert len(rows) == 12
    found = {row["doc_id"]: {part["language"]: part["share"] for part in row["languages"]} for row in rows}
    assert [set(found[k]) for k in range(1, 7)] == [{"bb"}, {"aa", "cc"}, set(), set(), {"aa"}, {"cc"}]
    assert abs(found[2]["aa"] - 2 / 3) < 0.03
    assert {(row["language"], row["share"]) for row in rows if row["doc_id"] in (3, 4)} == {("und", 0.0)}
    nothing = train_language_model(docs.where("false").withColumnRenamed("language", "lang"))
    assert {row["language"] for row in language_mixtures(docs, nothing).collect()} == {"und"}
    assert language_mixtures(docs.where("false"), model).count() == 0


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0]


def test_witnesses_lead_to_the_root_of_plainly_built_trees(spark):
    sizes = {None: 3, "a": BLOCK + 17, "b": 1, "z": 17, "é": 16}  # as their UTF-8 bytes sort
    rows = [(k, source) for source, size in sizes.items() for k in range(size)] + [(5, "z")]
    leaves = spark.createDataFrame(rows, "doc_id int, source string").withColumns(
        {"leaf": row_digest(["doc_id", "source"]), "root": F.lit("own"), "size": F.lit(0)})
    tied = with_witnesses(leaves).cache()
    digest = lambda k, source: sha(f"{len(str(k))}:{k}" + ("-" if source is None else f"{len(source.encode())}:{source}"))
    subroots = [plain_root([digest(k, source) for k, s in sorted(rows, key=lambda row: row[0]) if s == source]) for source in sizes]
    assert {row["root"] for row in tied.collect()} == {plain_root(subroots)}
    assert {(row["source"], row["subroot"]) for row in tied.select("row.source", "subroot").distinct().collect()} == set(zip(sizes, subroots))
    checked = tied.select("root", folded_root(F.col("row.leaf"), F.col("witness")).alias("good"), folded_root(F.lit("x"), F.col("witness")).alias("bad"))
    assert checked.where("good = root").count() == len(rows) and checked.where("bad = root").count() == 0
    one = with_witnesses(leaves.where("source = 'b'")).first()
    assert one["root"] == one["subroot"] == digest(0, "b") and one["witness"] == []
    assert with_witnesses(leaves.where("false")).count() == 0
