import corpus_pipeline
import pytest
from corpus_helpers import sentence

# Columns named like those that the stages add, a missing and a shared id; all texts are made up for the test.
COLUMNS = "doc_id bigint, text string, source string, copy int, copies int, shard int, key string"


@pytest.fixture
def docs(spark):
    texts = [(None, sentence(1, 90)), (None, sentence(2, 80)), (7, sentence(3, 70)), (7, sentence(4, 60)), (8, sentence(4, 60)), (9, sentence(4, 59) + " end")]
    return spark.createDataFrame([(doc_id, text, None if k == 2 else "s", 9, 8, 7, "k") for k, (doc_id, text) in enumerate(texts)], COLUMNS)


def texts(df):
    return sorted(row["text"] for row in df.collect())


def test_quality_drops_only_bad_texts(spark, docs):
    bad = spark.createDataFrame([(1, "too short", "s", 9, 8, 7, "k"), (None, None, None, None, None, None, None)], COLUMNS)
    kept = corpus_pipeline.quality(spark, docs.union(bad), "")
    assert kept.columns == docs.columns and texts(kept) == texts(docs)


def test_one_of_each_group_of_near_copies_stays_whatever_its_id(spark, docs):
    kept = corpus_pipeline.near_copies(spark, docs, "")
    found = texts(kept)
    assert kept.columns == docs.columns and len(found) == 4
    assert {sentence(k, n) for k, n in ((1, 90), (2, 80), (3, 70))} <= set(found)


def test_benchmark_passages_go(spark, docs, scratch):
    passage = " ".join(sentence(2, 80).split()[20:40])
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.decontaminate(spark, docs, scratch)
    assert kept.columns == docs.columns and texts(kept) == [text for text in texts(docs) if text != sentence(2, 80)]


def test_mix_repeats_whole_documents_and_alters_none(spark, docs):
    taken = corpus_pipeline.mix(spark, docs, "").collect()
    assert set(taken) <= set(docs.collect())
    words = sum(len(row["text"].split()) for row in taken)
    assert abs(words - sum(len(text.split()) for text in texts(docs))) <= 90


def test_every_document_gets_a_place(spark, docs):
    placed = corpus_pipeline.shard(spark, docs.union(docs), "")
    assert placed.columns == ["doc_id", "text", "source", "copy", "copies", "key", "shard", "slot"]
    rows = placed.collect()
    assert texts(placed) == texts(docs.union(docs)) and {row["copy"] for row in rows} == {9}
    for shard in {row["shard"] for row in rows}:
        slots = sorted(row["slot"] for row in rows if row["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_empty_tables_pass_through(spark, docs, scratch):
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), scratch).count() == 0
