"""Groups of documents whose word shingles overlap: an exact set-similarity join.

Related sets share work in two ways. Sets that are already known to belong
together stand in the index as one entry, so that their answers are derived
from one another and not computed again. And the index lists are ordered by the
position of the token in its set, so that the part of a list that can't reach the
similarity is skipped as a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.components import connected_components
from farelake.llm.staging import by_group, staged, with_ids_among
from farelake.llm.words import WordHasher, mixed, shingle_sets, slices

SKETCH_BITS = 21  # counters of the frequency sketch that orders tokens from rare to common
SKETCH_PART = 1 << 15
BLOCK = 256  # sets compared with one another in one step
RANGE_TOKENS = 2_000_000  # index entries that one group holds, about
KEYS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)
ENTRY = np.dtype([("token", "<u4"), ("owner", "<i8"), ("size", "<u4"), ("left", "<u4")])

PROFILE = "id bigint, size int, sum bigint, mix bigint, keys array<bigint>, part int, counts binary"


def _profile(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """A row for each text with what identifies its set, then this task's counts of how many sets hold each token."""
    schema = pa.schema([("id", pa.int64()), ("size", pa.int32()), ("sum", pa.int64()), ("mix", pa.int64()),
                        ("keys", pa.list_(pa.int64())), ("part", pa.int32()), ("counts", pa.binary())])
    hasher, seen = WordHasher(), np.zeros(1 << SKETCH_BITS, np.uint16)
    for batch in slices(batches, "text"):
        rows = []
        for found in shingle_sets(*hasher(batch.column("text")), words):
            at = found & np.uint64(len(seen) - 1)
            seen[at] += seen[at] < 65535
            with np.errstate(over="ignore"):
                rows.append((len(found), int(found.sum().astype(np.int64)), int(mixed(found).sum().astype(np.int64)),
                             [int((found * k).min().astype(np.int64)) ^ i for i, k in enumerate(KEYS)] if len(found) else []))
        size, total, mix, keys = (list(x) for x in zip(*rows, strict=True))
        blank = pa.nulls(len(rows))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(size, pa.int32()), pa.array(total, pa.int64()), pa.array(mix, pa.int64()),
             pa.array(keys, schema.field("keys").type), blank.cast(pa.int32()), blank.cast(pa.binary())], schema=schema)
    for part, counts in enumerate(seen.reshape(-1, SKETCH_PART)):
        if counts.any():
            yield pa.RecordBatch.from_pylist([{"part": part, "counts": counts.tobytes()}], schema=schema)


def _token_ranks(profile: DataFrame) -> np.ndarray:
    """How common each counter's tokens are over all documents, in quarter powers of two."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(counts, np.uint16).astype(np.int64)
        for part, counts in total.items():
            ranks = (4 * np.log2(counts + 1)).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "ranks": [ranks.tobytes()]})

    ranks = np.zeros(1 << SKETCH_BITS, np.uint8)
    counts = profile.where("part is not null").select("part", "counts")
    for row in counts.repartition("part").mapInArrow(add, "part int, ranks binary").collect():
        ranks[row["part"] * SKETCH_PART:][:SKETCH_PART] = np.frombuffer(row["ranks"], np.uint8)
    return ranks


def _links(sets: list[np.ndarray], hosts: np.ndarray, guests: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``hosts`` and ``guests`` (positions in ``sets``) are similar."""
    sizes = np.array([len(x) for x in sets])
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    new = np.concatenate([[True], tokens[1:] != tokens[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = (np.cumsum(new[shared]) - 1), owner[shared]
    common = np.zeros((len(hosts), len(guests)), np.float32)
    step = 4096
    bounds = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 1 + step, step))
    for k, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if high > low:
            holds = np.zeros((len(sets), step), np.float32)
            holds[owner[low:high], column[low:high] - k * step] = 1
            common += holds[hosts] @ holds[guests].T
    union = sizes[hosts][:, None] + sizes[guests][None, :] - common
    return np.nonzero((100 * common >= percent * union) & (common > 0))


def _compare(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """For each group, similar pairs of its hosts and guests: enough of them to join all that belong together."""
    hasher = WordHasher()
    out: list[np.ndarray] = []
    for table in by_group(batches, "group"):
        table = table.combine_chunks()
        ids = table.column("id").to_numpy()
        guest = table.column("guest").to_numpy(zero_copy_only=False)
        if len(ids) < 2 or not guest.any():
            continue
        sets = list(shingle_sets(*hasher(table.column("text").chunk(0)), words))
        hosts = np.flatnonzero(~guest) if not guest.all() else np.arange(len(ids))
        guests = np.flatnonzero(guest)
        x, y = _links(sets, hosts, guests, percent)
        out.append(_forest(ids[hosts[x]], ids[guests[y]]))
        if sum(map(len, out)) > 50_000:
            yield _pairs(out)
            out = []
    if out:
        yield _pairs(out)


def _pairs(found: list[np.ndarray]) -> pa.RecordBatch:
    every = np.concatenate(found)
    return pa.RecordBatch.from_arrays([pa.array(every[:, 0]), pa.array(every[:, 1])], names=["a", "b"])


def _forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Links from each node to the smallest it is tied to, in place of all links among them."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y, label = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while True:
        before = label.copy()
        np.minimum.at(label, x, before[y])
        np.minimum.at(label, y, label[x])
        label = label[label]
        if (label == before).all():
            break
    moved = label != np.arange(len(nodes))
    return np.stack([nodes[moved], nodes[label[moved]]], axis=1).astype(np.int64)


def _similar(docs: DataFrame, places: DataFrame, words: int, percent: int) -> DataFrame:
    """Links found by comparing, in each group of ``places`` (id, group, guest), the texts of its guests with its hosts."""
    texts = with_ids_among(docs, "id", places.select("id")).join(places, "id").select("group", "guest", "id", "text")
    return staged(texts.repartition("group").sortWithinPartitions("group").mapInArrow(
        lambda batches: _compare(batches, words, percent), "a bigint, b bigint"), "links")


def _first_places(sets: DataFrame) -> DataFrame:
    """Sets that share a minimum hash, in blocks."""
    keyed = sets.select("id", F.explode("keys").alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK))
    return keyed.join(sizes, "key").select("id", F.xxhash64("key", block).alias("group"), F.lit(True).alias("guest"))


def _rare_tokens(batches: Iterator[pa.RecordBatch], words: int, percent: int, ranks) -> Iterator[pa.RecordBatch]:
    """The rarest tokens of each set: so many that two similar sets share one of them."""
    hasher = WordHasher()
    for batch in slices(batches, "text"):
        size, tokens = [], []
        for found in shingle_sets(*hasher(batch.column("text")), words):
            rank = ranks.value[found & np.uint64((1 << SKETCH_BITS) - 1)].astype(np.uint64)
            ordered = np.sort(rank << np.uint64(56) | found >> np.uint64(8))
            size.append(len(found))
            tokens.append(ordered[:len(found) - -(-percent * len(found) // 100) + 1].tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(size, pa.int32()), pa.array(tokens, pa.binary())],
                                         names=["id", "size", "tokens"])


def _collapsed(entries: np.ndarray) -> np.ndarray:
    """One entry for each token and owner, which stands for the widest reach of those it replaces."""
    if not len(entries):
        return entries
    entries = entries[np.lexsort((entries["owner"], entries["token"]))]
    first = np.flatnonzero(np.concatenate([[True], (entries["token"][1:] != entries["token"][:-1])
                                           | (entries["owner"][1:] != entries["owner"][:-1])]))
    kept = entries[first].copy()
    kept["size"] = np.minimum.reduceat(entries["size"], first)
    kept["left"] = np.maximum.reduceat(entries["left"], first)
    return kept


def _index(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """Index entries of the rare tokens, packed by range of tokens."""
    for batch in slices(batches, "tokens", 4 << 20):
        packed = batch.column("tokens").to_pylist()
        tokens = np.frombuffer(b"".join(packed), np.uint64)
        n = np.array([len(x) // 8 for x in packed])
        size = np.repeat(batch.column("size").to_numpy(), n)
        entries = np.empty(len(tokens), ENTRY)
        entries["token"] = (tokens // np.uint64(ranges)).astype(np.uint32)
        entries["owner"] = np.repeat(batch.column("component").to_numpy(), n)
        entries["size"] = size
        entries["left"] = size - (np.arange(len(tokens)) - np.repeat(np.cumsum(n) - n, n))
        place = (tokens % np.uint64(ranges)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        entries, cuts = entries[order], np.searchsorted(place[order], np.arange(ranges + 1))
        found = [(k, _collapsed(entries[low:high]).tobytes())
                 for k, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if high > low]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int32()),
                                              pa.array([x for _, x in found], pa.binary())], names=["range", "entries"])


def _candidates(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of owners in one index list that may hold similar sets.

    Lists run from entries with many tokens left in their set to entries with few.
    From the first that has too few left for the set at hand, the rest is skipped, and so is a
    rest in which even the smallest set would be too large for what is left.
    """
    for table in by_group(batches, "range"):
        entries = np.frombuffer(b"".join(table.column("entries").to_pylist()), ENTRY)
        entries = _collapsed(entries[_repeated(entries["token"])])
        entries = entries[_repeated(entries["token"])]
        entries = entries[np.lexsort((-entries["left"].astype(np.int64), entries["token"]))]
        token, owner = entries["token"], entries["owner"]
        size, left = entries["size"].astype(np.int64), entries["left"].astype(np.int64)
        # The smallest size from each entry to the end of its list; later lists count as larger.
        shift = np.cumsum(np.diff(token, prepend=token[:1]) != 0) * (size.max(initial=0) + 1)
        smallest = np.minimum.accumulate((size + shift)[::-1])[::-1] - shift
        at, step, found = np.arange(len(entries)), 0, [np.zeros((0, 2), np.int64)]
        while len(at):
            step += 1
            at = at[at + step < len(entries)]
            other = at + step
            reach = ((token[at] == token[other]) & (100 * left[other] >= percent * size[at])
                     & ((100 + percent) * left[other] >= percent * (size[at] + smallest[other])))
            at, other = at[reach], other[reach]
            fits = (100 + percent) * left[other] >= percent * (size[at] + size[other])
            a, b = owner[at[fits]], owner[other[fits]]
            found.append(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1))
        yield _pairs([np.unique(np.concatenate(found), axis=0)])


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(values)
    same = np.concatenate([[False], values[order[1:]] == values[order[:-1]]]) if len(values) else np.zeros(0, bool)
    out = np.zeros(len(values), bool)
    out[order] = same | np.concatenate([same[1:], [False]])[:len(values)]
    return out


def _open_pairs(docs: DataFrame, members: DataFrame, tokens: int, words: int, percent: int, ranks: np.ndarray) -> DataFrame:
    """Pairs of components between which the index leaves a link possible."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    ranges = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), tokens // RANGE_TOKENS)
    rare = docs.mapInArrow(lambda batches: _rare_tokens(batches, words, percent, shared), "id bigint, size int, tokens binary")
    entries = rare.join(members, "id").select("component", "size", "tokens").mapInArrow(
        lambda batches: _index(batches, ranges), "range int, entries binary")
    pairs = entries.repartition("range").sortWithinPartitions("range").mapInArrow(
        lambda batches: _candidates(batches, percent), "a bigint, b bigint")
    return staged(pairs.distinct(), "pairs")


def _last_places(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """For each pair, the sets of the smaller component as guests of the larger one, both in blocks."""
    sizes = members.groupBy("component").agg(F.count("*").alias("n"))
    either = lambda first, second: F.when(F.col("na") >= F.col("nb"), F.col(first)).otherwise(F.col(second))
    sized = pairs.join(sizes.toDF("a", "na"), "a").join(sizes.toDF("b", "nb"), "b").select(
        either("a", "b").alias("host"), either("b", "a").alias("visitor"),
        either("na", "nb").alias("hosts"), either("nb", "na").alias("guests"))
    plan = sized.groupBy("host").agg(F.ceil(F.max("hosts") / BLOCK).alias("rows"),
                                     F.ceil(F.sum("guests") / BLOCK).alias("columns"))
    place = F.xxhash64("id")
    hosts = (members.join(plan, members["component"] == plan["host"])
             .withColumn("column", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("columns") - 1)))
             .select("id", F.xxhash64("host", F.pmod(place, "rows"), "column").alias("group"), F.lit(False).alias("guest")))
    guests = (sized.select("host", F.col("visitor").alias("component")).join(members, "component").join(plan, "host")
              .withColumn("row", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("rows") - 1)))
              .select("id", F.xxhash64("host", "row", F.pmod(place, "columns")).alias("group"), F.lit(True).alias("guest")))
    return hosts.union(guests)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                    percent: int = 75) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar sets of word shingles.

    A document's set has its distinct runs of ``words`` words (ASCII white space
    parts them, A-Z count as a-z); a shorter text is one run. Two sets are linked
    when their intersection is at least ``percent`` of their union. All links
    count: the result is the same as from comparing every pair.

    Returns a row for each row of ``docs``: the id, ``n_shingles`` and
    ``component_id``, the smallest id of its group. Null and empty texts have no
    shingles and stay alone. Rows that share an id are one document to the groups.
    A row without an id takes the group of an equal set, or null. Other columns are dropped.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    profile = staged(docs.mapInArrow(lambda batches: _profile(batches, words), PROFILE), "profile")
    same = ["size", "sum", "mix"]
    sets = staged(profile.where("size > 0 and id is not null").groupBy(same)
                  .agg(F.min(F.struct("id", "keys")).alias("first")).select("first.*", *same), "sets")

    close = _similar(docs, _first_places(sets), words, percent)
    members = staged(_labelled(sets.select("id").distinct(), close), "members")
    tokens = sets.agg(F.sum("size")).first()[0] or 0
    pairs = _open_pairs(docs, members, tokens * (100 - percent) // 100, words, percent, _token_ranks(profile))
    rest = _similar(docs, _last_places(pairs, members), words, percent)

    groups = _labelled(sets.select("id", *same), close.union(rest))
    alone = profile.where("part is null and size = 0").select("id", "size", F.col("id").alias("component"))
    return (profile.where("size > 0").select("id", *same).join(groups.drop("id"), same)
            .select("id", "size", "component").union(alone)
            .select(F.col("id").alias(id_column), F.col("size").cast("bigint").alias("n_shingles"),
                    F.col("component").alias("component_id")))


def _labelled(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with the component of each id, which is the id itself where it has no link."""
    found = connected_components(links).withColumnRenamed("node", "id")
    return nodes.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
