"""Join texts whose word n-gram sets have a high Jaccard similarity.

Exact and complete: every pair of different texts at the threshold ends up in
one component, and only pairs that were verified are linked.

1. Each text becomes a set of hashed shingles.  Equal sets are one class.
2. Shingles are ordered from rare to frequent.  Two sets that reach the
   threshold share a shingle in the first few of this order, so each class is
   entered in the block of each of these shingles only.  Of blocks with the same
   classes one is kept.
3. In every block all classes are compared with one of them.  That settles
   large groups of near copies at a cost that grows with their size.
4. In blocks that still hold several such groups, the rest is searched with a
   tree over count vectors: shingles are hashed into groups, and the groups'
   counts are a point.  The overlap of two sets is at most the sum of the
   smaller counts, and that of two tree nodes at most the sum of the smaller
   of their upper corners; this rules out most pairs at once.
5. Pairs that survive are compared by finer counts, of which one bit each is
   kept: groups where two sets differ are shingles they do not share.  What is
   left is verified on the full sets, which are made anew from the texts of
   these pairs only, and all links are joined into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestforge.llm.common import materialize, slices_by_size, utf8_buffer
from nestforge.llm.components import connected_components

SLICE_BYTES = 2 << 20
#: Groups that shingles are hashed into for count vectors.
GROUPS = 256
#: Rows of a leaf of the tree.
LEAF = 32
#: Rows of a block that one task takes; larger blocks are split into pairs of parts.
PART_ROWS = 4096
#: Frequent shingles known to all tasks.  They only decide the order of
#: shingles, which any fixed order makes complete.
FREQUENT = 1 << 17
FREQUENT_PER_SLICE = 1 << 12

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base`` modulo 2**64.

    They are made anew for every slice, which takes little of its time: workers
    live on after a join, and would hold on to many megabytes of them.
    """
    side = 1 << 11
    low, high = (np.full(n, pow(base, step, 1 << 64), np.uint64) for n, step in ((side, 1), (size // side + 1, side)))
    low[0] = high[0] = 1
    return np.multiply.outer(np.cumprod(high, dtype=np.uint64), np.cumprod(low, dtype=np.uint64)).ravel()[:size]


@cache
def _byte_codes() -> np.ndarray:
    """A random number per byte; capital letters share those of small ones."""
    codes = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
    codes[65:91] = codes[97:123]
    return codes


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For slices of ``texts``, the sorted distinct shingle hashes of each text.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer than ``width`` words has one shingle, and one without
    words has none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    for first, last in slices_by_size(texts, SLICE_BYTES):
        raw, offsets = utf8_buffer(texts[first:last])
        # A space before every text keeps words of neighbours apart.
        n = len(offsets) - 1
        data = np.full(len(raw) + n + 1, 32, np.uint8)
        owner = np.repeat(np.arange(n), np.diff(offsets))
        data[np.arange(len(raw)) + owner + 1] = raw
        begins = offsets[:-1] + np.arange(n)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        edge = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, ends = edge[::2], edge[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_byte_codes()[data] * _powers(int(_ODD), len(data)), dtype=np.uint64)])
        words = _mixed((sums[ends] - sums[starts]) * _powers(pow(int(_ODD), -1, 1 << 64), len(data))[starts])
        bounds = np.append(np.searchsorted(starts, begins), len(starts))
        shingles = words.copy()
        for i in range(1, width):
            shingles[: len(words) - i] = _mixed(shingles[: len(words) - i] * _ODD + words[i:])
        sets = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= width:
                sets.append(np.unique(shingles[a : b - width + 1]))
            elif b > a:
                short = words[a : a + 1]
                for w in words[a + 1 : b]:
                    short = _mixed(short * _ODD + w)
                sets.append(_mixed(short + np.uint64(b - a)))
            else:
                sets.append(words[:0])
        yield first, sets


def set_key(shingles: np.ndarray) -> int:
    """One hash for a set of shingles."""
    return int(_mixed(np.array([_mixed(shingles * _ODD).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def _describe(width: int):
    """Per text its id, set size, key, count vector and parities; per slice its frequent shingles."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column("text"), width):
                shingles, n = np.unique(np.concatenate(sets), return_counts=True)
                most = np.argsort(-n, kind="stable")[:FREQUENT_PER_SLICE]
                most = most[n[most] > 2]
                frequent = [list(zip(shingles[most].view(np.int64).tolist(), n[most].tolist(), strict=True))] + [None] * (len(sets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first : first + len(sets)], batch.column("row")[first : first + len(sets)],
                     pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                     pa.array([count_vector(s) for s in sets], pa.binary()), pa.array([parities(s) for s in sets], pa.binary()),
                     pa.array(frequent, pa.list_(pa.struct([("shingle", pa.int64()), ("n", pa.int64())])))],
                    ["doc_id", "row", "n_shingles", "key", "counts", "parities", "frequent"])

    return describe


def _needed(size: int, percent: int) -> int:
    """The least overlap of a set of ``size`` with any set at the threshold."""
    return -(-size * percent // 100)


def _entries(width: int, percent: int, frequent: np.ndarray, rank: np.ndarray):
    """The blocks (shingles) that each set is entered in, once per slice."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in shingle_sets(batch.column("text"), width):
                out, keys, seen = [], [], set()
                for s in sets:
                    if not len(s) or (key := set_key(s)) in seen:
                        continue
                    seen.add(key)
                    take = len(s) - _needed(len(s), percent) + 1
                    if len(frequent):
                        at = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
                        s = s[np.argsort(np.where(frequent[at] == s, rank[at], 0), kind="stable")]
                    out.append(s[:take])
                    keys.append(np.full(take, key, np.int64))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out).view(np.int64)), pa.array(np.concatenate(keys))],
                                                     ["shingle", "key"])

    return entries


def count_vector(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each group, in one byte each if all counts fit."""
    counts = np.bincount((shingles % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
    return counts.astype(np.uint8 if counts.max() < 256 else np.uint32).tobytes()


def parities(shingles: np.ndarray) -> bytes:
    """Whether the count of each of many groups is odd; there are two to four groups a shingle."""
    groups = max(256, 1 << (2 * len(shingles)).bit_length())
    counts = np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def least_apart(x: np.ndarray, y: np.ndarray) -> int:
    """A lower bound on the shingles that only one of two sets holds, from their parities."""
    size = min(len(x), len(y))
    # Every group of the shorter list is a union of groups of the longer one.
    x, y = (np.bitwise_xor.reduce(v.reshape(-1, size), axis=0) for v in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def count_matrix(vectors: list[bytes]) -> np.ndarray:
    """The count vectors as rows of one matrix."""
    return np.stack([np.frombuffer(v, np.uint8 if len(v) == GROUPS else np.uint32) for v in vectors]).astype(np.uint32)


def _full_sets(width: int):
    """The sets of the texts that stand for their class, once per task."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys = batch.column("key").to_pylist()
            # A row that repeats gives its set once.
            new = [i for i, k in enumerate(keys) if not (k in seen or seen.add(k))]
            batch = batch.take(pa.array(new, pa.int64()))
            for first, sets in shingle_sets(batch.column("text"), width):
                yield pa.RecordBatch.from_arrays([batch.column("key")[first : first + len(sets)], pa.array([s.tobytes() for s in sets], pa.binary())],
                                                 ["key", "shingles"])

    return full


def _enough(overlap: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether an overlap reaches the threshold for sets of ``sizes`` in sum."""
    return 100 * overlap >= percent * (sizes - overlap)


class Node:
    """A tree node: its rows or children, upper corner and smallest set size."""

    def __init__(self, rows: np.ndarray, points: np.ndarray, sizes: np.ndarray) -> None:
        own = points[rows]
        self.rows, self.corner, self.least = rows, own.max(axis=0), int(sizes[rows].min())
        self.children: list[Node] = []
        if len(rows) > LEAF:
            spread = own.max(axis=0) - own.min(axis=0)
            order = rows[np.argsort(own[:, int(spread.argmax())], kind="stable")]
            self.children = [Node(part, points, sizes) for part in np.array_split(order, 2)]


def near_pairs(a: Node, b: Node, points: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of two nodes whose count vectors allow the threshold."""
    if not _enough(int(np.minimum(a.corner, b.corner).sum()), a.least + b.least, percent):
        return
    if a.children and (len(a.rows) >= len(b.rows) or not b.children):
        pairs = [(a.children[0], a.children[0]), (a.children[0], a.children[1]), (a.children[1], a.children[1])] if a is b else [(c, b) for c in a.children]
    elif b.children:
        pairs = [(a, c) for c in b.children]
    else:
        most = np.minimum(points[a.rows][:, None], points[b.rows][None]).sum(axis=2)
        i, j = np.nonzero(_enough(most.astype(np.int64), sizes[a.rows][:, None] + sizes[b.rows][None], percent))
        yield a.rows[i], b.rows[j]
        return
    for x, y in pairs:
        yield from near_pairs(x, y, points, sizes, percent)


def _search(percent: int):
    """Candidate pairs of different groups in every block of a partition."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        current = None

        def pairs() -> Iterator[pa.RecordBatch]:
            block = pa.Table.from_batches(held)
            keys, group = block.column("key").to_numpy(), block.column("group").to_numpy()
            if (group == group[0]).all():
                return
            part, sizes = block.column("part").to_numpy(), block.column("size").to_numpy()
            points = count_matrix(block.column("counts").to_pylist())
            left = Node(np.flatnonzero(part == part.min()), points, sizes)
            right = Node(np.flatnonzero(part == part.max()), points, sizes) if part.min() != part.max() else left
            if current[1] != current[2] and left is right:
                return  # only one of the two parts has rows here
            for i, j in near_pairs(left, right, points, sizes, percent):
                apart = group[i] != group[j]
                a, b = keys[i[apart]], keys[j[apart]]
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

        for batch in batches:
            blocks = list(zip(*(batch.column(c).to_pylist() for c in ("shingle", "first", "second")), strict=True))
            cuts = [0] + [i for i in range(1, len(blocks)) if blocks[i] != blocks[i - 1]] + [len(blocks)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a == b:
                    continue
                if held and blocks[a] != current:
                    yield from pairs()
                    held = []
                current = blocks[a]
                held.append(batch.slice(a, b - a))
        if held:
            yield from pairs()

    return search


def _verify(percent: int):
    """Keep the pairs whose full sets reach the threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.zeros(len(batch), bool)
            for i, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"), strict=True)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                short, long = (x, y) if len(x) < len(y) else (y, x)
                at = np.minimum(np.searchsorted(long, short), len(long) - 1)
                good[i] = _enough(np.count_nonzero(long[at] == short), len(x) + len(y), percent)
            kept = batch.filter(pa.array(good))
            yield pa.RecordBatch.from_arrays([kept.column("a"), kept.column("b")], ["u", "v"])

    return verify


def _compatible(percent: int):
    """Keep the pairs whose parities allow the threshold."""

    def compatible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.array([least_apart(np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8))
                              for x, y in zip(batch.column("x"), batch.column("y"), strict=True)], np.int64)
            sizes = batch.column("sizes").to_numpy()
            yield batch.filter(pa.array(_enough((sizes - apart) // 2, sizes, percent))).select(["a", "b"])

    return compatible


def _with_both(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """The pairs (a, b) with the value (x, y) and size of either key."""
    x, y = (pairs.join(values.toDF(key, value, f"size_{value}"), key) for key, value in (("a", "x"), ("b", "y")))
    return x.join(y, ["a", "b"]).select("a", "b", "x", "y", (F.col("size_x") + F.col("size_y")).alias("sizes"))


def _linked(pairs: DataFrame, documents: DataFrame, described: DataFrame, classes: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs (a, b) of classes that reach the threshold, as edges (u, v)."""
    # Pairs and keys are written first, so that Spark knows their size and can send few of them to the texts.
    ends_of = lambda df: df.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    pairs = materialize(pairs, "ngram-pairs")
    ends = materialize(ends_of(pairs), "ngram-ends")
    bits = materialize(described.join(ends, "key", "left_semi").select("key", "parities", "n_shingles").dropDuplicates(["key"]), "ngram-parities")
    pairs = materialize(_with_both(pairs, bits).mapInArrow(_compatible(percent), "a long, b long"), "ngram-compatible")
    rows = materialize(classes.join(ends_of(pairs), "key").select("key", "row"), "ngram-rows")
    sets = materialize(documents.join(rows, "row").select("key", "text").mapInArrow(_full_sets(width), "key long, shingles binary"), "ngram-full-sets")
    return materialize(_with_both(pairs, sets.withColumn("size", F.octet_length("shingles"))).mapInArrow(_verify(percent), "u long, v long"), "ngram-links")


def _shared(entries: DataFrame) -> DataFrame:
    """The distinct entries (shingle, key) of blocks that several classes are in."""
    # Hardly any two entries are in one block.  So they are dealt by block first, once
    # for the search and the join, instead of being counted before each is sent.
    dealt = entries.repartition("shingle")
    several = dealt.groupBy("shingle").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a != b").select("shingle")
    return dealt.join(several, "shingle").distinct()


def _merged(shared: DataFrame) -> DataFrame:
    """The entries (shingle, key) of one of all blocks with the same classes; ``alike`` is their number.

    Shingles that follow each other are often in the same texts.  Their blocks would
    be searched alike, so one stands for all.
    """
    dealt = shared.where("shingle IS NOT NULL").repartition("shingle")
    # Halves of hashes are added, as whole ones would overflow.
    mixed = F.xxhash64("key")
    members = dealt.groupBy("shingle").agg(
        F.min("key").alias("least"), F.max("key").alias("most"), F.count("*").alias("n"),
        F.sum(mixed.bitwiseAND(0xFFFFFFFF)).alias("low"), F.sum(F.shiftrightunsigned(mixed, 32)).alias("high"))
    kept = members.groupBy("least", F.xxhash64("most", "n", "low", "high").alias("others")).agg(
        F.min("shingle").alias("shingle"), F.count("*").alias("alike"))
    return dealt.join(kept.select("shingle", "alike"), "shingle")


def similar_texts(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Group texts whose shingle sets overlap by ``percent`` of their union.

    ``documents`` holds doc_id (whole number) and text.  Result, one row per
    input row: doc_id, n_shingles (size of its set) and component_id, the
    smallest doc_id reachable over links, its own included.

    A null, empty or blank text has no shingles and links with nothing.
    Repeated rows are linked like other equal texts.  A null doc_id never is a
    component's id unless all of its rows lack one.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    spark: SparkSession = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # Names a row even if ids are missing or repeat.
    documents = documents.withColumn("row", F.xxhash64("doc_id", "text"))
    described = materialize(documents.mapInArrow(
        _describe(width), "doc_id long, row long, n_shingles long, key long, counts binary, parities binary, frequent array<struct<shingle: long, n: long>>"), "ngram-sets")
    top = (described.select(F.explode("frequent").alias("f")).groupBy("f.shingle").agg(F.sum("f.n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(FREQUENT).collect())
    frequent = np.array([r["shingle"] for r in top], np.int64).view(np.uint64)
    by_value = np.argsort(frequent)
    # The most frequent shingle comes last.
    rank = (len(frequent) - np.arange(len(frequent)))[by_value]
    entries = materialize(documents.mapInArrow(_entries(width, percent, frequent[by_value], rank), "shingle long, key long"), "ngram-entries")

    shared = materialize(_merged(materialize(_shared(entries), "ngram-shared")), "ngram-merged")
    classes = materialize(described.where("key IS NOT NULL").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.min("row").alias("row"), F.max("n_shingles").alias("size")), "ngram-classes")

    # Copies of one text resemble it more than each other.  Few of its shingles
    # are its own, so compare each class with the one it meets that shares the
    # largest part, among those of a size that can reach the threshold.
    blocks_of = shared.groupBy("key").agg(F.sum("alike").alias("blocks")).join(classes.select("key", "size"), "key")
    ranked = shared.join(blocks_of, "key").select("shingle", F.struct((F.col("blocks") / F.col("size")).alias("share"), "key", "size").alias("own"))
    first = ranked.groupBy("shingle").agg(F.max("own").alias("pivot"))
    fits = 100 * F.least("own.size", "pivot.size") >= percent * F.greatest("own.size", "pivot.size")
    pivots = ranked.join(first, "shingle").where(fits).groupBy(F.col("own.key").alias("b")).agg(F.max("pivot").getField("key").alias("a"))
    links = _linked(pivots.where("a != b"), documents, described, classes, percent, width)
    # Every class is linked to one other at most, which ranks higher.  Follow
    # four such links; classes that then meet need no comparison.
    group = links.select(F.col("v").alias("key"), F.col("u").alias("group"))
    for _ in range(2):
        further = group.select(F.col("key").alias("group"), F.col("group").alias("next"))
        group = materialize(group.join(further, "group", "left").select("key", F.coalesce("next", "group").alias("group")), "ngram-groups")
    placed = shared.join(group, "key", "left").select("shingle", "key", F.coalesce("group", "key").alias("group"))
    open_blocks = (placed.groupBy("shingle").agg(F.min("group").alias("a"), F.max("group").alias("b"),
                                                 F.ceil(F.count("*") / F.lit(PART_ROWS)).cast("int").alias("parts"))
                   .where("a != b").select("shingle", "parts"))
    rows = materialize(placed.join(open_blocks, "shingle"), "ngram-open")
    vectors = (described.join(rows.select("key").distinct(), "key", "left_semi")
               .select("key", F.col("n_shingles").alias("size"), "counts").dropDuplicates(["key"]))
    rows = (rows.withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("shingle", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"), "part", "key", "group")
            .join(vectors, "key"))
    blocks = ["shingle", "first", "second"]
    candidates = (rows.repartition(*blocks).sortWithinPartitions(*blocks).mapInArrow(_search(percent), "a long, b long").distinct())
    component = connected_components(group.union(_linked(candidates, documents, described, classes, percent, width)).toDF("u", "v"))

    grouped = (classes.join(component.withColumnRenamed("node", "key"), "key", "left")
               .select("key", "doc_id", F.coalesce("component", "key").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_class = grouped.join(smallest, "component").select("key", "component_id")
    # Texts without shingles stay out of the join: their key is null.
    blank = described.where("key IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return described.join(by_class, "key").select("doc_id", "n_shingles", "component_id").union(blank)
