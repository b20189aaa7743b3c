"""Rank all documents for many text queries at once, sharing work between them.

Queries of one set have many terms in common.  A plan is made for the whole
set first: pairs of terms that several queries hold become a shared node,
pairs of such nodes become larger ones, and what is left of a query is a short
list of nodes.  For every document each node's sum is then worked out once,
from the two nodes below it, and serves all queries above it.

A document's score for a query is the sum of ``term_weight * saturation`` over
the query's terms, repeats included, in whole numbers::

    term_weight = floor(1000 * ln((2 * documents + 2) / (2 * holding + 1)))
    saturation  = 10**9 * count // (1000 * count + 8 * length)
    length      = 25 + 75 * terms * documents // all_terms

``documents`` counts those with a term, ``holding`` those with this term,
``count`` is the term's number in the document, ``terms`` the document's
number of terms and ``all_terms`` that of all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestforge.llm.common import materialize

#: Characters of query text that one plan covers.  Larger query sets take
#: several plans, each of them run over all documents.
PLAN_CHARS = 1 << 20
#: Documents are scored together in blocks of about this many accumulators.
BLOCK_SUMS = 1 << 21
#: A long text is split into terms in pieces of about this many bytes.
PIECE_BYTES = 1 << 20

_SPACE = ord(" ")
#: Terms are runs of ASCII letters and digits and of all non-ASCII characters.
#: Those are the bytes from 0x80 on, so terms can be cut from UTF-8 as it is.
_TERM_BYTES = bytes(
    ord(chr(b).lower()) if b < 0x80 and chr(b).isalnum() else b if b >= 0x80 else _SPACE for b in range(256))


def terms_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, A-Z in lower case, as lists that follow each other."""
    data = (text or b"").translate(_TERM_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


class Plan(NamedTuple):
    """How a set of queries is evaluated.

    The first ``len(terms)`` accumulators belong to the terms.  Every level
    appends some, each the sum of the two that ``left`` and ``right`` name.
    Query ``i`` is the sum of the accumulators ``nodes[starts[i]:starts[i + 1]]``,
    each multiplied by its entry in ``times``.
    """

    queries: np.ndarray
    terms: dict[bytes, int]
    levels: list[tuple[np.ndarray, np.ndarray]]
    nodes: np.ndarray
    times: np.ndarray
    starts: np.ndarray

    @property
    def size(self) -> int:
        return len(self.terms) + sum(len(left) for left, _ in self.levels)


def shared_plan(queries: list[tuple[int, str]]) -> Plan | None:
    """Mine the term sets that queries (id, text) share; None if no query has a term."""
    held = [(i, Counter(t for part in terms_of(text.encode()) for t in part)) for i, text in queries]
    held = [(i, counts) for i, counts in held if counts]
    if not held:
        return None
    terms = {t: k for k, t in enumerate(sorted({t for _, counts in held for t in counts}))}
    sets = [{terms[t] for t in counts} for _, counts in held]
    levels, size = [], len(terms)
    while pairs := _shared_pairs(sets):
        joined = {a: (b, size + k) for k, (a, b) in enumerate(pairs)}
        for nodes in sets:
            for a in [n for n in nodes if n in joined and joined[n][0] in nodes]:
                nodes -= {a, joined[a][0]}
                nodes.add(joined[a][1])
        levels.append((np.array([a for a, _ in pairs]), np.array([b for _, b in pairs])))
        size += len(pairs)
    uses = []
    for q, (nodes, (_, counts)) in enumerate(zip(sets, held)):
        uses += [(q, n, 1) for n in sorted(nodes)]
        # The sets hold every term once; repetitions in a query are added to them.
        uses += [(q, terms[t], n - 1) for t, n in counts.items() if n > 1]
    owner, nodes, times = np.array(uses, np.int64).T
    return Plan(np.array([i for i, _ in held], np.int64), terms, levels, nodes, times, np.searchsorted(owner, np.arange(len(held))))


def _shared_pairs(sets: list[set[int]]) -> list[tuple[int, int]]:
    """Disjoint pairs of nodes that two sets or more hold, the most shared first."""
    uses = Counter(node for nodes in sets for node in nodes)
    found = Counter()
    for nodes in sets:
        # Nodes used about as often are the likeliest to be shared together.
        common = sorted((n for n in nodes if uses[n] > 1), key=lambda n: (-uses[n], n))
        found.update((min(p), max(p)) for p in zip(common, common[1:]))
    taken, pairs = set(), []
    for (a, b), n in sorted(found.items(), key=lambda x: (-x[1], x[0])):
        if n > 1 and not {a, b} & taken:
            taken |= {a, b}
            pairs.append((a, b))
    return pairs


def _postings(terms: dict[bytes, int]):
    """Per document: its number of terms, and the plan's terms in it with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch.column("text").cast(pa.large_binary()):
                held, size = Counter(), 0
                for part in terms_of(text.as_py()):
                    size += len(part)
                    held.update(part)
                own = [(terms[t], n) for t, n in held.items() if t in terms]
                sizes.append(size)
                found.append(np.array([t for t, _ in own], np.int32).tobytes())
                counts.append(np.array([n for _, n in own], np.int32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.binary()), pa.array(counts, pa.binary())],
                ["doc_id", "size", "terms", "counts"])

    return count


def _holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a partition hold each term."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        own = np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=len(total))
        own[: len(total)] += total
        total = own
    kept = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(total[kept])], ["term", "holding"])


def _scores(batch: pa.RecordBatch, plan: Plan, weights: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """Scores of a block of documents: one row per query, one column per document."""
    own = batch.column("terms").to_pylist()
    at, terms = np.repeat(np.arange(len(own)), [len(x) // 4 for x in own]), np.frombuffer(b"".join(own), np.int32)
    counts = np.frombuffer(b"".join(batch.column("counts").to_pylist()), np.int32).astype(np.int64)
    length = 25 + 75 * batch.column("size").to_numpy() * documents // all_terms
    sums = np.zeros((plan.size, len(own)), np.int64)
    sums[terms, at] = weights[terms] * (10**9 * counts // (1000 * counts + 8 * length[at]))
    size = len(plan.terms)
    for left, right in plan.levels:
        np.add(sums[left], sums[right], out=sums[size : size + len(left)])
        size += len(left)
    return np.add.reduceat(sums[plan.nodes] * plan.times[:, None], plan.starts, axis=0)


def _best(plan: Plan, weights: np.ndarray, documents: int, all_terms: int, k: int):
    """The ``k`` best documents of a partition per query."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 3
        floor = np.ones(len(plan.queries), np.int64)
        rows = max(1, BLOCK_SUMS // (plan.size + len(plan.nodes)))
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                block = batch.slice(start, rows)
                scores = _scores(block, plan, weights, documents, all_terms)
                q, d = np.nonzero(scores >= floor[:, None])
                if not len(q):
                    continue
                found = (q, block.column("doc_id").to_numpy()[d], scores[q, d])
                q, doc, score = (np.concatenate(x) for x in zip(kept, found))
                order = np.lexsort((doc, -score, q))
                q, doc, score = q[order], doc[order], score[order]
                place = np.arange(len(q)) - np.searchsorted(q, q)
                kept = [x[place < k] for x in (q, doc, score)]
                floor[q[place == k - 1]] = score[place == k - 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array(plan.queries[kept[0]]), pa.array(kept[1]), pa.array(kept[2])], ["item_id", "doc_id", "score"])

    return best


def _plans(items: DataFrame) -> Iterator[Plan]:
    """Plans over all items, each for a bounded part of their texts."""
    held, size = [], 0
    for row in items.orderBy("item_id").toLocalIterator():
        held.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= PLAN_CHARS:
            yield shared_plan(held)
            held, size = [], 0
    yield shared_plan(held)


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (doc_id, text) with the highest scores for every item
    (item_id, text).

    Result: item_id, rank (from 1), doc_id, score.  Only scores above 0 count;
    ties go to the smaller doc_id.  Items with fewer such documents return all.

    A null or empty text has no term: such a document is never found and such
    an item finds nothing.  Rows without an id take no part.  Repeated document
    rows each count.  If several item rows share an id, the smallest text is
    the item's.  Other columns are ignored; empty inputs give an empty result.
    """
    spark = documents.sparkSession
    items = (items.where("item_id IS NOT NULL AND text IS NOT NULL").groupBy(F.col("item_id").cast("long").alias("item_id"))
             .agg(F.min("text").alias("text")))
    documents = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for plan in _plans(items):
        if plan is None:
            continue
        stored = materialize(
            documents.mapInArrow(_postings(plan.terms), "doc_id long, size long, terms binary, counts binary"), "postings")
        total = stored.agg(F.count(F.when(F.col("size") > 0, 1)).alias("n"), F.sum("size").alias("terms")).first()
        if not total["terms"]:
            break
        holding = (stored.select("terms").mapInArrow(_holding, "term long, holding long")
                   .groupBy("term").agg(F.sum("holding").alias("holding")).collect())
        weights = np.zeros(len(plan.terms), np.int64)
        for r in holding:
            weights[r["term"]] = math.floor(1000 * math.log((2 * total["n"] + 2) / (2 * r["holding"] + 1)))
        found = found.unionByName(
            stored.where("length(terms) > 0").mapInArrow(_best(plan, weights, total["n"], total["terms"], k), found.schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
