"""Ranked search against the score formula applied to every document."""

import math
import random
import re
from collections import Counter

import pytest

from nestforge.llm import lexical_search, queries

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(CAPITALS))


def ranked(documents, items, k=10):
    held = [(i, Counter(terms(t))) for i, t in documents]
    n = sum(1 for _, c in held if c)
    every = sum(sum(c.values()) for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        found = []
        for i, c in held:
            if c:
                length = 25 + 75 * sum(c.values()) * n // every
                score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                            for t in terms(text) if c[t])
                found += [(-score, i)] * (score > 0)
        out += [(item, place + 1, i, -score) for place, (score, i) in enumerate(sorted(found)[:k])]
    return out


def made_up(rng):
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "naïve", "x_y", "3D"]
    documents = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 60)))) for i in range(150)]
    documents += [(200, None), (201, ""), (202, " .,\n"), (203, documents[0][1]), (204, documents[0][1]), (205, "w1 " * 5000)]
    shared = " ".join(words[:12])
    items = [(i, f"{shared}. {' '.join(rng.choices(words, k=8))}") for i in range(20)] + [(30, "w1 w1 w1 w2"), (31, "nowhere"), (32, "")]
    return documents, items


@pytest.mark.parametrize("plan_chars, piece", [(1 << 20, 1 << 20), (100, 16)])
def test_ranks_equal_the_formula(spark, monkeypatch, plan_chars, piece):
    monkeypatch.setattr(lexical_search, "PLAN_CHARS", plan_chars)
    monkeypatch.setattr(lexical_search, "PIECE_BYTES", piece)
    documents, items = made_up(random.Random(1))
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in documents] + [(None, "w1", 1, 2)], "doc_id long, text string, rank int, score int")
    asked = spark.createDataFrame([(i, t, 1) for i, t in items] + [(5, None, 1), (None, "w1", 1)], "item_id long, text string, doc_id int")
    got = lexical_search.search(table.repartition(5), asked).orderBy("item_id", "rank").collect()
    assert [tuple(r) for r in got] == ranked(documents, items)


def test_empty_tables_find_nothing(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(documents.limit(0), items).count() == 0
    assert lexical_search.search(documents, items.limit(0)).count() == 0


def test_queries_share_sums():
    _, items = made_up(random.Random(2))
    plan = lexical_search.shared_plan(items)
    assert plan.levels and len(plan.nodes) < sum(len(set(terms(t))) for _, t in items)
    # Every query's nodes unfold to its own terms again.
    below, names = [Counter([t]) for t in plan.terms], len(plan.terms)
    for left, right in plan.levels:
        below += [below[a] + below[b] for a, b in zip(left, right)]
    ends = [*plan.starts[1:], len(plan.nodes)]
    for query, start, end in zip(plan.queries, plan.starts, ends):
        held = Counter()
        for node, times in zip(plan.nodes[start:end], plan.times[start:end]):
            held.update({t: n * int(times) for t, n in below[node].items()})
        assert held == Counter(t.encode() for t in terms(dict(items)[query]))
    assert plan.size == len(below) > names


def test_whole_tables_of_a_folder(spark, scratch):
    documents, items = made_up(random.Random(3))
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = queries.benchmark_matches(spark, scratch)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert [tuple(r) for r in got.orderBy("item_id", "rank").collect()] == ranked(documents, items)
