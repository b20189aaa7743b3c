"""Find secrets in texts through a trigram index.

Every rule is a regular expression.  From its structure follows a Boolean
query over trigrams that each matching text must contain.  The index lists,
for every trigram that some query names, the documents holding it; combining
these postings gives each rule's candidates, and only they are searched with
the expression.  A rule without mandatory trigrams searches all texts.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import re._constants as sre
import re._parser as parser
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most alternatives that a literal part of an expression is expanded to.
MAX_ALTERNATIVES = 8
#: Code points of the pieces that texts are cut from when secrets are replaced.
CHUNK = 1024


class Rule(NamedTuple):
    """``pattern`` must match, with ``group`` of ``least`` characters or more.

    Patterns use the syntax that Java and Python share.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
)


def _strings(nodes) -> set[str] | None:
    """All strings that ``nodes`` can match, or None if they are too many."""
    found = {""}
    for op, value in nodes:
        if op is sre.LITERAL:
            own: set[str] | None = {chr(value)}
        elif op is sre.IN and all(o is sre.LITERAL for o, _ in value):
            own = {chr(v) for _, v in value}
        elif op is sre.SUBPATTERN:
            own = _strings(value[3])
        elif op is sre.BRANCH:
            parts = [_strings(p) for p in value[1]]
            own = None if None in parts else set().union(*parts)
        elif op is sre.MAX_REPEAT and value[1] == 1:
            inner = _strings(value[2])
            own = None if inner is None else inner | ({""} if value[0] == 0 else set())
        elif op in (sre.AT, sre.ASSERT, sre.ASSERT_NOT):
            own = {""}
        else:
            own = None
        if own is None or len(found) * len(own) > MAX_ALTERNATIVES:
            return None
        found = {a + b for a, b in product(found, own)}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What a text matching ``pattern`` must contain, in lower case.

    The result is a conjunction of alternatives; each alternative is a set of
    trigrams that occur together.  An empty list demands nothing.
    """
    query: list[list[frozenset[str]]] = []

    def close(part: list) -> None:
        strings = _strings(part) or {""}
        if min(map(len, strings)) >= 3:
            query.append(sorted({frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in strings}, key=sorted))

    part: list = []
    for node in parser.parse(pattern):
        if _strings([*part, node]) is None:
            close(part)
            part = [] if _strings([node]) is None else [node]
        else:
            part.append(node)
    close(part)
    return query


def posting_lists(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The index: one row (trigram, doc_id) per named trigram in a text."""
    named = sorted({t for r in rules for options in trigram_query(r.pattern) for o in options for t in o})
    if not named:
        return documents.select(F.lit("").alias("trigram"), "doc_id").limit(0)
    lower = documents.select("doc_id", F.lower("text").alias("lower"))
    held = F.array_compact(F.array(*[F.when(F.col("lower").contains(t), F.lit(t)) for t in named]))
    return lower.select(F.explode(held).alias("trigram"), "doc_id")


def _satisfied(rule: Rule) -> Column:
    held = lambda option: F.size(F.array_except(F.array(*[F.lit(t) for t in sorted(option)]), F.col("trigrams"))) == 0
    every = F.lit(True)
    for options in trigram_query(rule.pattern):
        any_of = F.lit(False)
        for option in options:
            any_of = any_of | held(option)
        every = every & any_of
    return every


def _running(items: Column, total) -> Column:
    """``items`` with every one combined with all before it, by ``total(earlier, item)``.

    Each step doubles how far an item looks back, so the array is copied once
    a step instead of once an item.
    """
    def further(done: Column, back: Column) -> Column:
        return F.when(F.size(done) > back, F.transform(done, lambda x, i: F.when(i >= back, total(F.get(done, i - back), x)).otherwise(x))).otherwise(done)

    return F.aggregate(F.array(*[F.lit(1 << k) for k in range(31)]), items, further)


def _spans(rule: Rule, order: int) -> Column:
    """The rule's matches in ``text`` as (start, order, kind, end), left to right.

    The lengths of the matches and of the text between them give their places.
    """
    pattern, text = F.lit(rule.pattern), F.col("text")
    between, hits = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    kept = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else hits
    hit = F.arrays_zip(between.alias("between"), hits.alias("hit"), kept.alias("kept"))
    # The text after the last match has no match of its own.
    sizes = F.filter(F.transform(hit, lambda h: F.struct(
        (F.length(h["between"]) + F.length(h["hit"])).alias("end"), F.length(h["hit"]).alias("size"), F.length(h["kept"]).alias("kept"))),
        lambda h: h["size"].isNotNull())
    placed = _running(sizes, lambda before, h: F.struct((before["end"] + h["end"]).alias("end"), h["size"].alias("size"), h["kept"].alias("kept")))
    found = F.transform(F.filter(placed, lambda h: h["kept"] >= rule.least), lambda h: F.struct(
        (h["end"] - h["size"]).alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), h["end"].alias("end")))
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>"))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, column: str = "secrets") -> DataFrame:
    """Add the spans of all rules' matches to every row of ``documents``.

    ``documents`` holds doc_id and text; all its columns stay, except that an
    existing ``column`` is replaced.  The new column is an array of (start,
    order, kind, end) by start, then by the order of the rules.  Places count
    code points from 0, and ``end`` is exclusive.  Matches of one rule do not
    overlap.  A null or empty text has none.  Rows may share an id or lack one.
    """
    asked = [r for r in rules if trigram_query(r.pattern)]
    held = posting_lists(documents, rules).groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
    candidates = held.select(F.col("doc_id").alias("_candidate"), F.array_compact(
        F.array(*[F.when(_satisfied(r), F.lit(r.kind)) for r in asked])).alias("_kinds")).where(F.size("_kinds") > 0)
    joined = documents.drop(column).join(candidates, F.col("doc_id").eqNullSafe(F.col("_candidate")), "left")
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    parts = [F.when(F.array_contains("_kinds", r.kind), _spans(r, i)).otherwise(none) if r in asked else F.coalesce(_spans(r, i), none)
             for i, r in enumerate(rules)]
    return joined.withColumn(column, F.array_sort(F.concat(*parts))).drop("_candidate", "_kinds")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _part(chunks: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``, taken from its chunks, as a search from its beginning would take long."""
    first, last = F.floor(start / CHUNK).cast("int"), F.floor(end / CHUNK).cast("int")
    within = F.substring(F.get(chunks, first), start % CHUNK + 1, end - start)
    across = F.concat(F.substring(F.get(chunks, first), start % CHUNK + 1, F.lit(CHUNK)),
                      F.array_join(F.slice(chunks, first + 2, F.greatest(last - first - 1, F.lit(0))), ""),
                      F.substring(F.coalesce(F.get(chunks, last), F.lit("")), F.lit(1), end % CHUNK))
    return F.when(start >= end, "").when(first == last, within).otherwise(across)


def redacted(text: str, spans: str, mark: str = "[SECRET]") -> Column:
    """``text`` with every span of ``spans`` replaced by ``mark``.

    Spans that overlap are replaced once.  A text without spans, or a null
    one, stays as it is.
    """
    whole = F.col(text)
    # Every span, and the end of the text, with the place that the spans before it reach.
    end = F.struct(F.length(whole).alias("start"), F.length(whole).alias("end"))
    bounds = F.concat(F.transform(F.col(spans), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))), F.array(end))
    reach = _running(F.transform(bounds, lambda s: s["end"]), lambda before, e: F.greatest(before, e))
    steps = F.arrays_zip(bounds.alias("span"), F.concat(F.array(F.lit(0)), reach).alias("from"))
    chunks = F.regexp_extract_all(whole, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))

    def pieces(held: Column) -> Column:
        return F.transform(F.filter(held["steps"], lambda s: s["span"]["start"] >= s["from"]), lambda s: _part(held["chunks"], s["from"], s["span"]["start"]))

    # A transform over one item names the chunks, so that they are made once.
    parts = F.transform(F.array(F.struct(steps.alias("steps"), chunks.alias("chunks"))), pieces)
    return F.when(F.size(spans) > 0, F.array_join(F.get(parts, F.lit(0)), mark)).otherwise(whole)
