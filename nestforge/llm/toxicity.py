"""Score texts by their nearest labelled examples.

Texts and examples are TF-IDF vectors over the words of the examples.  A word
weighs the more, the more unevenly the toxic and the other examples share it, so
that a rare insult counts and common prose hardly does.  The nearest examples are
found exactly in an inverted index whose postings lie in blocks of examples: the
largest weight of every word in a block bounds what any of its examples can
reach, and blocks that cannot hold one of the nearest are never opened.  What the
most frequent words add is worked out for many texts at once beforehand, as a
product of matrices, which leaves only rare words to look up.  The nearest vote, weighted by their similarity, and are returned as evidence.  Votes
become probabilities by what they meant for examples that an index of the others
had not seen.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestforge.llm.common import materialize, opened
from nestforge.llm.letters import letter_runs
from nestforge.llm.quality import isotonic

#: Most labelled rows used of either label.  They are those with the smallest hashes of their ids.
MAX_EXAMPLES = 4096
#: Examples in a block of postings.
BLOCK = 256
#: Words, the most frequent ones, whose weights are also laid out for all examples.
COMMON = 512
#: Texts whose common words are compared with all examples together.
TEXTS = 64
NEIGHBOURS = 15
EVIDENCE = 3
#: Cosines this close to the least one wanted are looked at exactly.
SLACK = 1e-5
#: Weight of the background share among the votes.
DOUBT = 0.5
#: One example in so many is left out of the index that votes are calibrated with.
LEFT_OUT = 3
#: Votes are calibrated in steps of one part in so many.
STEPS = 100


def words_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """The words of each text, runs of letters in lower case, as 64-bit hashes."""
    for _, letters, starts in letter_runs(texts):
        places = np.arange(len(letters), dtype=np.int64)
        inside = letters > 0
        first = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        begin = np.zeros(len(letters), np.int64)
        begin[first] = first
        within = (places - np.maximum.accumulate(begin)).astype(np.uint64)
        key = (letters ^ within << np.uint64(21)) * np.uint64(0x9E3779B97F4A7C15)
        key = np.where(inside, (key ^ key >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9), 0)
        words = np.add.reduceat(key, first) if len(first) else key[:0]
        at = np.searchsorted(first, starts)
        for i in range(len(starts) - 1):
            yield words[at[i] : at[i + 1]]


class Model(NamedTuple):
    """Examples and their postings, term by term and within a term block by block."""

    terms: np.ndarray  # sorted word hashes
    factors: np.ndarray  # what a term's frequency in a text is multiplied by
    ids: np.ndarray  # the examples' doc_ids
    toxic: np.ndarray
    votes: np.ndarray  # how many labelled rows an example stands for
    postings: np.ndarray  # example numbers
    weights: np.ndarray
    entries: np.ndarray  # [term]: where its blocks begin, and at last their number
    blocks: np.ndarray  # [entry]: the block's number
    largest: np.ndarray  # [entry]: the term's largest weight in the block
    begins: np.ndarray  # [entry]: where its postings begin, and at last their number
    background: float  # share of toxic rows among those without any term
    calibrated: np.ndarray  # [step]: the toxic share of examples with such a vote


class StoredModel:
    """A :class:`Model` in the shared folder, with the same attributes.

    Tasks get its place only and read it there.  So a model of many megabytes
    never passes through Spark's driver.
    """

    def __init__(self, files: list[str]) -> None:
        self.files, self.loaded = files, None

    def __reduce__(self) -> tuple:
        return StoredModel, (self.files,)

    def __getattr__(self, name: str):
        if name not in Model._fields:
            raise AttributeError(name)
        return getattr(self.load(), name)

    def load(self) -> Model:
        if self.loaded is None:
            tables = [pq.read_table(path, filesystem=files) for files, path in map(opened, self.files)]
            found = [pickle.loads(model.as_buffer()) for table in tables for model in table.column("model")]
            self.loaded = found[0] if found else build_index([])
        return self.loaded


def _vector(words: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Term numbers and unit weights of a text's words."""
    keys, n = np.unique(words, return_counts=True)
    if not len(model.terms) or not len(keys):
        return np.zeros(0, np.int64), np.zeros(0)
    at = np.minimum(np.searchsorted(model.terms, keys), len(model.terms) - 1)
    known = model.terms[at] == keys
    found = at[known]
    weight = (1 + np.log(n[known])) * model.factors[found]
    length = np.sqrt((weight**2).sum())
    return (found, weight / length) if length else (found[:0], weight[:0])


def build_index(examples: list[tuple[int, int, float, np.ndarray, np.ndarray]], background: float = 0.0) -> Model:
    """Index examples given as (doc_id, toxic, votes, distinct words, how often each occurs)."""
    n = len(examples)
    ids, toxic = (np.array([e[i] for e in examples], np.int64) for i in (0, 1))
    votes = np.array([e[2] for e in examples], float)
    example = np.repeat(np.arange(n, dtype=np.int32), [len(e[3]) for e in examples])
    terms, term = np.unique(np.concatenate([np.zeros(0, np.uint64), *(e[3] for e in examples)]), return_inverse=True)
    term = term.astype(np.int32)
    having = np.bincount(term, minlength=len(terms))
    one = np.bincount(term[toxic[example] == 1], minlength=len(terms))
    # How much likelier a term is under one label than under the other, as a logarithm;
    # two examples of the usual mix are added, so that a rare term is never certain.
    share = toxic.mean() if n else 0.5
    share = min(max(share, 0.001), 0.999)
    lean = np.log((one + 2 * share) / share) - np.log((having - one + 2 * (1 - share)) / (1 - share))
    factors = (np.log((n + 1) / (having + 1)) + 1) * lean**2
    weight = np.concatenate([np.zeros(0), *(e[4] for e in examples)])
    weight = (1 + np.log(weight, out=weight)) * factors[term]
    length = np.sqrt(np.bincount(example, weight**2, minlength=n))
    weight = (weight / np.maximum(length, 1e-300)[example]).astype(np.float32)
    # Examples that share their heaviest term are neighbours, so that blocks differ in what they hold.
    by_weight = np.lexsort((-weight, example))
    heaviest = term[by_weight[np.searchsorted(example, np.arange(n))]] if n else toxic
    order = np.lexsort((ids, heaviest, toxic))
    place = np.empty(n, np.int32)
    place[order] = np.arange(n)
    example = place[example]
    del by_weight
    by_term = np.lexsort((example, term))
    term, example, weight = term[by_term], example[by_term], weight[by_term]
    del by_term
    block = example // BLOCK
    new = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
    return Model(terms, factors.astype(np.float32), ids[order], toxic[order], votes[order], example, weight,
                 np.searchsorted(term[new], np.arange(len(terms) + 1)), block[new],
                 np.maximum.reduceat(weight, new) if len(new) else weight, np.append(new, len(term)).astype(np.int32), background,
                 np.linspace(0, 1, STEPS + 1))


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` to before its ``last``, one range after another."""
    size = last - first
    return np.repeat(last - np.cumsum(size), size) + np.arange(size.sum())


class Common(NamedTuple):
    """The most frequent terms' weights in every example, laid out as a matrix."""

    rows: np.ndarray  # [term]: its row, or -1
    weights: np.ndarray  # [row, example]


def common_terms(model: Model) -> Common:
    having = np.diff(model.begins[model.entries])
    chosen = np.argsort(-having, kind="stable")[:COMMON]
    rows, weights = np.full(len(model.terms), -1), np.zeros((len(chosen), len(model.ids)), np.float32)
    rows[chosen] = np.arange(len(chosen))
    at = _ranges(model.begins[model.entries[chosen]], model.begins[model.entries[chosen + 1]])
    weights[np.repeat(np.arange(len(chosen)), having[chosen]), model.postings[at]] = model.weights[at]
    return Common(rows, weights)


def nearest(
    model: Model, terms: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS, common: tuple[Common, np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` examples with the highest cosine, and these cosines.

    Ties go to the example that comes first; those without a common term are
    left out.  ``common`` has the common terms and what they add to each
    example's cosine, if that is known already.
    """
    shared, own_shared = terms[:0], weights[:0]
    scores, blocks_of_all = np.zeros(len(model.ids)), -(-len(model.ids) // BLOCK)
    reach = np.zeros(blocks_of_all)
    if common is not None and len(model.ids):
        rows = common[0].rows[terms]
        shared, own_shared = rows[rows >= 0], weights[rows >= 0]
        terms, weights = terms[rows < 0], weights[rows < 0]
        scores += common[1]
        reach = np.maximum.reduceat(scores, np.arange(0, len(scores), BLOCK))
    first, last = model.entries[terms], model.entries[terms + 1]
    entries, own = _ranges(first, last), np.repeat(weights, last - first)
    blocks = model.blocks[entries]
    reach = reach + np.bincount(blocks, own * model.largest[entries], minlength=blocks_of_all)
    opened, floor = np.zeros(len(reach), bool), 0.0
    # The most promising blocks set a floor; then all that can reach it are opened.
    best = np.argsort(-reach)[: 2 * -(-k // BLOCK)]
    for now in (np.isin(np.arange(len(reach)), best), None):
        now = (reach >= floor - SLACK) & ~opened if now is None else now
        opened |= now
        taken = now[blocks]
        begin, end = model.begins[entries[taken]], model.begins[entries[taken] + 1]
        at = _ranges(begin, end)
        scores += np.bincount(model.postings[at], np.repeat(own[taken], end - begin) * model.weights[at], minlength=len(scores))
        floor = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) > k else 0.0
    found = np.flatnonzero((scores >= floor - SLACK) & (scores > 0))
    near = scores[found]
    if len(shared):
        # The product of matrices is in single precision; the few examples found get exact sums.
        near = near - common[1][found] + own_shared @ common[0].weights[np.ix_(shared, found)].astype(float)
    best = np.lexsort((found, -near.round(6)))[:k]
    return found[best], near[best]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each example and how often each occurs, as little-endian numbers."""
    for batch in batches:
        found = [np.unique(words, return_counts=True) for words in words_of(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("toxic"), pa.array([f[0].astype("<u8").tobytes() for f in found], pa.binary()),
             pa.array([f[1].astype("<u4").tobytes() for f in found], pa.binary())], ["doc_id", "toxic", "words", "n"])


def _left_out(doc_id: int) -> bool:
    return (doc_id * 0x9E3779B97F4A7C15 % 2**64 >> 32) % LEFT_OUT == 0


def _model_of(rows: list[dict], totals: dict[int, int]) -> Model:
    """The index of examples (doc_id, toxic, words, n), which stand for ``totals`` labelled rows."""
    used = {t: sum(r["toxic"] == t for r in rows) for t in (0, 1)}
    if not all(used.values()):
        return build_index([], float(used[1] > 0))
    share = {t: totals[t] / used[t] for t in used}
    blank = {t: share[t] * sum(r["toxic"] == t and not r["words"] for r in rows) for t in used}
    return build_index(
        [(r["doc_id"], r["toxic"], share[r["toxic"]], np.frombuffer(r["words"], "<u8"), np.frombuffer(r["n"], "<u4"))
         for r in rows if r["words"]], blank[1] / sum(blank.values()) if any(blank.values()) else 0.0)


def _calibrated(rows: list[dict], totals: dict[int, int]) -> np.ndarray | None:
    """What share of examples is toxic by their votes in an index without them."""
    model = _model_of([r for r in rows if not _left_out(r["doc_id"])], totals)
    unseen = [r for r in rows if r["words"] and _left_out(r["doc_id"])]
    if not len(model.ids) or not unseen:
        return None
    toxic, n = np.zeros(STEPS + 1), np.zeros(STEPS + 1)
    own = {t: model.votes[model.toxic == t].max(initial=0) for t in (0, 1)}
    texts = (np.repeat(np.frombuffer(r["words"], "<u8"), np.frombuffer(r["n"], "<u4")) for r in unseen)
    for r, (share, _) in zip(unseen, votes_of(model, texts), strict=True):
        step = round(STEPS * share)
        n[step] += own[r["toxic"]]
        toxic[step] += own[r["toxic"]] * r["toxic"]
    return isotonic(toxic, n) if n.any() else None


def _indexed(totals: dict[int, int]):
    """Index and calibrate all examples in one task; returns the model pickled."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r for batch in batches for r in batch.to_pylist()), key=lambda r: r["doc_id"])
        # One after the other, as each builds an index.
        shares = _calibrated(rows, totals)
        model = _model_of(rows, totals)
        del rows
        if shares is not None:
            model = model._replace(calibrated=shares)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    return index


def learn(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> StoredModel:
    """Learn from ``documents`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    At most ``max_examples`` labelled rows of either label are used.  Null ids
    and labels are ignored, and a document that repeats counts once.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = [labels.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples) for t in (0, 1)]
    # Two bounded samples: small enough for every task whatever the table's size.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").dropDuplicates(["doc_id"])
    sample = sample.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic", "text")
    examples = materialize(sample.mapInArrow(_counted, "doc_id long, toxic int, words binary, n binary"), "examples")
    # The index of the bounded sample is built by one task.
    return StoredModel(materialize(examples.repartition(1).mapInArrow(_indexed(totals), "model binary"), "toxicity-model").inputFiles())


def vote(
    model: Model, terms: np.ndarray, weights: np.ndarray, common: tuple[Common, np.ndarray] | None = None
) -> tuple[float, list[dict]]:
    """The toxic share of the nearest examples' votes, and the nearest of them."""
    found, near = nearest(model, terms, weights, common=common) if len(terms) else (np.zeros(0, np.int64), np.zeros(0))
    if not len(found):
        return model.background, []
    # The nearer, the heavier; if all are far, the background share counts most.
    strength = model.votes[found] * near**2 / (1.05 - near)
    score = float(((strength * model.toxic[found]).sum() + DOUBT * model.background) / (strength.sum() + DOUBT))
    evidence = [{"doc_id": int(model.ids[i]), "toxic": int(model.toxic[i]), "similarity": float(s)}
                for i, s in zip(found[:EVIDENCE], near[:EVIDENCE], strict=True)]
    return score, evidence


def votes_of(model: Model, texts: Iterable[np.ndarray]) -> Iterator[tuple[float, list[dict]]]:
    """What :func:`vote` gives for each text's words."""
    common, vectors = common_terms(model), (_vector(words, model) for words in texts)
    while some := list(islice(vectors, TEXTS)):
        own = np.zeros((len(some), len(common.weights)), np.float32)
        for i, (terms, weights) in enumerate(some):
            rows = common.rows[terms]
            own[i, rows[rows >= 0]] = weights[rows >= 0]
        for (terms, weights), added in zip(some, own @ common.weights, strict=True):
            yield vote(model, terms, weights, (common, added))


def toxicity_of(text: str, model: StoredModel) -> Column:
    """A struct (score, evidence) for the text column ``text``.

    ``score`` runs from 0 to 1 and is about the toxic share of texts with such
    votes; ``evidence`` lists the nearest examples.  A text without any term, also
    a null or empty one, has the share of toxic rows among the labelled rows
    without any term as its vote, and no evidence.
    """
    evidence = pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.int32()), ("similarity", pa.float64())]))

    @F.arrow_udf("score double, evidence array<struct<doc_id: long, toxic: int, similarity: double>>")
    def score(texts: pa.Array) -> pa.Array:
        votes = list(votes_of(model.load(), words_of(texts)))
        raw = np.array([v[0] for v in votes], float)
        return pa.StructArray.from_arrays(
            [pa.array(np.interp(raw * STEPS, np.arange(STEPS + 1), model.calibrated)), pa.array([v[1] for v in votes], evidence)],
            ["score", "evidence"])

    return score.asNondeterministic()(F.col(text))
