"""Score the quality of texts by their statistics.

A text becomes a short list of statistics: how its characters are made up, how
long its words and lines are, and how much of it repeats.  Random Fourier
features of these approximate a Gaussian kernel, so a linear fit on them
follows curved borders between good and bad texts.  The fit needs only sums
over the labelled rows, which every partition works out for itself.  Scores are
then calibrated to shares of good texts by isotonic regression, on rows that the
calibrated fit has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestforge.llm.common import materialize

FEATURES = 384
#: Width of the kernel in standard deviations of a statistic.
WIDTH = 4.0
RIDGE = 1.0
FOLDS = 5
#: Raw scores from -0.5 to 1.5 are calibrated in steps of this size.
STEP = 0.002
#: A long text is read in pieces of this many bytes; a word cut by one counts as two.
PIECE_BYTES = 1 << 16

# Character classes, told by byte: upper case, lower case, digit, space, line
# break, sentence mark, other ASCII sign, first byte of another character.
CLASSES = b"Aa0 \n.#e"


def _class_of(b: int) -> int:
    c = chr(b)
    if b >= 0x80:
        return ord("e") if b >= 0xC0 else ord("_")
    if c.isalpha():
        return ord("A") if c.isupper() else ord("a")
    if c.isdigit():
        return ord("0")
    if c in "\n\r":
        return ord("\n")
    if c.isspace() or not c.isprintable():
        return ord(" ")
    return ord(".") if c in ".,;:?!'\"()-" else ord("#")


_CLASS_OF = bytes(_class_of(b) for b in range(256))


def statistics(text: bytes | None) -> list[float]:
    """The statistics of a whole UTF-8 text; a null counts as empty.

    Shares of the character classes; shares of words that end in a sentence
    mark, in another sign, or are in upper case; mean length of words and of
    lines; how many different words a stretch of text has; the shares of words
    that repeat the one before and of lines that repeat an earlier one; and the
    length of the text.
    """
    text = text or b""
    counts, ends, words, different, repeated = np.zeros(len(CLASSES)), np.zeros(3), 0, 0, 0
    for start in range(0, len(text), PIECE_BYTES):
        piece = text[start : start + PIECE_BYTES]
        classes = piece.translate(_CLASS_OF) + b" "
        counts += [classes.count(c) for c in CLASSES]
        counts[3] -= 1
        broken = classes.replace(b"\n", b" ")
        ends += [broken.count(b". "), broken.count(b"# "), broken.count(b" AA")]
        own = piece.split()
        words += len(own)
        different += len(set(own))
        repeated += sum(map(eq, own, own[1:]))
    lines = [line for line in text.split(b"\n") if line]
    total, words = max(counts.sum(), 1), max(words, 1)
    return [*(counts / total), *(ends / words), np.log1p(total / words), np.log1p(total / max(len(lines), 1)), different / words,
            repeated / words, 1 - len(set(lines)) / max(len(lines), 1), np.log1p(counts.sum())]


def statistics_of(text: str) -> Column:
    """The statistics of the text column ``text`` as an array of doubles."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts.cast(pa.large_binary())], pa.list_(pa.float64()))

    return measure(F.col(text))


class Kernel(NamedTuple):
    """Random Fourier features of statistics standardised by ``mean`` and ``spread``."""

    mean: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        # Statistics far outside those of the labelled rows count as far, not as infinitely far.
        scaled = np.clip((rows - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.waves + self.shifts) * np.sqrt(2 / len(self.shifts))
        return np.column_stack([waves, np.ones(len(rows))])


class Model(NamedTuple):
    """A fitted classifier: weights of the features, and the calibrated score of every raw step."""

    kernel: Kernel
    weights: np.ndarray
    calibrated: np.ndarray


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _steps(raw: np.ndarray) -> np.ndarray:
    return np.clip(np.round((raw + 0.5) / STEP), 0, round(2 / STEP)).astype(np.int64)


def _equations(kernel: Kernel):
    """A partition's normal equations: per fold the rows of the feature products' sum,
    each followed by the sum of that feature where the label is 1."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                x, labels = kernel.features(_rows(batch)), batch.column("label").to_numpy().astype(float)
                folds = batch.column("fold").to_numpy()
                for fold in np.unique(folds):
                    own = x[folds == fold]
                    total[fold] += own.T @ np.column_stack([own, labels[folds == fold]])
        fold, row = np.divmod(np.arange(FOLDS * (FEATURES + 1)), FEATURES + 1)
        sums = pa.array([r.tobytes() for r in total.reshape(len(row), -1)], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(fold), pa.array(row), sums], ["fold", "row", "sums"])

    return add


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the partitions' equations row by row."""
    total: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for r in batch.to_pylist():
            key, own = (r["fold"], r["row"]), np.frombuffer(r["sums"])
            total[key] = total[key] + own if key in total else own
    yield pa.RecordBatch.from_arrays(
        [pa.array([k[0] for k in total], pa.int64()), pa.array([k[1] for k in total], pa.int64()),
         pa.array([v.tobytes() for v in total.values()], pa.binary())], ["fold", "row", "sums"])


def _solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights fitted without each fold, and (as fold -1) with all of them."""
    total = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
    for batch in batches:
        for r in batch.to_pylist():
            total[r["fold"], r["row"]] = np.frombuffer(r["sums"])
    whole = total.sum(axis=0)
    fits = []
    for left_out in [*total, np.zeros_like(whole)]:
        equations = whole - left_out
        fits.append(np.linalg.solve(equations[:, :-1] + RIDGE * np.eye(FEATURES + 1), equations[:, -1]))
    yield pa.RecordBatch.from_arrays(
        [pa.array([*range(FOLDS), -1], pa.int64()), pa.array([w.tobytes() for w in fits], pa.binary())], ["fold", "weights"])


def isotonic(positive: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The rising sequence of shares closest to ``positive / count``, by squares.

    Entries without a count take values between those of their neighbours.
    """
    at = np.flatnonzero(count)
    blocks: list[list[float]] = []
    for i in at:
        blocks.append([positive[i], count[i], 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    shares = np.repeat([p / n for p, n, _ in blocks], [int(size) for _, _, size in blocks])
    return np.interp(np.arange(len(count)), at, shares)


def _counted(kernel: Kernel, weights: dict[int, np.ndarray]):
    """How many labelled rows of a partition, and how many with label 1, have each raw score."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((round(2 / STEP) + 1, 2), np.int64)
        for batch in batches:
            if batch.num_rows:
                x, folds = kernel.features(_rows(batch)), batch.column("fold").to_numpy()
                raw = np.einsum("ij,ij->i", x, np.stack([weights[f] for f in folds]))
                np.add.at(total, _steps(raw), np.column_stack([batch.column("label").to_numpy(), np.ones(len(raw), np.int64)]))
        kept = np.flatnonzero(total[:, 1])
        yield pa.RecordBatch.from_arrays([pa.array(kept), *(pa.array(c) for c in total[kept].T)], ["step", "positive", "rows"])

    return count


def learn(measured: DataFrame, labels: DataFrame, seed: int = 1) -> Model | None:
    """Fit a classifier on ``measured`` (doc_id, statistics) and ``labels``
    (doc_id, label 0 or 1), using every labelled row.

    Rows with a null id or label are left out.  Without any labelled row the
    result is None.
    """
    labels = labels.where("label IS NOT NULL").select("doc_id", F.col("label").cast("long").alias("label"))
    # Equal texts are equal in their statistics, so they share a fold.
    known = materialize(measured.select("doc_id", "statistics").join(labels, "doc_id").select(
        "statistics", "label", F.pmod(F.xxhash64("statistics"), F.lit(FOLDS)).alias("fold")), "labelled")
    each = known.select(F.posexplode("statistics")).groupBy("pos").agg(F.avg("col").alias("mean"), F.stddev_pop("col").alias("spread"))
    scale = each.orderBy("pos").collect()
    if not scale:
        return None
    draw = np.random.default_rng(seed)
    kernel = Kernel(np.array([r["mean"] for r in scale]), np.maximum([r["spread"] for r in scale], 1e-6),
                    draw.normal(size=(len(scale), FEATURES)) / WIDTH, draw.uniform(0, 2 * np.pi, FEATURES))
    equation = "fold long, row long, sums binary"
    summed = known.mapInArrow(_equations(kernel), equation).repartition("row").mapInArrow(_added, equation)
    fits = {r["fold"]: np.frombuffer(r["weights"]) for r in summed.repartition(1).mapInArrow(_solved, "fold long, weights binary").collect()}
    counted = (known.mapInArrow(_counted(kernel, fits), "step long, positive long, rows long")
               .groupBy("step").agg(F.sum("positive").alias("positive"), F.sum("rows").alias("rows")).collect())
    total = np.zeros((round(2 / STEP) + 1, 2))
    for r in counted:
        total[r["step"]] = r["positive"], r["rows"]
    return Model(kernel, fits[-1], isotonic(total[:, 0], total[:, 1]))


def quality_of(statistics: str, model: Model | None) -> Column:
    """The score, from 0 to 1, of the array column ``statistics``: the share of
    texts with label 1 among those like it.  Without a model it is 0.5."""

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        if model is None or not len(rows):
            return pa.array(np.full(len(rows), 0.5))
        values = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        return pa.array(model.calibrated[_steps(model.kernel.features(values) @ model.weights)])

    return score(F.col(statistics))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``documents`` (doc_id, text) after learning from
    ``labels`` (doc_id, label); returns doc_id and score.

    A null text counts as empty, and an empty text is scored like any other.
    Repeated rows each count and are each scored.  An empty table gives an
    empty result.  Other columns are ignored.
    """
    measured = materialize(documents.select("doc_id", statistics_of("text").alias("statistics")), "statistics")
    return measured.select("doc_id", quality_of("statistics", learn(measured, labels)).alias("score"))
