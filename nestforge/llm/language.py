"""Identify the language of texts by rank-order profiles of their n-grams.

A language's profile lists its most frequent character n-grams (one to three
letters, with word boundaries) in order.  A text gets the language whose
profile its own list is closest to, by the sum of how far each n-gram is out
of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestforge.llm.letters import letter_runs

PROFILE_SIZE = 400
UNKNOWN = "und"


def _ngrams(letters: np.ndarray) -> list[np.ndarray]:
    """Codes of the one-, two- and three-letter n-grams ending at each place;
    0 where there is none.  A boundary counts as a letter at either end."""
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    one = b
    two = np.where((b > 0) | (c > 0), (b + 1) << np.uint64(21) | c, 0)
    three = np.where(b > 0, (a + 1) << np.uint64(42) | b << np.uint64(21) | c, 0)
    return [one, two, three]


class Profiles(NamedTuple):
    """``ranks[language, i]`` is the place of n-gram ``codes[i]``, or the
    profile size if the language's profile lacks it."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for first, letters, starts in letter_runs(batch.column("text")):
            grams = _ngrams(letters)
            here = langs[first : first + len(starts) - 1]
            for lang in sorted(set(here)):
                parts = [g[starts[i] - 2 : starts[i + 1] - 2] for i in np.flatnonzero(here == lang) for g in grams]
                codes, n = np.unique(np.concatenate(parts), return_counts=True)
                keep = codes > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * int(keep.sum()), pa.string()), pa.array(codes[keep].astype(np.int64)), pa.array(n[keep])],
                    ["lang", "code", "n"])


def learn_profiles(documents: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of every non-null ``lang`` from all rows of ``documents``
    (text, lang).  Counting runs on Spark; ``size`` n-grams per language come
    back.  Ties in frequency go to the smaller code."""
    counted = (documents.where("lang IS NOT NULL AND text IS NOT NULL").select("text", F.col("lang").cast("string").alias("lang"))
               .mapInArrow(_counts, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    rows = counted.withColumn("place", place).where(F.col("place") <= size).select("lang", "code", "place").collect()
    languages = sorted({r["lang"] for r in rows})
    codes = np.array(sorted({r["code"] for r in rows}), np.uint64)
    ranks = np.full((len(languages), len(codes)), size, np.int64)
    for r in rows:
        ranks[languages.index(r["lang"]), np.searchsorted(codes, np.uint64(r["code"]))] = r["place"] - 1
    return Profiles(languages, codes, ranks)


def _identify(texts: pa.Array, profiles: Profiles, size: int) -> tuple[list[str], list[float]]:
    found, scores = [], []
    for _, letters, starts in letter_runs(texts):
        grams = _ngrams(letters)
        for i in range(len(starts) - 1):
            own = slice(starts[i] - 2, starts[i + 1] - 2)
            if not letters[starts[i] : starts[i + 1]].any() or not profiles.languages:
                found.append(UNKNOWN)
                scores.append(0.0)
                continue
            codes, n = np.unique(np.concatenate([g[own] for g in grams]), return_counts=True)
            n[codes == 0] = 0
            top = codes[np.argsort(-n, kind="stable")[: min(size, int((n > 0).sum()))]]
            at = np.minimum(np.searchsorted(profiles.codes, top), len(profiles.codes) - 1)
            known = profiles.codes[at] == top
            apart = np.abs(profiles.ranks[:, at] - np.arange(len(top)))
            apart = np.where(known & (profiles.ranks[:, at] < size), apart, size).sum(axis=1)
            best = int(apart.argmin())
            found.append(profiles.languages[best])
            scores.append(1 - float(apart[best]) / (size * len(top)))
    return found, scores


def language_of(text: str, profiles: Profiles, size: int = PROFILE_SIZE) -> Column:
    """A struct (lang, score) for the text column ``text``.

    ``score`` runs from 0 (no n-gram in common with the profile) to 1 (the
    same order).  A text that is null, empty or has no letter is ``und`` with
    score 0.  Ties go to the language first in the alphabet.
    """

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found, scores = _identify(texts, profiles, size)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return identify.asNondeterministic()(F.col(text))
