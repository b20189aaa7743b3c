"""Pack tokenized documents into as few fixed-size sequences as possible.

Documents longer than a sequence are cut into full pieces and one shorter
piece; the question is how to combine the shorter ones.  Only the number of
pieces of each length matters for that, so the plan is made on a histogram
with one entry per length, however many documents there are:

1. Exact complements.  For the longest length left, find a single length, a
   pair or a triple that adds up to the exact gap, and use it as often as the
   available counts allow.  Each use exhausts a length.
2. Best fit.  What is left goes, longest first, into the fullest sequence
   that still has room.

The plan says which run of equally long pieces goes where; Spark numbers the
pieces of each length and looks each number up.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestforge.llm.common import materialize

END_OF_TEXT = 2
#: How byte-level vocabularies split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_level_encoder(path: str):
    """An encoder with the ids of the byte-level BPE tokenizer file ``path``.

    The vocabulary is read from the tokenizer's JSON file and run by tiktoken,
    which gives the same ids several times faster.  Texts that tiktoken refuses,
    such as those with a very long run of spaces, are encoded by tokenizers.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # Printable stand-ins for the bytes that are not printable themselves.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding(name=base64.b32encode(path.encode()).decode(), pat_str=SPLIT,
                                 mergeable_ranks=ranks, special_tokens=special)
    whole = cache(lambda: Tokenizer.from_file(path))

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(whole().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


class Run(NamedTuple):
    """Pieces ``first``.. of one length: ``times`` of them lie side by side in
    each sequence from ``sequence`` on, the first at ``offset``."""

    length: int
    first: int
    times: int
    sequence: int
    offset: int


def plan_packing(counts: dict[int, int], capacity: int) -> list[Run]:
    """Combine ``counts[length]`` pieces into sequences of ``capacity``."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used = np.zeros(capacity + 1, np.int64)
    runs: list[Run] = []
    sequences = 0

    def place(pattern: list[tuple[int, int]], copies: int, sequence: int, offset: int = 0) -> None:
        for length, times in pattern:
            runs.append(Run(length, int(used[length]), times, sequence, offset))
            used[length] += times * copies
            left[length] -= times * copies
            offset += times * length

    def exact(length: int) -> list[int] | None:
        gap = capacity - length
        free = left.copy()
        free[length] -= 1
        if gap == 0:
            return [length]
        if free[gap] > 0:
            return [length, gap]
        have = np.flatnonzero(free[: gap + 1] > 0)
        pair = have[(free[gap - have] > 0) & ((2 * have != gap) | (free[have] > 1))]
        if len(pair):
            return [length, int(pair[-1]), gap - int(pair[-1])]
        for a in have[::-1].tolist():
            free[a] -= 1
            rest = gap - a
            b = have[have < rest]
            b = b[(free[b] > 0) & (free[rest - b] > 0) & ((2 * b != rest) | (free[b] > 1))]
            free[a] += 1
            if len(b):
                return [length, a, int(b[-1]), rest - int(b[-1])]
        return None

    open_bins: dict[int, list[tuple[int, int]]] = {}  # room left -> (first sequence, how many)
    for length in range(capacity, 0, -1):
        while left[length] > 0 and (found := exact(length)):
            pattern = [(x, found.count(x)) for x in dict.fromkeys(found)]
            copies = int(min(left[x] // n for x, n in pattern))
            place(pattern, copies, sequences)
            sequences += copies
    for length in range(capacity, 0, -1):
        while left[length] > 0:
            room = min((r for r, bins in open_bins.items() if r >= length and bins), default=None)
            if room is None:
                room, first, bins = capacity, sequences, max(1, int(left[length]) // (capacity // length))
                sequences += bins
            else:
                first, bins = open_bins[room].pop()
            times = min(room // length, int(left[length]))
            copies = min(bins, int(left[length]) // times)
            place([(length, times)], copies, first, capacity - room)
            open_bins.setdefault(room - times * length, []).append((first, copies))
            if bins > copies:
                open_bins.setdefault(room, []).append((first + copies, bins - copies))
    return runs


def _pieces(tokenizer: str, capacity: int, with_ids: bool):
    """Tokenize and cut; number the pieces of each length within the task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer)
        seen = np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encode(text.as_py() or ""), END_OF_TEXT).astype("<u4")
                first = len(ids) % capacity or capacity
                for piece, start in enumerate([0, *range(first, len(ids), capacity)]):
                    part = ids[start : first if piece == 0 else start + capacity]
                    raw = part.tobytes()
                    out.append((doc_id, piece, start, len(part), zlib.crc32(raw), task, int(seen[len(part)]),
                                raw if with_ids else None))
                    seen[len(part)] += 1
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), _TYPES, strict=True)], _NAMES)

    return cut


_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number", "ids"]
_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long, ids binary"


def pack(documents: DataFrame, tokenizer: str, capacity: int = 1024, with_ids: bool = False) -> DataFrame:
    """Pack all rows of ``documents`` (doc_id, text) into token sequences.

    ``tokenizer`` is the JSON file of a byte-level BPE tokenizer, readable on
    every executor.  A document is its text's ids and an end id; one longer
    than ``capacity`` is cut into full pieces, the first of which is shorter.

    Result per piece: doc_id, piece, start (ids of the document before it),
    length, ids_crc32 (of the little-endian 32-bit ids), sequence_id and
    offset (its place there); with ``with_ids`` also the ids themselves, as
    little-endian 32-bit numbers.  Pieces of a sequence leave no gap.

    A null or empty text is a document with only the end id.  Repeated rows
    are packed each; a null doc_id stays null.  Other columns are ignored, and
    an empty table gives an empty result.
    """
    pieces = materialize(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                         .mapInArrow(_pieces(tokenizer, capacity, with_ids), _SCHEMA), "packing-pieces")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    extra = ["ids"] if with_ids else []
    per_task = pieces.where(F.col("length") < capacity).groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    numbered = per_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = sorted(plan_packing(counts, capacity))
    key = np.array([(r.length << 44) + r.first for r in runs], np.int64)
    times, sequence, offset = (np.array([r[i] for r in runs], np.int64) for i in (2, 3, 4))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        size, n = length.to_numpy(), number.to_numpy()
        run = np.searchsorted(key, (size << 44) + n, side="right") - 1
        within = n - (key[run] & ((1 << 44) - 1))
        return pd.DataFrame({"sequence_id": sequence[run] + within // times[run],
                             "offset": offset[run] + within % times[run] * size})

    short = (pieces.where(F.col("length") < capacity).join(numbered, ["task", "length"])
             .withColumn("place", placed("length", F.col("before") + F.col("number")))
             .select(*columns, "place.sequence_id", "place.offset", *extra))
    # A full piece is a sequence of its own; negative numbers keep them apart.
    full = pieces.where(F.col("length") == capacity).select(
        *columns, (-1 - F.shiftleft(F.col("task").cast("long"), 40) - F.col("number")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"), *extra)
    return short.union(full)
