"""Texts as arrays of lower-case letters, for counting character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nestforge.llm.common import slices_by_size

#: Texts are handled in slices of about this many bytes; arrays over a slice take some sixty times as much.
SLICE_BYTES = 512 << 10
#: Code points from here on are all taken as letters (rare ideographs).
TABLE_END = 0x32400


@cache
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(TABLE_END)] + [True])


def letter_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of ``texts`` as letters.

    Yields the position of the slice's first text, the code points of its
    texts in lower case with 0 for everything that is no letter, and where
    each text begins (one entry more than texts).  Two zeros or more separate
    neighbouring texts and surround the slice.  A null is an empty text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    for first, last in slices_by_size(texts, SLICE_BYTES):
        lower = pc.utf8_lower(texts[first:last])
        joined = "\n\n" + "\n\n".join(lower.to_pylist()) + "\n\n"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        points = np.where(_is_letter()[np.minimum(points, TABLE_END)], points, 0).astype(np.uint64)
        lengths = pc.utf8_length(lower).to_numpy(zero_copy_only=False).astype(np.int64)
        yield first, points, np.concatenate([[2], 2 + np.cumsum(lengths + 2)])
