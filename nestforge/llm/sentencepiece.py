"""Encode and decode text with a SentencePiece BPE model, as a stream.

A sequence of pieces is what merging produces exactly if every two neighbours
would stay apart when merged on their own.  So the encoding is a path through
the lattice of pieces in which all neighbours are such stable pairs, and up to
every place there is one.  The encoder walks over the text like a Viterbi
search: it keeps the backpointers of the last places only, as many as the
longest piece has characters, and hands out ids once the paths to all of them
agree on a boundary.  Texts of any length need the same memory.

Most words are short.  The new ones among many texts take the same walk side by
side, place by place, with the vocabulary laid out in arrays.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from nestforge.llm.common import slices_by_size

SPACE = "▁"
#: Encoded words, and pairs of pieces, remembered per task.
REMEMBERED = 1 << 19
#: Longer words are walked over one by one.
SHORT = 64
#: Words, and bytes of text, that are handled together.
TOGETHER, SLICE_BYTES = 1 << 16, 4 << 20


class Lattice:
    """A vocabulary in arrays, for a walk over many words at once.

    Pieces go by numbers here; one number more stands for all unknown characters.
    """

    def __init__(self, pieces: Pieces) -> None:
        names = [*pieces.ids, *sorted({c for p in pieces.ids for c in p} - pieces.ids.keys())]
        number = {p: i for i, p in enumerate(names)}
        self.size = size = len(names) + 1
        self.ids = np.array([*(pieces.ids.get(p, -1) for p in names), -1])
        self.lengths = np.array([*map(len, names), 1])
        self.order = np.array([*(pieces.order.get(p, 0.0) for p in names), 0.0])
        self.chars = np.full(0x110000, size - 1, np.int32)
        self.halves = np.zeros((2, size), np.int64)
        joined, steps, ends = {}, {}, [-1] * size
        for p, i in number.items():
            if len(p) == 1:
                self.chars[ord(p)] = i
                continue
            for cut in range(1, len(p)):
                left, right = number.get(p[:cut]), number.get(p[cut:])
                if left is not None and right is not None:
                    joined[left * size + right] = self.order[i]
            if p in pieces.merged:
                self.halves[:, i] = [number[half] for half in pieces.split(p)]
                # Beginnings of pieces are numbered too, single characters as the pieces they are.
                at = number[p[0]]
                for c in p[1:]:
                    at = steps.setdefault(at * size + number[c], len(ends))
                    if at == len(ends):
                        ends.append(-1)
                ends[at] = i
        self.ends = np.array(ends)
        self.joined, self.across = self._sorted(joined, float)
        self.steps, self.next = self._sorted(steps, np.int64)
        # Pairs looked up before, each at a place of its hash.
        self.pairs, self.answers = np.full(1 << 20, -1), np.zeros(1 << 20, bool)

    @staticmethod
    def _sorted(table: dict[int, float], kind: type) -> tuple[np.ndarray, np.ndarray]:
        keys, values = np.fromiter(table.keys(), np.int64, len(table)), np.fromiter(table.values(), kind, len(table))
        order = np.argsort(keys)
        # A last entry that no key equals keeps every search inside.
        return np.append(keys[order], np.iinfo(np.int64).max), np.append(values[order], 0)

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What :meth:`Pieces.apart` says of each pair."""
        pair = left * self.size + right
        place = (pair * 0x9E3779B97F4A7C1 >> 20) & (len(self.pairs) - 1)
        new = np.flatnonzero(self.pairs[place] != pair)
        answer = self.answers[place]
        if len(new):
            answer[new] = self._undone(left[new], right[new])
            # Of pairs with one place the last stays, with its own answer.
            self.pairs[place[new]] = pair[new]
            own = new[self.pairs[place[new]] == pair[new]]
            self.answers[place[own]] = answer[own]
        return answer

    def _undone(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        answer, rest = np.zeros(len(left), bool), np.arange(len(left))
        latest, from_left = np.full(len(left), np.inf), np.zeros(len(left), bool)
        while len(rest):
            pair = left * self.size + right
            at = np.searchsorted(self.joined, pair)
            across = np.where(self.joined[at] == pair, self.across[at], np.inf)
            merged = (across < latest) | (across == latest) & ~from_left & (latest != np.inf)
            single = (self.lengths[left] == 1) & (self.lengths[right] == 1)
            answer[rest[~merged & single]] = True
            on = np.flatnonzero(~merged & ~single)
            rest, left, right = rest[on], left[on], right[on]
            from_left = self.order[left] > self.order[right]
            latest = np.where(from_left, self.order[left], self.order[right])
            left, right = np.where(from_left, self.halves[1][left], left), np.where(from_left, right, self.halves[0][right])
        return answer

    def paths(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pieces of all ``words`` in a row: their numbers and where in the joined
        words they begin; and where each word's begin in these (one entry more than
        words).  The words come longest first."""
        lengths = np.array([len(w) for w in words])
        starts = np.cumsum(lengths) - lengths
        chars = self.chars[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.int64)
        left_over = np.repeat(starts + lengths, lengths) - np.arange(len(chars))
        # found[n]: the piece of n characters that begins at each place, or -1.
        found, at, node = {}, np.arange(len(chars)), chars
        for n in range(2, int(lengths[0]) + 1):
            inside = left_over[at] >= n
            at, node = at[inside], node[inside]
            key = node * self.size + chars[at + n - 1]
            step = np.searchsorted(self.steps, key)
            known = self.steps[step] == key
            at, node = at[known], self.next[step[known]]
            if not len(at):
                break
            found[n] = np.full(len(chars), -1, np.int32)
            found[n][at] = self.ends[node]
        last = chars.copy()  # the piece that ends at each place
        for end in range(2, int(lengths[0]) + 1):
            open_words = starts[: np.searchsorted(-lengths, -end, side="right")]
            for n in sorted((n for n in found if n <= end), reverse=True):
                piece = found[n][open_words + end - n]
                have = np.flatnonzero(piece >= 0)
                if not len(have):
                    continue
                begin, piece = open_words[have] + end - n, piece[have].astype(np.int64)
                fits = self.apart(last[begin - 1], piece) if end > n else np.ones(len(have), bool)
                last[begin[fits] + n - 1] = piece[fits]
                open_words = np.delete(open_words, have[fits])
        # Follow the paths from the words' ends; a piece is noted where it begins.
        path, end = np.full(len(chars), -1), starts + lengths
        first = starts
        while len(end):
            piece = last[end - 1]
            end = end - self.lengths[piece]
            path[end] = piece
            on = end > first
            end, first = end[on], first[on]
        begins = path >= 0
        return path[begins], np.flatnonzero(begins), np.append(0, np.cumsum(begins))[np.append(starts, len(chars))]


class Pieces:
    """The vocabulary of a model file, and which of its pieces stay apart."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.text = [model.id_to_piece(i) for i in ids]
        self.bytes = {i: int(self.text[i][1:-1], 16) for i in ids if model.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        self.unknown, self.control = model.unk_id(), {i for i in ids if model.is_control(i)}
        plain = [i for i in ids if i not in self.bytes and i not in self.control and i != self.unknown]
        self.ids = {self.text[i]: i for i in plain}
        # Merging prefers higher scores; single characters are there from the start.
        self.order = {self.text[i]: -model.get_score(i) + 1 if len(self.text[i]) > 1 else 0.0 for i in plain}
        self.longest = max(map(len, self.ids))
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.stable: dict[tuple[str, str], bool] = {}
        self.forget()
        self.raw = pa.array([b"" if i in self.control else bytes([self.bytes[i]]) if i in self.bytes else t.encode()
                             for i, t in enumerate(self.text)], pa.binary())
        self.merged = {p for p in self.ids if len(p) > 1 and self.split(p)}
        # How long the pieces are that end with three given characters, longest first.
        ends: dict[str, set[int]] = {}
        for p in self.merged:
            if len(p) > 2:
                ends.setdefault(p[-3:], {2}).add(len(p))
        self.lengths = {end: sorted(found, reverse=True) for end, found in ends.items()}
        self.lattice = Lattice(self)

    def split(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes ``piece``; None if merging never does."""
        if piece not in self.halves:
            parts = list(piece)
            while len(parts) > 2:
                ranks = [self.order.get(a + b, float("inf")) for a, b in zip(parts, parts[1:], strict=False)]
                best = min(ranks)
                if best == float("inf"):
                    break
                i = ranks.index(best)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.halves[piece] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[piece]

    def apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` ends with these two pieces.

        Undo the merges of both, latest first, and see whether a merge across
        the boundary would have come before the one undone.
        """
        pair = (left, right)
        if pair not in self.stable:
            order, latest, from_left = self.order, float("inf"), False
            answer = None
            while answer is None:
                across = order.get(left + right, float("inf"))
                # Of equal merges the one further left comes first.
                if across < latest or across == latest and not from_left and latest != float("inf"):
                    answer = False
                elif len(left) == 1 and len(right) == 1:
                    answer = True
                elif order.get(left, 0.0) > order.get(right, 0.0):
                    latest, left, from_left = order[left], self.split(left)[1], True
                else:
                    latest, right, from_left = order[right], self.split(right)[0], False
            if len(self.stable) >= REMEMBERED:
                self.stable.clear()
            self.stable[pair] = answer
            return answer
        return self.stable[pair]

    def stream(self, text: str) -> Iterator[str]:
        """The pieces of ``text``, first to last."""
        known, stable, longest, lengths, two = self.merged, self.stable, self.longest, self.lengths, (2,)
        last: list[str] = []  # the piece that ends at each place after ``base``
        base = given = 0  # places dropped from the window, places handed out
        for end in range(1, len(text) + 1):
            piece = text[end - 1]
            for length in lengths.get(text[end - 3 : end], two) if end > 2 else two[: end - 1]:
                start = end - length
                if start >= base and (longer := text[start:end]) in known:
                    if start:
                        before = last[start - base - 1]
                        fits = stable.get((before, longer))
                        if not (self.apart(before, longer) if fits is None else fits):
                            continue
                    piece = longer
                    break
            last.append(piece)
            if end - base >= 4 * longest:
                # Follow the paths of all places where a later piece can begin.
                heads = set(range(end - longest + 1, end + 1))
                while len(heads) > 1:
                    furthest = max(heads)
                    heads = heads - {furthest} | {furthest - len(last[furthest - base - 1])}
                agreed = heads.pop()
                if agreed > given:
                    yield from self._path(last, base, given, agreed)
                    # The next piece must fit the last one handed out, so that one stays.
                    del last[: agreed - 1 - base]
                    base, given = agreed - 1, agreed
        yield from self._path(last, base, given, len(text))

    @staticmethod
    def _path(last: list[str], base: int, first: int, end: int) -> list[str]:
        """The pieces between places ``first`` and ``end``."""
        path = []
        while end > first:
            path.append(last[end - base - 1])
            end -= len(path[-1])
        return path[::-1]

    @staticmethod
    def split_words(texts: pa.Array) -> pa.ListArray:
        """The words of each text, each with the spaces before it, after an empty one.

        No piece reaches over a space that follows another character, so words are
        encoded one by one.
        """
        marked = pc.binary_join_element_wise(SPACE, pc.replace_substring(texts, " ", SPACE), "")
        apart = pc.replace_substring(pc.replace_substring(marked, SPACE, "\0" + SPACE), SPACE + "\0", SPACE)
        return pc.split_pattern(pc.if_else(pc.equal(texts, ""), "", apart), "\0")

    def _ids_of(self, pieces: Iterable[str]) -> list[int]:
        out: list[int] = []
        for piece in pieces:
            own = self.ids.get(piece)
            out += [own] if own is not None else [self.byte_ids.get(b, self.unknown) for b in piece.encode("utf-8", "surrogatepass")]
        return out

    def forget(self) -> None:
        """Begin anew to number words; ``ids_at`` and ``sizes`` tell where the ids of each lie in ``word_ids``."""
        self.words: defaultdict[str, int] = defaultdict(count().__next__)
        self.word_ids, self.ids_at, self.sizes = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.words[""]  # has number 0 and no ids

    def _learn_words(self) -> None:
        """Encode the words that have a number only."""
        known = len(self.sizes)
        new = [*islice(reversed(self.words), len(self.words) - known)][::-1]
        order = sorted(range(len(new)), key=[-len(w) for w in new].__getitem__)
        new = [new[i] for i in order]
        short = next((i for i, w in enumerate(new) if len(w) <= SHORT), len(new))
        own = [self._ids_of(self.stream(word)) for word in new[:short]]
        ids, sizes = [self.word_ids, np.array([*chain.from_iterable(own)], np.int32)], [np.array([*map(len, own)], np.int64)]
        for first in range(short, len(new), TOGETHER):
            some = new[first : first + TOGETHER]
            numbers, places, begins = self.lattice.paths(some)
            found = self.lattice.ids[numbers]
            # Characters that are no pieces become their bytes.
            unknown, text = np.flatnonzero(found < 0), "".join(some)
            chars = [text[i] for i in places[unknown].tolist()]
            as_bytes = {c: self._ids_of(c) for c in set(chars)}
            times = np.ones(len(found), np.int64)
            times[unknown] = [len(as_bytes[c]) for c in chars]
            found = np.repeat(found, times)
            found[found < 0] = [i for c in chars for i in as_bytes[c]]
            ids.append(found.astype(np.int32))
            sizes.append(np.diff(np.append(0, np.cumsum(times))[begins]))
        size = np.concatenate(sizes)
        at, by_number = len(self.word_ids) + np.cumsum(size) - size, np.argsort(order)
        self.word_ids = np.concatenate(ids)
        self.ids_at, self.sizes = np.append(self.ids_at, at[by_number]), np.append(self.sizes, size[by_number])

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, as the model's own library gives them."""
        if len(self.words) > REMEMBERED:
            self.forget()
        split = self.split_words(texts.cast(pa.string()).fill_null(""))
        words = split.flatten().dictionary_encode()
        numbers = np.fromiter(map(self.words.__getitem__, words.dictionary.to_pylist()), np.int64)[words.indices.to_numpy()]
        if len(self.words) > len(self.sizes):
            self._learn_words()
        sizes = self.sizes[numbers]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.word_ids[np.repeat(self.ids_at[numbers] - ends[:-1], sizes) + np.arange(ends[-1])]
        offsets = ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))

    def encode(self, text: str) -> list[int]:
        """The ids of one text."""
        return self.encode_all(pa.array([text]))[0].as_py()

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``; control ids are left out."""
        out, raw = [], bytearray()
        for i in ids:
            if i in self.bytes:
                raw.append(self.bytes[i])
                continue
            if raw:
                out.append(raw.decode("utf-8", "replace"))
                raw.clear()
            if i not in self.control:
                out.append(self.text[i])
        if raw:
            out.append(raw.decode("utf-8", "replace"))
        return "".join(out).replace(SPACE, " ").removeprefix(" ")


    def decode_all(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids; a null stays null."""
        ids = lists.flatten()
        if not ids.null_count and not lists.null_count:
            offsets = pc.subtract(lists.offsets, lists.offsets[0]) if len(lists) else lists.offsets
            joined = pc.binary_join(pa.ListArray.from_arrays(offsets, self.raw.take(ids)), b"")
            try:
                spaced = pc.replace_substring(joined.cast(pa.string()), SPACE, " ")
                return pc.replace_substring_regex(spaced, r"\A ", "", max_replacements=1)
            except pa.ArrowInvalid:
                pass  # Bytes that are no text need marks in their place.
        return pa.array([self.decode(x.values.drop_null().to_numpy().tolist()) if x.is_valid else None for x in lists], pa.string())


@cache
def pieces_of(path: str) -> Pieces:
    return Pieces(path)


def encoded(text: str, model: str) -> Column:
    """The ids of the text column ``text`` under the model file ``model``.

    The file must be readable on every executor.  A null or empty text has no
    ids.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        pieces = pieces_of(model)
        slices = [pieces.encode_all(texts[i:j]) for i, j in slices_by_size(texts, SLICE_BYTES)]
        return pa.concat_arrays(slices) if slices else pa.array([], pa.list_(pa.int32()))

    return encode(F.col(text))


def decoded(ids: str, model: str) -> Column:
    """The text of the id column ``ids``; a null stays null, and null ids are left out."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return pieces_of(model).decode_all(lists)

    return decode(F.col(ids))
