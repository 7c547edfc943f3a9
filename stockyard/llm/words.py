"""Words of whole texts as numpy arrays, for operators that run on Arrow batches.

A block of texts is one UTF-8 buffer; its words are start and end offsets in
that buffer, and hashes are computed for all words at once. Blocks hold a
bounded number of bytes (or one long text), so memory does not depend on how
many rows Spark puts into a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

U64 = np.uint64


def byte_set(values: Iterable[int]) -> np.ndarray:
    """A lookup table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = byte_set([0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is neither a letter nor a digit.
NOT_ALPHANUMERIC = byte_set(b for b in range(128) if not chr(b).isalnum())

_random = np.random.default_rng(20260901)
_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
_LOWER_CODES = _CODES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_STEP = U64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False)
        total = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(total, total[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


class Words:
    """The words of a block of texts; a null text has none.

    ``first`` and ``last`` are byte offsets of each word in ``data``; the words
    of text ``i`` are numbers ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = WHITE_SPACE):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[
            texts.offset:texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        self.data = (np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8))[
            offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]
        self.inside = ~separators[self.data]
        begins, ends = self.inside.copy(), self.inside.copy()
        begins[1:] &= ~self.inside[:-1]
        ends[:-1] &= ~self.inside[1:]
        full = self.offsets[1:] > self.offsets[:-1]
        edge = self.offsets[:-1][full]
        begins[edge] = self.inside[edge]
        edge = self.offsets[1:][full] - 1
        ends[edge] = self.inside[edge]
        self.first, self.last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.first, self.offsets)

    def __len__(self) -> int:
        return len(self.first)

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.bounds)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self, lower: bool = False, prefixes: tuple[int, ...] = ()) -> list[np.ndarray]:
        """64-bit hashes of the words, then of their first ``n`` bytes for each of ``prefixes``.

        ``lower`` treats A-Z as a-z.
        """
        if not len(self):
            return [np.zeros(0, np.uint64) for _ in range(1 + len(prefixes))]
        start = self.first[0]
        place = np.arange(start, len(self.data)) - np.repeat(
            self.first, np.diff(np.append(self.first, len(self.data))))
        longest = int((self.last - self.first).max())
        powers = np.cumprod(np.full(longest, _STEP))
        terms = (_LOWER_CODES if lower else _CODES)[self.data[start:]]
        terms *= powers[np.minimum(place, longest - 1)]
        terms[~self.inside[start:]] = 0
        at = self.first - start
        return [mix(np.add.reduceat(terms, at)),
                *(mix(np.add.reduceat(np.where(place < n, terms, U64(0)), at) + U64(n))
                  for n in prefixes)]

    def windows(self, width: int) -> np.ndarray:
        """Numbers of the words that begin ``width`` consecutive words of one text."""
        room = np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self))
        return np.flatnonzero(room >= width)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of ``words[i:i + width]`` for every ``i`` where that fits, by doubling."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, part, size, at = np.full(n, U64(width)), words, 1, 0
    while True:
        if width & size:
            out = mix(out * _STEP + part[at:at + n])
            at += size
        if 2 * size > width:
            return out
        part = mix(part[:-size] * _STEP + part[size:])
        size *= 2


def signed(x: np.ndarray) -> np.ndarray:
    """The same bits as Spark's ``long``."""
    return x.view(np.int64)


def take_runs(flat: np.ndarray, begin: np.ndarray, length: np.ndarray,
              index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs ``flat[begin[i]:begin[i] + length[i]]`` for each ``i`` of ``index``, and their lengths."""
    lengths = length[index]
    shift = begin[index] - (np.cumsum(lengths) - lengths)
    return flat[np.repeat(shift, lengths) + np.arange(lengths.sum())], lengths
