"""Words of whole texts as 64-bit codes, for a whole Arrow batch at a time.

A word is a run of bytes that are neither a space nor tab to carriage return. The texts of
a batch are read where Arrow keeps them: nothing loops over words or documents in Python.
Equal words have equal codes; two different words share one with a chance of 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes worked on at once; it bounds a task's memory whatever the batches hold.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, so that close inputs lie far apart."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(factor: int, n: int) -> np.ndarray:
    """``factor`` to the powers 0 to n-1, modulo 2**64."""
    have = _powers.get(factor)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), factor, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if len(have) <= 4 * SLICE_BYTES:  # those of a single huge text are not kept
            _powers[factor] = have
    return have[:n]


def _byte_values(fold_case: bool, between: np.ndarray = _SPACE) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
    if fold_case:
        values[65:91] = values[97:123]
    values[between] = 0
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


class Words(NamedTuple):
    """Words of several texts, one after another."""

    codes: np.ndarray   # one per word
    first: np.ndarray   # index of each text's first word, and at the end the number of words
    starts: np.ndarray  # byte of ``data`` at which each word starts
    data: np.ndarray    # the texts' bytes
    bounds: np.ndarray  # byte at which each text starts, and at the end the number of bytes

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces with ``limit`` bytes of text at most (or one row that has more)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: empty) and the byte at which each one starts."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low, high = int(bounds[0]), int(bounds[-1])
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[low:high], bounds - low


def _closing_marks(data: np.ndarray, inside: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Full stops and commas that stand between a letter a-z and the end of a word."""
    at = np.flatnonzero((data == 46) | (data == 44))
    at = at[at > 0]
    follows = np.append(inside, False)[at + 1] & ~np.append(begins, True)[at + 1]
    letter = data[at - 1] | 32
    return at[~follows & ~begins[at] & (letter >= 97) & (letter <= 122)]


def words_of(texts: pa.Array, fold_case: bool = False, part_marks: bool = False,
             separators: bytes | None = None) -> Words:
    """Codes of all words of ``texts``; ``fold_case`` reads A-Z as a-z.

    With ``part_marks``, a full stop or comma that ends a word is a word of its own. ``separators``
    replaces the bytes between words.
    """
    data, bounds = text_bytes(texts)
    between, values = _SPACE, _VALUES[fold_case]
    if separators is not None:
        between = np.zeros(256, dtype=bool)
        between[list(separators)] = True
        values = _byte_values(fold_case, between)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64),
                     np.zeros(0, np.int64), data, bounds)
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    inner = bounds[:-1][(bounds[:-1] < len(data))]
    begins[inner] = inside[inner]
    if part_marks:
        begins[_closing_marks(data, inside, begins)] = True
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, bounds)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), first, starts, data, bounds)
    terms = values[data]
    terms *= powers(_FACTOR, len(data))
    codes = np.add.reduceat(terms, starts)
    codes *= powers(_INVERSE, len(data))[starts]
    return Words(mix(codes), first, starts, data, bounds)


def runs(codes: np.ndarray, length: int) -> np.ndarray:
    """A code for each ``length`` consecutive words, by the index of their first word.

    Runs are taken over the whole array; the caller leaves out those that cross into the next
    text. The result has ``length - 1`` codes fewer than the input.
    """
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    factors = mix(np.arange(1, length + 1, dtype=np.uint64) * np.uint64(_INVERSE)) | np.uint64(1)
    total = codes[:n] * factors[0]
    for k in range(1, length):
        total += codes[k:k + n] * factors[k]
    return mix(total)


def whole_runs(words: Words, length: int) -> np.ndarray:
    """Indexes of the words that start ``length`` words of one text."""
    last = words.first[1:] - length
    counts = np.maximum(0, last - words.first[:-1] + 1)
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.first[:-1] - (ends - counts), counts)
