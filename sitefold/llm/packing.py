"""Pack token ids of whole documents into training sequences of even attention cost.

A piece of ``n`` tokens costs ``n`` for the layers that grow with length and ``n * n / quadratic``
for attention, which sees the piece only. Pieces are placed longest first, each into the cheapest
sequence that still has room. What fits nowhere is cut to fill the remaining room, so that every
sequence is exactly full: all but a few per task hold ``capacity`` tokens, and these few hold a
power of two. Nothing is padded.

Every task packs the documents it reads, some million tokens at a time. Nothing is shuffled, and a
lost task is redone on its own with the same result.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sitefold.llm.words import slices, text_bytes, words_of

# Tokens that are packed together; they bound a task's memory.
TOKENS_TOGETHER = 2_000_000
_SMALL_LETTERS = re.compile("[a-zß-öø-ÿ]+")

SCHEMA = ("{id} long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long")


class WordTokenizer:
    """Ids of whole texts, for a BPE tokenizer with word ends that never looks across white space
    and reads capitals as small letters.

    Each distinct word is tokenized once and remembered in a table of fixed size, where a newer word
    may take an older one's place. Texts are put together from these ids.
    """

    SLOTS, IDS = 1 << 21, 1 << 23

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        # Small letters need none of the preparation that other text does.
        self.plain = Tokenizer.from_str(definition)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(),
             pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        mark = self.tokenizer.model.end_of_word_suffix
        if not mark:
            raise ValueError("the tokenizer has no word ends")
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True
        self.code = np.zeros(self.SLOTS, np.uint64)
        self.at = np.zeros(self.SLOTS, np.int32)
        self.size = np.zeros(self.SLOTS, np.int32)
        self.ids = np.zeros(self.IDS, np.uint32)
        self.used = 0

    def _tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and each word's number of ids."""
        small = [w.lower() for w in words]
        plain = np.array([_SMALL_LETTERS.fullmatch(w) is not None for w in small], dtype=bool)
        simple = [w for w, p in zip(small, plain.tolist(), strict=True) if p]
        lines = [" ".join(simple[k:k + 50]) for k in range(0, len(simple), 50)]
        flat = np.fromiter((i for e in self.plain.encode_batch_fast(lines, add_special_tokens=False)
                            for i in e.ids), np.uint32)
        ends = np.flatnonzero(self.closes[flat]) + 1
        other = [e.ids for e in self.tokenizer.encode_batch_fast(
            [w for w, p in zip(words, plain.tolist(), strict=True) if not p], add_special_tokens=False)]
        size, start = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        size[plain] = np.diff(ends, prepend=0)
        size[~plain] = [len(ids) for ids in other]
        start[plain] = ends - size[plain]
        start[~plain] = len(flat) + np.cumsum(size[~plain]) - size[~plain]
        flat = np.concatenate([flat, np.fromiter((i for ids in other for i in ids), np.uint32)])
        before = np.cumsum(size) - size
        return flat[np.arange(len(flat)) + np.repeat(start - before, size)], size

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, with ``end_id`` after each text, and where each text's ids start."""
        raw = text_bytes(texts)[0].tobytes()
        # special tokens are written in small letters only, so capitals count where one may stand
        words = words_of(texts, fold_case=b"<|" not in raw, part_marks=True)
        slot = (words.codes >> np.uint64(20)).astype(np.int64) & (self.SLOTS - 1)
        known = self.code[slot] == words.codes
        at, size, ids = self.at[slot].astype(np.int64), self.size[slot].astype(np.int64), self.ids
        if not known.all():
            missing = np.flatnonzero(~known)
            new, first, which = np.unique(words.codes[missing], return_index=True, return_inverse=True)
            where = missing[first]
            starts = words.starts[where]
            ends = np.minimum(np.append(words.starts, len(raw))[where + 1],
                              words.bounds[np.searchsorted(words.bounds, starts, side="right")])
            more, lengths = self._tokenize([raw[s:e].decode().strip("\t\n\v\f\r ") for s, e in
                                            zip(starts.tolist(), ends.tolist(), strict=True)])
            begin = np.cumsum(lengths) - lengths
            at[missing], size[missing] = self.used + begin[which], lengths[which]
            if self.used + len(more) <= self.IDS:
                self.ids[self.used:self.used + len(more)] = more
                slot = (new >> np.uint64(20)).astype(np.int64) & (self.SLOTS - 1)
                self.at[slot], self.size[slot], self.code[slot] = self.used + begin, lengths, new
                # where two new words want one slot, the last one has it in all three tables
                self.used += len(more)
            else:  # full: this slice still uses the old ids, the next one starts anew
                ids = np.concatenate([self.ids[:self.used], more])
                self.code[:] = 0
                self.used = 0
        total = np.concatenate([[0], np.cumsum(size)])
        bounds = total[words.first] + np.arange(len(texts) + 1)
        out = np.full(int(bounds[-1]), end_id, dtype=np.uint32)
        inner = np.ones(len(out), dtype=bool)
        inner[bounds[1:] - 1] = False
        out[inner] = ids[np.arange(int(total[-1])) + np.repeat(at - total[:-1], size)]
        return out, bounds


_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """The process's tokenizer; later tasks profit from the words that earlier ones met."""
    key = zlib.crc32(definition.encode())
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


class Piece(NamedTuple):
    doc: int
    start: int
    length: int
    sequence: int
    offset: int


def sequence_sizes(tokens: int, capacity: int) -> list[int]:
    """Sizes that hold ``tokens`` exactly: as many of ``capacity`` as fit, then powers of two."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << k for k in range(rest.bit_length() - 1, -1, -1)
                                                if rest >> k & 1]


def pack(lengths: np.ndarray, capacity: int, quadratic: float) -> tuple[list[Piece], int]:
    """Deal documents of the given lengths to sequences; also returns the number of these."""
    room = np.array(sequence_sizes(int(lengths.sum()), capacity), dtype=np.int64)
    cost, used = np.zeros(len(room)), np.zeros(len(room), dtype=np.int64)
    out: list[Piece] = []

    def put(doc: int, start: int, length: int, sequence: int) -> None:
        out.append(Piece(doc, start, length, sequence, int(used[sequence])))
        used[sequence] += length
        room[sequence] -= length
        cost[sequence] += length + length * length / quadratic

    whole = 0  # full sequences taken by documents longer than one
    parts = []
    for doc, length in enumerate(lengths.tolist()):
        full = length // capacity
        for k in range(full):
            put(doc, k * capacity, capacity, whole)
            whole += 1
        if length % capacity:
            parts.append((length % capacity, full * capacity, doc))
    waiting = []
    parts.sort(reverse=True)
    for length, start, doc in parts:
        fits = np.where(room >= length, cost, np.inf)
        sequence = int(np.argmin(fits)) if len(fits) else 0
        if fits[sequence] < np.inf:
            put(doc, start, length, sequence)
        else:
            waiting.append((length, start, doc))
    gaps = [s for s in np.argsort(-room, kind="stable").tolist() if room[s]]
    for length, start, doc in waiting:
        while length:
            part = min(length, int(room[gaps[0]]))
            put(doc, start, part, gaps[0])
            start, length = start + part, length - part
            if not room[gaps[0]]:
                gaps.pop(0)
    return out, len(room)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2,
                   quadratic: float = 12_288.0, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence.

    A document's ids are those of its text, without special tokens, and ``end_id``; a null or empty
    text has ``end_id`` only. ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's. ``ids_crc32`` is the checksum of the piece's ids as little-endian 32-bit numbers.
    ``quadratic`` is the length at which attention costs as much as all else; it is about six times
    a model's width. Repeated rows are packed each; an empty table gives an empty result. The
    tokenizer must split at white space; ``capacity`` must be a power of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        sequences = TaskContext.get().partitionId() << 33
        names, ids, lengths, held = [], [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal sequences, names, ids, lengths, held
            stream, size = np.concatenate(ids).astype("<u4"), np.concatenate(lengths)
            begin = np.cumsum(size) - size
            pieces, n = pack(size, capacity, quadratic)
            doc, start, length, sequence, offset = np.array(pieces, dtype=np.int64).T
            raw = memoryview(stream).cast("B")
            crc = [zlib.crc32(raw[4 * s:4 * (s + k)]) for s, k in
                   zip((begin[doc] + start).tolist(), length.tolist(), strict=True)]
            batch = pa.RecordBatch.from_arrays(
                [pa.chunked_array(names).combine_chunks().take(pa.array(doc)), pa.array(start),
                 pa.array(length), pa.array(crc, pa.int64()), pa.array(size[doc]),
                 pa.array(sequence + sequences), pa.array(offset)],
                [id_column, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
            sequences += n
            names, ids, lengths, held = [], [], [], 0
            return batch

        for batch in slices(batches):
            stream, bounds = tokenizer.encode(batch.column("text"), end_id)
            names.append(batch.column("id"))
            ids.append(stream)
            lengths.append(np.diff(bounds))
            held += len(stream)
            if held >= TOKENS_TOGETHER:
                yield flush()
        if held:
            yield flush()

    return (docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
            .mapInArrow(deal, SCHEMA.format(id=id_column)))
