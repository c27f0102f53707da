"""Remove passages of many words that occur more than once in a corpus.

The suffixes of all texts form a tree in which a node at depth ``d`` is a run of ``d`` words, and has
more than one leaf below it if that run repeats. Only nodes at depth ``window`` and more matter. The
tree is split by prefix and searched from the top; no task ever holds more than a stretch of it:

1. Short prefixes. Of any ``window`` words in a row, the ``PREFIX`` words with the smallest code stand
   for the rest, wherever the passage occurs. These suffixes, one in fifteen, are sorted by their
   prefix; a prefix with one leaf ends there, with all the passages it stands for.
2. Long prefixes. The suffixes left are sorted by their first ``window`` words. Neighbours that agree
   hang below one deep node: a repeat.
3. Repeats that overlap or touch in a document join to its maximal repeated passages.

Suffixes that agree within one task are settled there, and one of them goes on for all. So a passage
that a third of all documents share doesn't gather in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitefold.llm.key_filter import KeyFilter
from sitefold.llm.storage import stored
from sitefold.llm.words import Words, mix, runs, slices, whole_runs, words_of

PREFIX = 8


def _lowest(codes: np.ndarray, at: np.ndarray, span: int) -> np.ndarray:
    """For each start in ``at``, the index of the smallest of ``span`` codes (equal ones: the last)."""
    low = np.uint64((1 << 24) - 1)
    keys = (codes & ~low) | (low - (np.arange(len(codes), dtype=np.uint64) & low))
    width = 1
    while 2 * width <= span:
        keys = np.append(np.minimum(keys[:-width], keys[width:]), keys[-width:])
        width *= 2
    found = np.minimum(keys[at], keys[at + span - width])
    place = (low - (found & low)).astype(np.int64)
    return at + ((place - at) & int(low))


def _marked(texts: pa.Array, window: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, starts of all windows, the place that stands for each, and codes of all prefixes."""
    words = words_of(texts)
    at = whole_runs(words, window)
    prefixes = runs(words.codes, min(PREFIX, window))
    if not len(at):
        return words, at, at, prefixes
    return words, at, _lowest(prefixes, at, window - min(PREFIX, window) + 1), prefixes


def _settle(codes: np.ndarray, key: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes to compare with other tasks', and which suffixes are known to have a twin in this one.

    All but the first of equal suffixes get a code of their own, which spreads them over the tasks.
    """
    order = np.argsort(codes, kind="stable")
    same = codes[order][1:] == codes[order][:-1]
    again, settled = np.zeros(len(at), dtype=bool), np.zeros(len(at), dtype=bool)
    again[order[1:][same]] = True
    settled[order[1:][same]] = settled[order[:-1][same]] = True
    own = mix(key.view(np.uint64) ^ mix(at.astype(np.uint64)))
    return np.where(again, own, codes).view(np.int64), settled


def remove_repeats(docs: DataFrame, window: int = 35, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Remove every word that lies in ``window`` words which also start anywhere else.

    Words are separated by white space and compared as they stand. All occurrences go, the first
    included. Returns the id, ``n_words``, ``n_removed``, ``passages`` (the removed word ranges, ends
    exclusive) and ``kept`` (the other words, joined by single spaces). Texts that are null, empty or
    shorter than ``window`` lose nothing. Repeated rows are repeats of each other.
    """
    texts = docs.select(docs[id_column].cast("long").alias("id"),
                        F.coalesce(docs[text_column], F.lit("")).alias("text"))
    # Rows are told apart by id and text, so repeated or missing ids do no harm.
    texts = texts.withColumn("key", F.xxhash64("id", "text"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, _, place, prefixes = _marked(batch.column("text"), window)
            place = np.unique(place)
            text = np.searchsorted(words.first, place, side="right") - 1
            key = batch.column("key").to_numpy()[text]
            code, settled = _settle(prefixes[place], key, place)
            yield pa.RecordBatch.from_arrays(
                [pa.array(code), pa.array(key), pa.array((place - words.first[text]).astype(np.int32)),
                 pa.array(settled)], ["prefix", "key", "place", "settled"])

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, at, place, _ = _marked(batch.column("text"), window)
            shared = np.zeros(len(words.codes) + 1, dtype=bool)
            places = batch.column("places")
            shared[places.flatten().to_numpy() + np.repeat(words.first[:-1], np.diff(places.offsets.to_numpy()))] = True
            at = at[shared[place]]
            codes = runs(words.codes, window)[at] if len(at) else np.zeros(0, np.uint64)
            text = np.searchsorted(words.first, at, side="right") - 1
            key = batch.column("key").to_numpy()[text]
            code, settled = _settle(codes, key, at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(code), pa.array(key), pa.array((at - words.first[text]).astype(np.int32)),
                 pa.array(settled)], ["code", "key", "start", "settled"])

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, removed, ranges, kept = [], [], [], []
            for text, starts in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                    batch.column("starts"), strict=True):
                words, found = text.split(), []
                gone = 0
                if starts.is_valid:
                    begin = np.unique(starts.values.to_numpy())
                    first = np.append(True, begin[1:] > begin[:-1] + window)
                    low = begin[first]
                    high = begin[np.append(np.flatnonzero(first)[1:] - 1, len(begin) - 1)] + window
                    found = list(zip(low.tolist(), high.tolist(), strict=True))
                    for start, end in reversed(found):
                        del words[start:end]
                        gone += end - start
                counts.append(len(words) + gone)
                removed.append(gone)
                ranges.append([{"start": s, "end": e} for s, e in found])
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(ranges, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.string())], [id_column, "n_words", "n_removed", "passages", "kept"])

    def twice(column: str):
        """Whether another row has the same code; neighbours are compared as rows stream by."""
        order = Window.partitionBy(column).orderBy("key")
        return F.lag("key").over(order).isNotNull() | F.lead("key").over(order).isNotNull()

    suspects = (texts.mapInArrow(sample, "prefix long, key long, place int, settled boolean")
                .withColumn("twice", twice("prefix")).filter("settled or twice")
                .groupBy("key").agg(F.collect_set("place").alias("places")))
    # a repeated row needs its text once here, but counts as often as it occurs
    prefixes = stored(suspects, "prefixes")
    suspects = stored(KeyFilter(prefixes.select("key")).rows(texts, "key").join(prefixes, "key")
                      .select("key", "text", "places"), "suspects")
    repeats = (suspects.mapInArrow(descend, "code long, key long, start int, settled boolean")
               .withColumn("twice", twice("code")).filter("settled or twice")
               .groupBy("key").agg(F.collect_set("start").alias("starts")))
    repeats = stored(repeats, "repeats")
    held = KeyFilter(repeats.select("key"))
    rest = held.rows(texts, "key", held=False).withColumn("starts", F.lit(None).cast("array<int>"))
    return (held.rows(texts, "key").join(repeats, "key", "left").select("id", "text", "starts")
            .unionByName(rest.select("id", "text", "starts"))
            .mapInArrow(cut_out, f"{id_column} long, n_words long, n_removed long, "
                                 "passages array<struct<start: long, end: long>>, kept string"))

