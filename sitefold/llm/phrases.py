"""Phrases whose words stand together more often than chance, found in a weighted graph of word runs.

The graph is a de Bruijn graph: every word in a text starts an edge, the run of up to ``longest`` words
from there, and runs that overlap share a node. Equal edges are added up, so an edge weighs as much as
the places that it stands for. A shorter phrase is a node further up, and its count is the flow through
it: all edges that begin with it, those that a piece's end cuts short included.

Only frequent phrases matter, and all words, pairs and triples in a frequent phrase are frequent as well.
These are counted first, by their codes; edges then end before the first rare one, which leaves no frequent
phrase out, and few of them remain. (In a large corpus most pairs are frequent, but most triples are still
rare.) A bit array of fixed size tells which are frequent. The more there are, the more rare ones slip
through; these cost time, but no count changes.

So only edges over three words are still to be added up. Of the shorter runs just the words are missing.
Nearly every task meets the common ones; if each handed them on, there would be as many rows as tasks times
runs. Texts are therefore dealt to shelves by a hash, each count comes with the shelf of a text that has the
run, and only texts on that shelf spell it.

A node with a single way on, or a single way to it, is no phrase of its own but part of a longer one;
such unary paths are compacted into the longer phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitefold.llm.storage import stored
from sitefold.llm.words import mix, runs, slices, words_of

# Bytes that end a piece of text, within which phrases lie, and those between words.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"

# Bits of the array that tells frequent words, pairs and triples; it takes 16 MB, however many there are.
FILTER_BITS = 27
# Words in the longest runs that are counted by their codes.
COUNTED = 3
# Bits of a text's shelf.
SHELF_BITS = 8
# Runs of words that a task adds up before it hands them on.
MOST_WAITING = 1 << 19


class _Runs:
    """The words of a batch with their language mixed in, and how the next ones follow."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = words_of(batch.column("text"), fold_case=True, separators=PIECE_ENDS + SPACES)
        langs = batch.column("lang").dictionary_encode()
        self.names = langs.dictionary.to_pylist()
        salts = np.array([int.from_bytes(blake2b(n.encode(), digest_size=8).digest()) for n in self.names], np.uint64)
        text = self.words.text_of
        self.lang = langs.indices.to_numpy()[text] if len(text) else np.zeros(0, np.int32)
        self.codes = mix(self.words.codes + salts[self.lang]) if len(text) else self.words.codes
        ends = np.zeros(256, dtype=bool)
        ends[list(PIECE_ENDS)] = True
        piece = np.cumsum(ends[self.words.data])[self.words.starts] if len(text) else text
        # whether a word and the next one lie in one piece
        self.joined = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])
        self.pairs = runs(self.codes, 2)
        self.joined_twice = self.joined[1:] & self.joined[:-1]
        self.triples = runs(self.codes, 3)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Codes of words, pairs and triples, with how often each occurs and the shelf of a text that has it."""
    waiting, size = [], 0

    def flush() -> pa.RecordBatch:
        codes, shelves = (np.concatenate(parts) for parts in zip(*waiting))
        codes, first, times = np.unique(codes, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(shelves[first]),
                                           pa.array(times.astype(np.int64))], ["code", "shelf", "times"])

    for batch in slices(batches):
        found = _Runs(batch)
        shelf = batch.column("shelf").to_numpy()[found.words.text_of]
        waiting += [(found.codes, shelf), (found.pairs[found.joined], shelf[:-1][found.joined]),
                    (found.triples[found.joined_twice], shelf[:-2][found.joined_twice])]
        size += sum(len(codes) for codes, _ in waiting[-3:])
        if size > 4 * MOST_WAITING:
            yield flush()
            waiting, size = [], 0
    if waiting:
        yield flush()


def _bits(codes: DataFrame) -> np.ndarray:
    """A bit array of fixed size with a bit set for every code."""
    parts = (codes.select(F.shiftrightunsigned("code", 64 - FILTER_BITS).alias("slot"))
             .select(F.shiftright("slot", 6).alias("at"), F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bit")))
    found = parts.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return out


def _held(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    slot = codes >> np.uint64(64 - FILTER_BITS)
    return (bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _places(counted: DataFrame) -> DataFrame:
    """Two codes for every run on its shelf; the shelf is in the bits that choose a code's slot."""
    shelf = F.shiftleft(F.col("shelf").cast("long"), 64 - SHELF_BITS)
    return counted.select(F.explode(F.array(F.col("code").bitwiseXOR(shelf),
                                            F.shiftleft("code", 32).bitwiseXOR(shelf))).alias("code"))


def _spelt_here(places: np.ndarray, codes: np.ndarray, shelf: np.ndarray) -> np.ndarray:
    """Whether texts on ``shelf`` are to spell a run; ``places`` has the bits of ``_places``."""
    shelf = shelf.astype(np.uint64) << np.uint64(64 - SHELF_BITS)
    out = _held(places, codes ^ shelf)
    out[out] = _held(places, (codes[out] << np.uint64(32)) ^ shelf[out])
    return out


EDGES = "lang string, gram array<long>, times long, code long, word string"


def _edges(batches: Iterator[pa.RecordBatch], bits: np.ndarray, longest: int, above: int = 0,
           places: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Runs of more than ``above`` words with how often each occurs, and each language's number of words.

    With ``places``, also the words of the counted runs that are to be spelt here, with the run's code;
    a single word comes with its text.
    """
    known: set[int] = set()
    names: dict[str, int] = {}
    waiting, size = [], 0

    def rows(lang, grams: pa.Array, times: np.ndarray, codes: np.ndarray | None = None,
             words: list[str | None] | None = None) -> pa.RecordBatch:
        codes = pa.array(codes.view(np.int64)) if codes is not None else pa.nulls(len(times), pa.int64())
        texts = pa.array(words, pa.string()) if words is not None else pa.nulls(len(times), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), grams, pa.array(times, pa.int64()), codes, texts],
                                          ["lang", "gram", "times", "code", "word"])

    def lists(grams: np.ndarray, lengths: np.ndarray) -> pa.Array:
        filled = grams[np.arange(grams.shape[1]) < lengths[:, None]]
        ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(filled.view(np.int64)))

    def added_up() -> list[np.ndarray]:
        """The waiting edges, each once."""
        code, lang, lengths, grams, times = (np.concatenate(parts) for parts in zip(*waiting))
        code, first, place = np.unique(code, return_index=True, return_inverse=True)
        return [code, lang[first], lengths[first], grams[first], np.bincount(place, weights=times).astype(np.int64)]

    def handed_on(edges: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        spelt = np.array(list(names), dtype=object)
        for k in range(0, len(edges[0]), MOST_WAITING // 4):
            _, lang, lengths, grams, times = (part[k:k + MOST_WAITING // 4] for part in edges)
            yield rows(spelt[lang], lists(grams, lengths), times)

    for batch in slices(batches):
        found = _Runs(batch)
        if not len(found.codes):
            continue
        totals = np.bincount(found.lang, minlength=len(found.names))
        yield rows(found.names, lists(np.zeros((len(totals), 1), np.uint64), np.zeros(len(totals), np.int64)), totals)
        none = np.zeros(longest, dtype=bool)
        first = _held(bits, found.codes)
        second = np.append(found.joined & _held(bits, found.pairs), none)
        further = np.append(found.joined_twice & _held(bits, found.triples), none)
        padded = np.append(found.codes, np.zeros(max(longest, COUNTED), np.uint64))
        if places is not None:
            shelf = batch.column("shelf").to_numpy()[found.words.text_of]
            counted = (found.codes, first), (found.pairs, second), (found.triples, further)
            parts = []
            for n, (codes, frequent) in enumerate(counted[:longest], 1):
                at = np.flatnonzero(frequent)
                at = at[_spelt_here(places, codes[at], shelf[at])]
                parts.append((codes[at], at, np.full(len(at), n)))
            codes, at, lengths = (np.concatenate(part) for part in zip(*parts))
            codes, one = np.unique(codes, return_index=True)
            new = np.array([code not in known for code in codes.tolist()], dtype=bool)
            codes, at, lengths = codes[new], at[one[new]], lengths[one[new]]
            known.update(codes.tolist())
            ends = np.append(found.words.starts, len(found.words.data))
            texts = [found.words.data[ends[i]:ends[i + 1]].tobytes().rstrip(PIECE_ENDS + SPACES).lower().decode()
                     if n == 1 else None for i, n in zip(at.tolist(), lengths.tolist())]
            if len(codes):
                grams = lists(padded[at[:, None] + np.arange(COUNTED)], lengths)
                yield rows([found.names[i] for i in found.lang[at]], grams, np.zeros(len(at), np.int64), codes, texts)
        at = np.flatnonzero(first)
        lengths, alive = np.ones(len(at), np.int64), np.ones(len(at), dtype=bool)
        for k in range(1, longest):
            alive &= second[at] if k == 1 else further[at + k - 2]
            lengths += alive
        at, lengths = at[lengths > above], lengths[lengths > above]
        grams = np.where(np.arange(longest) < lengths[:, None], padded[at[:, None] + np.arange(longest)], np.uint64(0))
        own = np.array([names.setdefault(name, len(names)) for name in found.names])
        waiting.append([runs(grams.ravel(), longest)[::longest] if len(at) else padded[:0],
                        own[found.lang[at]], lengths, grams, np.ones(len(at), np.int64)])
        size += len(at)
        if size > MOST_WAITING:
            waiting = [added_up()]
            size = len(waiting[0][0])
            if size > MOST_WAITING // 2:
                yield from handed_on(waiting[0])
                waiting, size = [], 0
    if waiting:
        yield from handed_on(added_up())


def find_phrases(docs: DataFrame, longest: int = 5, min_count: int = 100, top: int = 2000, absorbed_percent: int = 100,
                 text_column: str = "text", lang_column: str = "lang", id_column: str | None = None) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words that stand together most surely.

    A-Z are read as a-z. Phrases lie between punctuation marks and line ends. ``a`` is how often a phrase
    occurs, overlaps included, and ``n`` the number of all words of the language. Cut in two, its parts
    occur ``l`` and ``r`` times; ``score`` is 1000 a n / (l r), rounded down, for the cut where it is least
    (the first such). Phrases under ``min_count`` don't count. Neither do those inside a longer one that
    occurs ``absorbed_percent`` percent as often. Equal scores are ordered by ``a``, then by phrase. Null
    texts have no words, a null language is ``und``, and without texts there are no phrases. Rows that are
    repeated count each time. An ``id_column`` changes no result; it saves work where many texts are equal.
    """
    if longest < 2 or min_count < 1 or not 0 < absorbed_percent <= 100:
        raise ValueError("longest must be at least 2, min_count at least 1, and absorbed_percent from 1 to 100")
    told_by = [docs[f"`{c}`"] for c in (text_column, id_column) if c is not None]
    texts = docs.select(docs[f"`{text_column}`"].alias("text"),
                        F.coalesce(docs[f"`{lang_column}`"].cast("string"), F.lit("und")).alias("lang"),
                        F.shiftrightunsigned(F.xxhash64(*told_by), 64 - SHELF_BITS).cast("short").alias("shelf"))
    # Tasks have added up what they can; dealt by code first, the rows aren't added up (and spilled) there again.
    counted = (texts.mapInArrow(_count, "code long, shelf short, times long").repartition("code").groupBy("code")
               .agg(F.min("shelf").alias("shelf"), F.sum("times").alias("a")).filter(F.col("a") >= min_count))
    counted = stored(counted, "counted")
    send = docs.sparkSession.sparkContext.broadcast
    bits, places = send(_bits(counted)), send(_bits(_places(counted)))
    edges = stored(texts.mapInArrow(lambda batches: _edges(batches, bits.value, longest, COUNTED, places.value), EDGES),
                   "edges")

    totals = edges.filter(F.size("gram") == 0).groupBy("lang").agg(F.sum("times").alias("n"))
    spelt = edges.filter("code is not null").dropDuplicates(["code"]).join(counted, "code")
    lexicon = edges.filter("word is not null").groupBy("code").agg(F.min("word").alias("word"))
    flow = (edges.filter(F.size("gram") > COUNTED)
            .select("lang", "times", F.explode(F.transform(F.sequence(F.lit(COUNTED + 1), F.size("gram")),
                                                           lambda k: F.slice("gram", F.lit(1), k))).alias("gram"))
            .groupBy("lang", "gram").agg(F.sum("times").alias("a")).filter(F.col("a") >= min_count)
            .unionByName(spelt.select("lang", "gram", "a")))
    flow = stored(flow, "flow")
    phrases = flow.filter(F.size("gram") > 1)

    # A longer phrase that absorbs one absorbs all between them, so one word more on either side is enough.
    last = F.size("gram") - 1
    parts = F.array(F.slice("gram", F.lit(1), last), F.slice("gram", F.lit(2), last))
    longer = (phrases.filter(F.size("gram") > 2).select(F.explode(parts).alias("gram"), F.col("a").alias("within"))
              .groupBy("gram").agg(F.max("within").alias("within")))
    phrases = (phrases.join(longer, "gram", "left")
               .filter(F.col("within").isNull() | (100 * F.col("within") < absorbed_percent * F.col("a"))).drop("within"))

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("gram") - 1)).alias("cut"))
    cuts = cuts.withColumns({"first": F.slice("gram", F.lit(1), F.col("cut")),
                             "rest": F.slice("gram", F.col("cut") + 1, F.size("gram") - F.col("cut"))})
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    scored = (cuts.join(flow.select(F.col("gram").alias("first"), F.col("a").alias("l")), "first")
              .join(flow.select(F.col("gram").alias("rest"), F.col("a").alias("r")), "rest")
              .join(totals, "lang")
              .withColumns({"x": exact("a") * exact("n") * 1000, "y": exact("l") * exact("r")})
              .groupBy("lang", "gram", "a", "n")
              .agg(F.min(F.struct(F.expr("x div y").alias("score"), "cut", "l", "r")).alias("best"))
              .select("lang", "gram", "a", "n", "best.*"))
    by_score = [F.desc("score"), F.desc("a")]
    first = stored(scored.withColumn("_place", F.rank().over(Window.partitionBy("lang").orderBy(*by_score)))
                   .filter(F.col("_place") <= top).drop("_place", "cut"), "first")
    spelt = (first.select("gram", F.posexplode("gram").alias("at", "code")).join(lexicon, "code")
             .groupBy("gram").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
             .select("gram", F.array_join(F.col("words.word"), " ").alias("phrase")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*by_score, "phrase"))
    return (first.join(spelt, "gram").withColumn("rank", place.cast("long")).filter(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
