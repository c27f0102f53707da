"""Link documents whose sets of word n-grams are alike, and find the groups they form.

The hash order of all n-grams is cut into fragments, vertically through every document's set. This
is used twice:

* Two sets that are alike differ in at most ``k`` n-grams, so with more than ``k`` fragments they agree
  on one of them entirely. Documents meet only in such a fragment. If a set fills more than ``k``
  fragments, one of these is the same in both, and its empty ones needn't be looked at. ``k`` grows with
  the size of the sets, so sizes are cut into classes, and a document joins in its own class and in the
  next.
* The overlap of two documents that met is counted fragment by fragment, and summed per pair.

Documents with equal sets are joined as one. In a large group of near copies each one is compared
with a typical one first, that with which it shares most fragments; after that, only documents that are still in different groups are, and
of these only pairs whose parity sketches don't prove them too different. So no group is expanded
into all of its pairs, and yet no link between two groups is missed.

A short sketch of fixed size sorts out most pairs where they meet. A longer one, which grows with the
text, then leaves little more than the pairs that are alike, and n-grams are only moved for these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitefold.llm.key_filter import KeyFilter
from sitefold.llm.storage import cut, stored
from sitefold.llm.words import mix, runs, slices, whole_runs, words_of
from sitefold.operators.graph import connected_components

# Fragments in which overlaps are counted; they bound the memory that a very long text needs.
FRAGMENTS = 16
# Words of 64 bits in a short parity sketch, and at most in a long one.
SKETCH = 8
LONG_SKETCH = 1 << 14


def _sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of all texts in hash order per text, and how many each text has."""
    words = words_of(texts, fold_case=True)
    at = whole_runs(words, length)
    codes, owner = runs(words.codes, length)[at], words.text_of[at]
    for size in range(1, length):  # a shorter text is one n-gram
        short = words.first[:-1][words.counts == size]
        codes = np.concatenate([codes, runs(words.codes, size)[short] if len(short) else codes[:0]])
        owner = np.concatenate([owner, np.flatnonzero(words.counts == size)])
    order = np.argsort(codes)
    order = order[np.argsort(owner[order].astype(np.int32), kind="stable")]
    codes, owner = codes[order], owner[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
    return codes[new], np.bincount(owner[new], minlength=len(texts))


def _sums(values: np.ndarray, counts: np.ndarray, how=np.add) -> np.ndarray:
    """One value per text from those of its n-grams; 0 for an empty text."""
    out = np.zeros(len(counts), np.uint64)
    filled = counts > 0
    if filled.any():
        out[filled] = how.reduceat(values, (np.cumsum(counts) - counts)[filled])
    return out


def _parities(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parity sketches: long ones, where each ends, and short ones, a row per text.

    A bit tells whether an odd number of n-grams fall on it, so two sets differ in at least as many n-grams
    as their sketches do in bits. A long sketch has a bit or two for each n-gram. Its length is a power of
    two: folded, it equals a shorter sketch of the same set.
    """
    sizes = SKETCH << np.ceil(np.log2(np.clip(counts / (64 * SKETCH), 1, LONG_SKETCH // SKETCH))).astype(np.int64)
    ends = np.cumsum(sizes)
    word = (codes >> np.uint64(6)) & np.repeat(sizes - 1, counts).astype(np.uint64)
    long = np.zeros(int(sizes.sum()), np.uint64)
    np.bitwise_xor.at(long, np.repeat(ends - sizes, counts) + word.astype(np.int64),
                      np.uint64(1) << (codes & np.uint64(63)))
    short = np.bitwise_xor.reduceat(long.reshape(-1, SKETCH), (ends - sizes) // SKETCH, axis=0)
    return long, ends, short


def _bits_apart(a: str, b: str) -> Column:
    """In how many bits two long sketches differ, the longer one folded to the length of the other."""
    less = F.size(a) <= F.size(b)
    short, long = F.when(less, F.col(a)).otherwise(F.col(b)), F.when(less, F.col(b)).otherwise(F.col(a))
    both = F.struct(short.alias("short"), long.alias("long"))

    def bits(pair: Column) -> Column:
        step = F.size(pair["short"])
        folded = lambda at: F.aggregate(F.sequence(at, F.size(pair["long"]) - 1, step), F.lit(0).cast("long"),
                                        lambda sum_, k: sum_.bitwiseXOR(F.get(pair["long"], k)))
        return F.aggregate(F.transform(pair["short"], lambda word, at: F.bit_count(word.bitwiseXOR(folded(at)))),
                           F.lit(0), lambda sum_, n: sum_ + n)

    return F.get(F.transform(F.array(both), bits), F.lit(0))


def size_classes(percent: int, largest: int) -> np.ndarray:
    """First size of each class: sets of alike documents lie in one class or in two neighbours."""
    out = [1]
    while out[-1] <= largest:
        out.append(out[-1] * 100 // percent + 1)
    return np.array([*out, out[-1] * 100 // percent + 1])


def _set_codes(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return mix(_sums(mix(codes), counts) + counts.astype(np.uint64))


def _signatures(codes: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The content of every fragment of every text as one number, and which text it belongs to."""
    starts = size_classes(percent, int(counts.max(initial=1)))
    own = np.searchsorted(starts, counts, side="right") - 1
    out, texts = [], []
    for kind in (own, own + 1):
        largest = starts[np.minimum(kind + 1, len(starts) - 1)] - 1
        most = 2 * largest * (100 - percent) // (100 + percent)  # n-grams in which alike sets differ
        # Where no n-gram may differ, only equal sets agree, and these are found without signatures. Some
        # fragments stay empty, so there are a few more than needed.
        pieces = np.where((counts > 0) & (most > 0), most + 1 + (most + 9) // 10, 0)
        used = np.repeat(pieces > 0, counts)
        grams = codes[used]
        per_gram = np.repeat(pieces, counts)[used].astype(np.uint64)
        base = np.cumsum(pieces) - pieces
        fragment = (((grams >> np.uint64(32)) * per_gram) >> np.uint64(32)).astype(np.int64)
        place = np.repeat(base, counts)[used] + fragment
        content = np.zeros(int(pieces.sum()), np.uint64)
        if len(place):
            first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            content[place[first]] = np.add.reduceat(mix(grams), first)
        text = np.repeat(np.arange(len(counts)), pieces)
        number = np.arange(len(content)) - np.repeat(base, pieces) + (np.repeat(kind, pieces) << 32)
        filled = np.zeros(len(content), dtype=bool)
        filled[place] = True
        needed = filled | (np.bincount(text[filled], minlength=len(counts)) <= most)[text]
        out.append(mix(content ^ mix(number.astype(np.uint64)))[needed])
        texts.append(text[needed])
    return np.concatenate(out), np.concatenate(texts)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))


def _overlaps(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b`` with sizes) that are alike: overlaps counted per fragment and summed."""
    left = segments.select(F.col("set").alias("a"), "fragment", F.col("grams").alias("left"))
    right = segments.select(F.col("set").alias("b"), "fragment", F.col("grams").alias("right"))
    shared = (pairs.join(left, "a").join(right, ["b", "fragment"])
              .groupBy("a", "b", "n_a", "n_b")
              .agg(F.sum(F.size(F.array_intersect("left", "right"))).alias("shared")))
    return (shared.filter(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared")))
            .select("a", "b"))


def link_documents(docs: DataFrame, length: int = 3, percent: int = 90, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Groups of documents that links connect.

    Words are separated by white space, and A-Z are read as a-z. A document's set has its distinct
    runs of ``length`` words, or all its words as one run if there are fewer. Two documents are
    linked if ``percent`` percent of the union of their sets lies in both. Returns the id,
    ``n_shingles`` (the set's size) and ``component_id``, the smallest id of the group. A null or
    empty text has an empty set and is linked with nothing; neither is a row whose id is null.
    Repeated rows belong to one group.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    texts = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    sketch = [f"s{k}" for k in range(SKETCH)]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, counts = _sets(batch.column("text"), length)
            long, ends, short = _parities(codes, counts)
            parity = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), _long(long))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), _long(counts), _long(_set_codes(codes, counts)), parity,
                 *(_long(column.copy()) for column in short.T)], ["id", "n", "set", "parity", *sketch])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, counts = _sets(batch.column("text"), length)
            signature, text = _signatures(codes, counts, percent)
            yield pa.RecordBatch.from_arrays(
                [_long(signature), _long(_set_codes(codes, counts)[text])], ["signature", "set"])

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, counts = _sets(batch.column("text"), length)
            place = np.repeat(np.arange(len(counts)), counts) * FRAGMENTS + (codes >> np.uint64(60)).astype(np.int64)
            first = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if len(place) else place
            yield pa.RecordBatch.from_arrays(
                [_long(_set_codes(codes, counts)[place[first] // FRAGMENTS]), _long(place[first] % FRAGMENTS),
                 pa.ListArray.from_arrays(pa.array(np.append(first, len(place)), pa.int32()), _long(codes))],
                ["set", "fragment", "grams"])

    members = stored(texts.mapInArrow(summarise, "id long, n long, set long, parity array<long>, "
                                      + ", ".join(f"{s} long" for s in sketch)), "sets")
    filled = members.filter("n > 0 and id is not null")
    sets = filled.groupBy("set").agg(F.min("id").alias("first"), F.first("n").alias("n"),
                                     F.first("parity").alias("parity"), *(F.first(s).alias(s) for s in sketch))
    by_signature = Window.partitionBy("signature").orderBy("set")
    met = (texts.filter("id is not null").mapInArrow(sign, "signature long, set long")
           .withColumn("before", F.lag("set").over(by_signature))
           .withColumn("after", F.lead("set").over(by_signature))
           .filter("before != set or after != set").select("signature", "set").distinct())
    met = stored(met, "met")
    typical = met.groupBy("set").agg(F.count(F.lit(1)).alias("shared"))
    known = stored(sets.join(typical, "set"), "known")
    met = met.join(known.drop("parity"), "set")

    def side(name: str) -> list:
        return [F.col("set").alias(name), F.col("n").alias(f"n_{name}"), F.col("first").alias(f"first_{name}"),
                *(F.col(s).alias(f"{s}_{name}") for s in sketch)]

    # Sets that differ in more n-grams than this are not alike; a sketch shows at most the difference.
    most = F.floor((F.col("n_a") + F.col("n_b")) * (100 - percent) / (100 + percent))
    apart = sum((F.bit_count(F.col(f"{s}_a").bitwiseXOR(F.col(f"{s}_b"))) for s in sketch), F.lit(0))
    near = apart <= most
    ends = ["a", "b", "n_a", "n_b", "first_a", "first_b"]

    centre = (met.groupBy("signature").agg(F.max(F.struct("shared", "set")).alias("top"))
              .select("signature", F.col("top.set").alias("b")))
    stars = (met.join(centre, "signature").filter("set != b")
             .groupBy("set", "b").agg(F.count(F.lit(1)).alias("together"))
             .join(known.select(*side("a"), "set"), "set").join(known.select(*side("b")), "b").filter(near)
             .groupBy("a").agg(F.max_by(F.struct(*ends), F.struct("together", "b")).alias("star")).select("star.*"))

    def alike(pairs: DataFrame) -> DataFrame:
        """Those of the pairs that are linked, as ``a`` and ``b``."""
        parity = lambda name: known.select(F.col("set").alias(name), F.col("parity").alias(f"parity_{name}"))
        pairs = stored(pairs.join(parity("a"), "a").join(parity("b"), "b")
                       .filter(_bits_apart("parity_a", "parity_b") <= most).select(*ends), "pairs")
        # The first document of each set stands for it; only those in a pair are needed again.
        wanted = pairs.select(F.explode(F.array("first_a", "first_b")).alias("id")).distinct()
        chosen = KeyFilter(wanted).chooser("id")
        segments = stored(texts.mapInArrow(lambda batches: segment(chosen(batches)),
                                           "set long, fragment long, grams array<long>")
                          .dropDuplicates(["set", "fragment"]), "segments")
        return cut(_overlaps(pairs.select("a", "b", "n_a", "n_b"), segments, percent))

    links = alike(stars)

    groups = connected_components(known.select(F.col("set").alias("node")),
                                  links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    grouped = stored(met.join(groups.withColumnRenamed("node", "set"), "set"), "grouped")
    split = (grouped.groupBy("signature").agg(F.min("label").alias("low"), F.max("label").alias("high"))
             .filter("low != high").select("signature"))
    grouped = grouped.join(split, "signature")
    rest = (grouped.select("signature", F.col("label").alias("label_a"), *side("a"))
            .join(grouped.select("signature", F.col("label").alias("label_b"), *side("b")), "signature")
            .filter((F.col("a") < F.col("b")) & (F.col("label_a") != F.col("label_b")) & near)
            .select(*ends).distinct())
    links = links.unionByName(alike(rest))

    groups = connected_components(known.select(F.col("set").alias("node")),
                                  links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    # A group's id is the smallest document id of all its sets.
    lowest = (groups.join(known.select(F.col("set").alias("node"), "first"), "node")
              .withColumn("lowest", F.min("first").over(Window.partitionBy("label")))
              .select(F.col("node").alias("set"), "lowest"))
    of_set = sets.select("set", "first").join(lowest, "set", "left").select(
        F.col("set").alias("_set"), F.coalesce("lowest", "first").alias("component_id"))
    return (members.join(of_set, (F.col("set") == F.col("_set")) & (F.col("n") > 0) & F.col("id").isNotNull(), "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))
