"""Allow or block web addresses by lists of hosts and paths, without joining the lists.

An entry such as ``example.org/en/`` covers the host, its subdomains and every path that starts like
it. A page's address is expanded into all the entries that could cover it. Whether one of these keys
is listed is answered by a cascade of Bloom filters:

* level 0 holds the listed keys; some other keys of the corpus pass it by mistake;
* level 1 holds exactly those; some listed keys pass it by mistake;
* level 2 holds these, and so on until no mistake is left.

Since the levels are built over all keys of the corpus, the answer is exact for every one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitefold.llm.storage import cut
from sitefold.llm.words import mix

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Bits per key of the first level and of the others, and hash functions of each.
BITS, LATER_BITS, HASHES = 10, 4, 3
# Largest level that is sent to all tasks, about 400 million listed keys.
MAX_LEVEL_BYTES = 512 << 20


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def covering_keys(host: Column, path: Column, labels: int, lengths: list[int]) -> Column:
    """All entries that could cover an address, longest first (equal lengths: last in the alphabet).

    ``labels`` is the greatest number of host labels in the lists, ``lengths`` are their paths'.
    """
    parts = F.split(host, r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
                       lambda n: F.array_join(F.slice(parts, -n, n), "."))
    starts = F.array_compact(F.array(*(
        F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths)))
    keys = F.flatten(F.transform(ends, lambda e: F.transform(starts, lambda s: F.concat(e, s))))
    ranked = F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("key")))
    return F.transform(F.sort_array(ranked, asc=False), lambda r: r["key"])


def _positions(codes: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bits of each code in a level, one column per hash function."""
    seeds = np.arange(1, HASHES + 1, dtype=np.uint64) + np.uint64(HASHES * level)
    return mix(codes[:, None] ^ mix(seeds * np.uint64(0x9E3779B97F4A7C15))) % np.uint64(bits)


class Cascade:
    """Levels of Bloom filters; a key is listed if the first level that refuses it is an odd one."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def passes(self, codes: np.ndarray, level: int) -> np.ndarray:
        words = self.levels[level]
        at = _positions(codes, level, len(words) * 64)
        return ((words[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=1)

    def __contains__(self, code: int) -> bool:
        return bool(self.holds(np.array([code], np.uint64))[0])

    def holds(self, codes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(codes), dtype=bool)
        left = np.arange(len(codes))
        for level in range(len(self.levels)):
            through = self.passes(codes[left], level)
            out[left[~through]] = level % 2 == 1
            left = left[through]
        out[left] = len(self.levels) % 2 == 1
        return out


def bloom_level(keys: DataFrame, level: int, count: int) -> np.ndarray:
    """The filter of ``keys`` (column ``code``): tasks set bits, only the filter's words are collected."""
    bits = 64 * max(1, math.ceil(count * (LATER_BITS if level else BITS) / 64))
    if bits // 8 > MAX_LEVEL_BYTES:
        raise ValueError(f"{count} listed keys need a filter over {MAX_LEVEL_BYTES} bytes; split the list")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _positions(batch.column("code").to_numpy().view(np.uint64), level, bits).ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array((at >> np.uint64(6)).astype(np.int64)),
                 pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))], ["word", "bits"])

    words = np.zeros(bits // 64, np.uint64)
    for word, value in (keys.select("code").mapInArrow(mark, "word long, bits long")
                        .groupBy("word").agg(F.bit_or("bits")).toLocalIterator()):
        words[word] = np.array([value], np.int64).view(np.uint64)[0]
    return words


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that is exact for all of ``universe``; both have a long column ``code``."""
    mine = cut(listed.select("code").distinct())
    others = universe.select("code").distinct().join(mine, "code", "left_anti")
    cascade, turn = Cascade(), [mine, others]
    while count := turn[0].count():
        level = len(cascade.levels)
        cascade.levels.append(bloom_level(turn[0], level, count))

        def wrong(batches: Iterator[pa.RecordBatch], level: int = level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = batch.column("code").to_numpy().view(np.uint64)
                yield batch.filter(pa.array(cascade.passes(codes, level)))

        turn = [cut(turn[1].select("code").mapInArrow(wrong, "code long")), turn[0]]
    return cascade


def filter_urls(pages: DataFrame, allow: list[str], block: list[str], default: str = "allow",
                id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Judge every address by the longest entry that covers it.

    Returns the id, ``host``, ``path``, ``rule`` (the entry, or null) and ``verdict``: ``allow`` or
    ``block``, and ``default`` where no entry fits. An entry is a host and the start of a path, from
    its first slash. A null address or one without ``://`` has an empty host and path and fits
    none. Repeated rows are each judged; an empty table gives an empty result.
    """
    entries = [*allow, *block]
    verdicts: Mapping[str, list[str]] = {"allow": allow, "block": block}
    labels = max((e.partition("/")[0].count(".") + 1 for e in entries), default=1)
    lengths = sorted({len(e) - e.index("/") for e in entries})
    url = F.col("url")
    addresses = (pages.select(pages[id_column].alias("id"), pages[url_column].alias("url"))
                 .select("id", host_of(url).alias("host"), path_of(url).alias("path"))
                 .withColumn("keys", covering_keys(F.col("host"), F.col("path"), labels, lengths))
                 .withColumn("codes", F.transform("keys", lambda k: F.xxhash64(k))))
    universe = cut(addresses.select(F.explode("codes").alias("code")).distinct())
    spark = pages.sparkSession
    cascades = {
        verdict: build_cascade(spark.createDataFrame([(e,) for e in listed], "entry string")
                               .select(F.xxhash64("entry").alias("code")), universe)
        for verdict, listed in verdicts.items() if listed}
    shared = spark.sparkContext.broadcast({v: c.levels for v, c in cascades.items()})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, codes = batch.column("keys"), batch.column("codes")
            flat = codes.flatten().to_numpy().view(np.uint64)
            row = np.repeat(np.arange(len(batch)), np.diff(codes.offsets.to_numpy()))
            first = np.full(len(batch), len(flat), np.int64)
            result = np.full(len(batch), default, dtype=object)
            for verdict, levels in shared.value.items():
                cascade = Cascade()
                cascade.levels = levels
                at = np.flatnonzero(cascade.holds(flat))[::-1]
                mine = np.full(len(batch), len(flat), np.int64)
                mine[row[at]] = at  # the first one is written last
                result[mine < first] = verdict
                first = np.minimum(first, mine)
            rule = keys.flatten().take(pa.array(first, mask=first == len(flat)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("host"), batch.column("path"), rule,
                 pa.array(result, pa.string())], [id_column, "host", "path", "rule", "verdict"])

    kind = dict(pages.dtypes)[id_column]
    return addresses.mapInArrow(judge, f"{id_column} {kind}, host string, path string, rule string, verdict string")
