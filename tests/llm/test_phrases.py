"""Phrases against a plain count of all word runs, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sitefold.llm import phrases

COLUMNS = "text string, lang string, gram string, a string, n string"


def plain(docs, longest, min_count, top, percent):
    counts, total = {}, Counter()
    for text, lang, *_ in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.setdefault(lang, Counter()).update(
                tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        wanted = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {q for p, b in wanted.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  for q in [p[i:i + k]] if 100 * b >= percent * f[q]}
        rows = []
        for p, a in wanted.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                     for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def texts(seed, n):
    pick = random.Random(seed)
    words = ["The", "the", "of", "New", "york", "CITY", "Été", "été", "x", "in\xa0one", "a b", "0"]
    joins = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ; ", "\x0b", "\x1c"]
    out = [(None, "en"), ("", "en"), (" .,\n", None), ("new york city " * 3000, "en"), ("alone", "")]
    for k in range(n):
        text = "".join(pick.choice(words[:3 + k % 10]) + pick.choice(joins) for _ in range(pick.randrange(40)))
        out.append((text + "new york city hall " * (k % 3), [None, "en", "de", "und"][k % 4]))
    return [(*row, "g", None, "n") for row in out]


@pytest.mark.parametrize("longest, min_count, top, percent", [(5, 12, 2000, 100), (5, 30, 7, 100), (3, 5, 2000, 60)])
def test_phrases_match_plain_counts(spark, monkeypatch, longest, min_count, top, percent):
    docs = texts(longest * min_count, 400)
    made = spark.createDataFrame(docs, COLUMNS).repartition(4)
    got = phrases.find_phrases(made, longest, min_count, top, percent)
    assert sorted(tuple(r) for r in got.collect()) == plain(docs, longest, min_count, top, percent)


def test_small_filter_and_batches_change_nothing(spark):
    import numpy as np
    import pyarrow as pa
    rows = [r[:2] for r in texts(1, 60)]
    batch = pa.RecordBatch.from_arrays([pa.array([t for t, _ in rows], pa.string()),
                                        pa.array([lang or "und" for _, lang in rows])], ["text", "lang"])
    everything = np.full(1 << (phrases.FILTER_BITS - 6), 2 ** 64 - 1, np.uint64)
    flows = []
    for parts in ([batch], [batch.slice(k, 1) for k in range(len(rows))]):
        flow = Counter()
        for edges in phrases._edges(iter(parts), everything, 4):
            for e in edges.to_pylist():
                flow[e["lang"], tuple(e["gram"])] += e["times"]
        flows.append(+flow)
    assert flows[0] == flows[1] and sum(n for (_, gram), n in flows[0].items() if gram) == sum(
        n for (_, gram), n in flows[0].items() if not gram)


@pytest.mark.parametrize("copies", [False, True])
def test_tasks_do_not_all_hand_on_the_same_runs(spark, monkeypatch, copies):
    pick = random.Random(5)
    words = [f"w{k}" for k in range(12)]
    docs = [(k, " ".join(pick.choices(words, k=60)), "en") for k in range(1 if copies else 320)]
    docs = [(k, docs[k % len(docs)][1], "en") for k in range(320)]
    made = spark.createDataFrame(docs, "id long, text string, lang string").repartition(40)
    kept, stored = {}, phrases.stored
    monkeypatch.setattr(phrases, "stored", lambda df, label: kept.setdefault(label, stored(df, label)))
    got = phrases.find_phrases(made, min_count=20, id_column="id")
    assert sorted(tuple(r) for r in got.collect()) == plain([d[1:] for d in docs], 5, 20, 2000, 100)
    short = kept["edges"].filter("size(gram) between 1 and 3")
    assert short.count() < 8 * short.select("gram").distinct().count()


def test_no_texts_no_phrases(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert phrases.find_phrases(none).count() == 0
    assert phrases.find_phrases(spark.createDataFrame([(None, None, "", "", "")], COLUMNS)).count() == 0
    with pytest.raises(ValueError):
        phrases.find_phrases(none, longest=1)
