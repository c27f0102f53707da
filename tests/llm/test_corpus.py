"""Operators that compare documents with each other, against brute force. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitefold.llm.packing import pack, pack_documents, sequence_sizes
from sitefold.llm.repeated_lines import delete_repeated_lines
from sitefold.llm.repeated_passages import remove_repeats
from sitefold.llm.shingle_join import _bits_apart, _parities, link_documents, size_classes
from sitefold.llm.source_mixing import fit_rates, mix_domains
from sitefold.llm.storage import sample_rows
from sitefold.llm.url_filter import build_cascade, filter_urls
from sitefold.llm.vector_search import top_products

WORD = re.compile("[^\x20\x09-\x0D]+")


def corpus(seed=1):
    """Texts with near copies at all distances, shared passages, exact copies and odd ones."""
    rng = random.Random(seed)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage, base, out = prose(45), prose(150), []
    for k in range(60):
        text = list(base)
        for _ in range(rng.randrange(7)):
            text[rng.randrange(len(text))] = f"n{rng.randrange(10 ** 6)}"
        out.append(" ".join(text))
    for k in range(40):
        text = prose(rng.randrange(5, 120))
        at = rng.randrange(len(text))
        out.append(" ".join(text[:at] + (passage if k % 2 else []) + text[at:]))
    return [*out, out[0], out[0].upper(), None, "", " \n ", "one two", "One  two", "one", "same " * 300, "same " * 90]


def brute_groups(texts, length, percent):
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80), (2, 55)])
def test_similar_documents(documents, length, percent):
    texts = corpus()
    found = link_documents(documents(texts), length, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(texts, length, percent)


def test_sketches_prove_long_sets_apart_that_are_half_alike(spark):
    rng = np.random.default_rng(3)
    grams = rng.integers(0, 2 ** 64, 40_000, dtype=np.uint64)
    # the first set against itself, one with 4 percent fewer, a longer one, and one that shares 60 percent of all
    sets = [grams[:4000], grams[:3840], grams[:4400], grams[1000:5000], grams[:0]]
    long, ends, short = _parities(np.concatenate(sets), np.array([len(s) for s in sets]))
    assert len({int(n) for n in np.diff(ends, prepend=0)}) == 3  # of different lengths, which are folded
    assert short.shape == (len(sets), 8)
    parts = [part.view(np.int64).tolist() for part in np.split(long, ends[:-1])]
    rows = spark.createDataFrame([(i, parts[0], part) for i, part in enumerate(parts)], "i int, a array<long>, b array<long>")
    apart = {r.i: r.n for r in rows.select("i", _bits_apart("a", "b").alias("n")).collect()}
    turned = {r.i: r.n for r in rows.select("i", _bits_apart("b", "a").alias("n")).collect()}
    assert apart == turned
    for i, other in enumerate(sets):
        assert apart[i] <= len(np.setxor1d(sets[0], other))
    most = 8000 * 20 // 180  # n-grams in which sets of this size differ if 80 percent are shared
    assert apart[0] == 0 and apart[1] > 100 and apart[3] > most


def test_sizes_of_alike_sets_lie_in_neighbouring_classes():
    starts = size_classes(90, 3000)
    for n in range(1, 2700):
        kinds = np.searchsorted(starts, [n, n * 100 // 90], side="right")
        assert kinds[1] - kinds[0] <= 1


def test_similar_documents_of_an_empty_table(documents):
    assert link_documents(documents(["a"]).limit(0)).count() == 0


def test_repeated_passages(documents):
    texts, window = corpus(2), 20
    words = [WORD.findall(t or "") for t in texts]
    times = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    rows = remove_repeats(documents(texts), window).collect()
    assert len(rows) == len(texts)
    for r in rows:
        w = words[r.doc_id]
        gone = {i + k for i in range(len(w) - window + 1) if times[tuple(w[i:i + window])] > 1 for k in range(window)}
        assert (r.n_words, r.n_removed, r.kept) == (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
        assert sum(p.end - p.start for p in r.passages) == len(gone)


def brute_lines(texts, least):
    lines = [[x for x in (t or "").split("\n") if x.strip()] for t in texts]
    seen, gone = set(), defaultdict(set)
    for doc, own in enumerate(lines):
        for i in range(len(own) - least + 1):
            run = tuple(own[i:i + least])
            if run in seen:
                gone[doc] |= set(range(i, i + least))
            seen.add(run)
    return {d: (len(own), sorted(gone[d])) for d, own in enumerate(lines)}


@pytest.mark.parametrize("least", [1, 2, 3, 4])
def test_repeated_lines(documents, least):
    rng = random.Random(5)
    texts = ["\n".join(rng.choice("abcdef") * 3 for _ in range(rng.randrange(12))) for _ in range(40)]
    texts += [None, "", "\n\n", "head\n\nbody one\nbody two", "head\n\nbody one\nbody two"]
    rows = delete_repeated_lines(documents(texts), least).collect()
    assert {r.row.doc_id: (r.n_lines, r.gone) for r in rows} == brute_lines(texts, least)
    for r in rows:
        own = [x for x in (r.row.text or "").split("\n") if x.strip()]
        assert r.text == (r.row.text if not r.gone else "\n".join(x for i, x in enumerate(own) if i not in set(r.gone)))


def test_a_long_repeated_line_counts_alone(documents):
    line = lambda n: " ".join(f"w{k}" for k in range(n))
    texts = [line(51), f"head\n  {line(51)}\nend", f"top\n{line(51)}\nlast", line(51), line(50), line(50),
             f"{line(60)}\nx\n{line(60)}", f"{line(60)}\nx"]
    rows = {r.row.doc_id: (r.gone, r.text) for r in delete_repeated_lines(documents(texts)).collect()}
    # the indented line differs from the others; two lines in a row go together
    assert rows == {0: ([], texts[0]), 1: ([], texts[1]), 2: ([1], "top\nlast"), 3: ([0], ""), 4: ([], texts[4]),
                    5: ([], texts[5]), 6: ([2], f"{line(60)}\nx"), 7: ([0, 1], "")}


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_pieces_give_back_every_id(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = [*corpus(3), "It's   DON'T, stop.", "<|endoftext|> x <|ENDOFTEXT|>", "É́ ﬁ İ 🙂, end.", "x" * 900]
    rows = pack_documents(documents(texts), tokenizer_file(), capacity=256).collect()
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in texts]
    covered, filled = Counter(), defaultdict(list)
    for r in rows:
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        covered.update((r.doc_id, i) for i in range(r.start, r.start + r.length))
        filled[r.sequence_id].append((r.offset, r.length))
    assert covered == Counter((d, i) for d, own in enumerate(ids) for i in range(len(own)))
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0


def test_packing_balances_cost():
    lengths = np.random.default_rng(1).integers(1, 3000, 800)
    pieces, n = pack(lengths, 4096, 12_288.0)
    cost = np.zeros(n)
    for p in pieces:
        cost[p.sequence] += p.length + p.length ** 2 / 12_288.0
    full = np.array(sequence_sizes(int(lengths.sum()), 4096)) == 4096
    assert cost[full].std() < 0.05 * cost[full].mean()


def test_vector_search(spark):
    rng = np.random.default_rng(2)
    vectors = [rng.normal(size=8).round(1) * rng.choice([0.1, 1, 5]) for _ in range(300)]
    vectors += [vectors[3]] * 40 + [np.zeros(8), vectors[0][:5]]
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)]
    # rows that take no part
    rows += [(1000, None, 1), (1001, [1.0, None], 1), (1002, [float("nan")] * 8, 1), (1020, [float("inf")], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int").repartition(4)
    whole = np.array([np.pad(np.floor(64 * v), (0, 8 - len(v))) for v in vectors]).astype(int)
    want = {}
    for q in range(0, len(vectors), 20):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in range(len(vectors)) if i != q)[:7]
        want.update({(q, r + 1): (i, -s) for r, (s, i) in enumerate(scores)})
    found = top_products(table, F.col("vec_id") % 20 == 0, k=7).collect()
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found} == want


def test_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(60_000).select(F.xxhash64("id").alias("code"))
    listed = spark.range(0, 60_000, 7).select(F.xxhash64("id").alias("code"))
    cascade = build_cascade(listed, universe)
    codes = np.array([r.code for r in spark.range(60_000).select(F.xxhash64("id").alias("code")).collect()]).view(np.uint64)
    assert np.flatnonzero(cascade.holds(codes)).tolist() == list(range(0, 60_000, 7))
    assert len(cascade.levels) > 1


def test_url_verdicts(spark):
    urls = {"http://a.example.org/es/1?x": ("org/", "allow"), "https://X.ORG": (None, "allow"), "https://x.org/": ("org/", "allow"),
            "http://bad.org/en/12#t": ("bad.org/en/1", "block"), "http://notbad.org/en/12": ("org/", "allow"),
            "http://bad.org/en/2": ("org/", "allow"), "no address": (None, "allow"), "": (None, "allow"),
            "x://h?://y/z": (None, "allow"), "http://a.com/de/": ("com/de/", "block"), "http://a.com/d": (None, "allow")}
    rows = [(i, u, None) for i, u in enumerate([*urls, None])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    found = {r.url_id: (r.rule, r.verdict) for r in filter_urls(
        pages.withColumnRenamed("page_id", "url_id"), ["org/"], ["bad.org/en/1", "com/de/"], id_column="url_id").collect()}
    assert found == dict(enumerate([*urls.values(), (None, "allow")]))
    assert filter_urls(pages.limit(0), ["org/"], []).count() == 0


def test_mixing_reaches_the_shares(spark, documents):
    rng = random.Random(4)
    kind = lambda i: "rude" if i % 5 == 0 else "kind"
    texts = [" ".join(rng.choice([f"w{rng.randrange(300)}", kind(i)]) for _ in range(60)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 400, 2)], "doc_id long, toxic int")
    mixed = mix_domains(documents([*texts, None, ""]), labels, {"bad": "toxic = 1", "good": "toxic = 0"},
                        {"bad": 0.05, "good": 0.95}, "good").collect()
    assert len(mixed) == 402 and all(r.rate >= 0 for r in mixed)
    used = sum(r.rate * r.tokens for r in mixed)
    assert sum(r.rate * r.tokens * r.posteriors[0] for r in mixed) == pytest.approx(0.05 * used, rel=0.01)
    held_out = [r for r in mixed if r.doc_id % 2 and r.doc_id < 400]
    right = sum((r.posteriors[0] > 0.5) == (r.doc_id % 5 == 0) for r in held_out)
    assert right > 0.95 * len(held_out)


def test_mixing_finds_rude_text_of_a_rare_language(spark, documents):
    rng = random.Random(6)
    prose = lambda: " ".join(f"w{rng.randrange(300)}" for _ in range(30))
    common = " ".join(f"rude{k}" for k in range(120))  # made up: each tells more than the rare word
    kinds = ["", common, "", common, "", "", "", "", "", "grob"]
    texts = [f"{prose()} {kinds[i // 2 % 10]}" for i in range(600)]
    labels = spark.createDataFrame([(i, int(kinds[i // 2 % 10] != "")) for i in range(0, 600, 2)], "doc_id long, toxic int")
    mixed = mix_domains(documents(texts), labels, {"bad": "toxic = 1", "good": "toxic = 0"},
                        {"bad": 0.05, "good": 0.95}, "good").collect()
    rare = [r.posteriors[0] > 0.5 for r in mixed if r.doc_id % 2 and kinds[r.doc_id // 2 % 10] == "grob"]
    assert len(rare) == 30 and sum(rare) > 25


def test_mixing_without_labels_keeps_everything(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    mixed = mix_domains(documents(["a b", "c"]), labels, {"bad": "toxic = 1", "good": "toxic = 0"},
                        {"bad": 0.5, "good": 0.5}, "good").collect()
    assert [r.copies for r in mixed] == [1, 1]


def test_rates_for_targets_out_of_reach(spark):
    members = spark.createDataFrame([(10, [1.0, 0.0]), (30, [1.0, 0.0])], "tokens long, posteriors array<double>")
    pull = fit_rates(members, [0.5, 0.5], main=0)
    assert pull[0] == pytest.approx(0)  # no text belongs to the second domain; the first keeps its size


def test_samples_are_the_lowest_hashes_whatever_the_partitions(spark):
    rows = spark.range(30_000)
    few = sample_rows(rows.repartition(7), "id", 500)
    want = rows.orderBy(F.xxhash64("id"), "id").limit(500)
    assert [r.id for r in few.collect()] == [r.id for r in want.collect()]
    assert sample_rows(rows, "id", 40_000).count() == 30_000
    assert sample_rows(rows.limit(0), "id", 5).count() == 0
