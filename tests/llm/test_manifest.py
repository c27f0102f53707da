"""Merkle manifests against a plain one, on small documents made up for the tests."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from sitefold.llm import manifest, queries

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grow(nodes: list[str], run: int = 2) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a list of nodes, and for each node its siblings before and after, level by level."""
    paths, owners = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + run, len(nodes))) for k in range(0, len(nodes), run)]
        for at in runs:
            for k in at:
                for leaf in owners[k]:
                    paths[leaf].append(("".join(nodes[j] for j in at if j < k), "".join(nodes[j] for j in at if j > k)))
        nodes, owners = [sha(*(nodes[k] for k in at)) for at in runs], [sum((owners[k] for k in at), []) for at in runs]
    return nodes[0], paths


def plain(rows, run: int = 2) -> dict:
    groups = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, leaf_of(r))):
        groups.setdefault(row[2], []).append(row)
    trees = [grow([leaf_of(r) for r in group], run) for group in groups.values()]
    root, above = grow([top for top, _ in trees], run)
    out = {}
    for group, (top, paths), rest in zip(groups.values(), trees, above):
        for row, path in zip(group, paths):
            out[row] = (top, root, path + rest)
    return out


def documents(sizes):
    out = []
    for lang, n in sizes.items():
        out += [(len(out) + k, f"s{k % 3}", lang, None if k % 5 == 3 else k, None if k % 4 == 1 else f"é text {k}\n" * (k % 3))
                for k in range(n)]
    return out


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 4, "": 1, "de": 2, "fr": 17}, {"en": 70}])
@pytest.mark.parametrize("run", [2, 3])
def test_small_blocks_grow_the_plain_tree(spark, monkeypatch, sizes, run):
    monkeypatch.setattr(manifest, "BLOCK_ROWS", 4)  # so that few rows need several rounds
    rows = documents(sizes)
    docs = spark.createDataFrame(rows, COLUMNS).withColumn("leaf", manifest.row_digest(*map(F.col, COLUMNS.replace(
        " long", "").replace(" string", "").split(", ")))).repartition(5)
    got = manifest.build_manifest(docs, "lang", ["doc_id"], run=run)
    got = got.withColumn("again", manifest.folded(F.col("leaf"), F.col("siblings"))).collect()
    want = plain(rows, run)
    assert len(got) == len(rows)
    for r in got:
        top, root, path = want[tuple(r)[:5]]
        assert (r["subroot"], r["root"], r["again"]) == (top, root, root)
        assert [tuple(s) for s in r["siblings"]] == path


def test_document_manifest_finds_changed_rows(spark, tmp_path):
    rows = documents({"en": 40, "de": 5, None: 3})
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in queries.document_manifest(spark, str(tmp_path)).collect()}
    for row, (top, root, path) in plain(rows).items():
        r, changed = got[row[0]], zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None
        assert (r["leaf"], r["subroot"], r["root"]) == (leaf_of(row), top, root)
        assert r["proof_sha256"] == sha(*(before + after for before, after in path))
        assert r["verified"] == (not changed) == (r["folded_root"] == root)


def test_odd_tables(spark):
    make = lambda rows: spark.createDataFrame(rows, "lang string, doc_id long, leaf string, root string, _at string, _group string")
    assert manifest.build_manifest(make([]), "lang", ["doc_id"]).count() == 0
    same = make([(None, None, sha("a"), "x", "y", "z")] * 3)
    got = manifest.build_manifest(same, "lang", ["doc_id"]).collect()
    assert len(got) == 3 and got[0]["_at"] == "y" and {r["root"] for r in got} == {sha(sha(sha("a") * 2), sha(sha("a")))}
    with pytest.raises(ValueError):
        manifest.build_manifest(same, "lang", ["doc_id"], run=1)
