"""The corpus stages on small tables. All texts here are made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def prose(name, n=150, changed=()):
    return " ".join(f"{name}{'x' if k in changed else ''}{k}" for k in range(n))


def test_near_copies_leave_the_corpus(spark, documents):
    # 131 of 161 runs of five words are shared: 81 percent
    docs = documents([prose("a"), prose("a", changed=(30, 70, 110)), prose("b")])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_stages_tell_documents_without_an_id_or_with_a_shared_one_apart(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "SHARES", {"toxic": 0.5, "other": 0.5})  # each document is used once
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    good = [(None, prose("a")), (None, prose("b")), (7, prose("c")), (7, prose("d")), (8, prose("e"))]
    near = [(9, prose("e", changed=(40,))), (None, prose("e", changed=(90,)))]
    docs = documents([*good, *near, good[0], (None, "too short"), (7, "too short")])
    texts = lambda rows: sorted((r.doc_id or 0, r.text) for r in rows.collect())
    expected = lambda rows: sorted((i or 0, t) for i, t in rows)

    docs = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert texts(docs) == expected([*good, *near, good[0]])
    docs = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert texts(docs) == expected(good)
    docs = corpus_pipeline.mix_to_weights(spark, docs, str(tmp_path))
    assert texts(docs) == expected(good)
