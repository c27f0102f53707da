"""Audits: SQL statements where they exist, brute-force walks where they do not."""

from __future__ import annotations

import os

import duckdb
import pytest

from sitefold.jobs import audits
from sitefold.operators.graph import connected_components
from tests.conftest import rows_of, same_bag

SQL_JOBS = ["orphan_references", "shared_uuids", "pending_by_site", "late_rows_report",
            "infer_origin_site"]


def _brute_clusters(data_dir):
    rows = duckdb.sql(
        f"SELECT DISTINCT db, person_id, uuid, origin_site, person_id2 "
        f"FROM read_parquet('{data_dir}/person.parquet')").fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for db, pid, *_ in rows:
        parent[(db, pid)] = (db, pid)
    first_by_uuid = {}
    for db, pid, uuid, origin, pid2 in rows:
        if uuid is not None:
            if uuid in first_by_uuid:
                union(first_by_uuid[uuid], (db, pid))
            else:
                first_by_uuid[uuid] = (db, pid)
        if db == "central" and origin is not None and pid2 is not None \
                and (origin, pid2) in parent:
            union((db, pid), (origin, pid2))
    members = {}
    for node in parent:
        members.setdefault(find(node), []).append(node)
    out = []
    for group in members.values():
        low = min(group)
        for db, pid in group:
            out.append((db, pid, low[0], low[1], len(group)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = rows_of(audits.person_identity_clusters(spark, data_dir))
    assert same_bag(got, _brute_clusters(data_dir))


def _brute_heads(data_dir):
    rows = duckdb.sql(
        f"SELECT DISTINCT db, obs_id, previous_version "
        f"FROM read_parquet('{data_dir}/obs.parquet')").fetchall()
    ids = {(db, oid) for db, oid, _ in rows}
    nxt = {}
    for db, oid, prev in rows:
        if prev is not None and (db, prev) in ids:
            key = (db, prev)
            nxt[key] = min(nxt.get(key, oid), oid)
    out = []
    for db, oid in ids:
        seen = {oid}
        cur, hops = oid, 0
        while (db, cur) in nxt and nxt[(db, cur)] not in seen:
            cur = nxt[(db, cur)]
            seen.add(cur)
            hops += 1
        out.append((db, oid, cur, hops))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_version_heads_match_walk(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = rows_of(audits.obs_version_heads(spark, data_dir))
    assert same_bag(got, _brute_heads(data_dir))


def test_version_heads_with_cycle(spark):
    # Made-up replacement links: 1 -> 2 -> 3 -> 2 (a cycle) and 4 -> 5.
    from sitefold.operators.graph import follow_pointers
    df = spark.createDataFrame(
        [("x", 1, 2), ("x", 2, 3), ("x", 3, 2), ("x", 4, 5)], "db string, node long, next long")
    got = {(r["node"]): (r["head"], r["hops"]) for r in follow_pointers(df, ["db"]).collect()}
    # 1: 1,2,3 then 2 again -> stops at 3 after 2 moves; 2: 2,3 -> stops at 3;
    # 3: 3,2 -> stops at 2; 4 -> 5; 5 has no replacement.
    assert got == {1: (3, 2), 2: (3, 1), 3: (2, 1), 4: (5, 1), 5: (5, 0)}


def test_approx_persons_within_two_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    got = {r["db"]: r["approx_persons"] for r in audits.approx_persons_with_obs(spark, data_dir).collect()}
    exact = dict(duckdb.sql(
        f"SELECT db, count(DISTINCT person_id) FROM read_parquet('{data_dir}/obs.parquet') "
        f"GROUP BY db").fetchall())
    assert got.keys() == exact.keys()
    for db, n in exact.items():
        assert abs(got[db] - n) <= 0.02 * n


def test_components_follow_long_chains(spark):
    # neighbours in an order that lets a small label spread by one node a round
    order = [*range(0, 300, 2), *range(299, 0, -2)]
    edges = spark.createDataFrame(list(zip(order[:-1], order[1:], strict=True)), "src long, dst long")
    nodes = spark.range(301).withColumnRenamed("id", "node")
    labels = {r.node: r.label for r in connected_components(nodes, edges).collect()}
    assert labels == {**dict.fromkeys(range(300), 0), 300: 300}
