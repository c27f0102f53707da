"""Graph operators over DataFrames: connected components and pointer chains.

Both iterate joins until a fixed point and cut the plan after every round with
``DataFrame.checkpoint()``, which writes to the cluster's checkpoint folder, so
a lost executor recomputes at most one round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitefold.session import work_root


def _cut(df: DataFrame) -> DataFrame:
    work_root(df.sparkSession)  # the checkpoint folder must be set (shared on a cluster)
    return df.checkpoint(eager=True)


def _on(keys: list[str], left: str, right: str):
    """Join condition: equal group keys (right side renamed ``_k_<key>``) and left == right."""
    cond = F.col(left) == F.col(right)
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_k_{k}"))
    return cond


# ---------------------------------------------------------------- connected components

def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``node`` (any orderable type, e.g. a struct);
    ``edges`` has ``src`` and ``dst`` of the same type, read as undirected.
    Returns ``node, label``.

    Each round hooks every node to its smallest neighbour, follows these hooks
    to their roots, and replaces the edges by edges between roots. It ends when
    no edge is left, so chains of any length are followed to their end. A node
    only ever hooks to a smaller one; the last root is the component's smallest.
    """
    both = (edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
            .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
            .filter(F.col("a") != F.col("b")).distinct())
    links = _cut(both)
    labels = nodes.select("node", F.col("node").alias("label")).distinct()
    while not links.isEmpty():
        roots = _roots(links.groupBy("a").agg(F.min("b").alias("b"))
                       .select(F.col("a").alias("_n"), F.least("a", "b").alias("_r")))
        labels = _cut(labels.join(roots, F.col("label") == F.col("_n"), "left")
                      .select("node", F.coalesce("_r", "label").alias("label")))
        half = links.join(roots, F.col("a") == F.col("_n")).select(F.col("_r").alias("a"), "b")
        links = _cut(half.join(roots, F.col("b") == F.col("_n")).select("a", F.col("_r").alias("b"))
                     .filter(F.col("a") != F.col("b")).distinct())
    return labels


def _roots(hooks: DataFrame) -> DataFrame:
    """Follow ``_n -> _r`` until nothing moves; every round doubles the steps taken."""
    hooks = _cut(hooks)
    while True:
        ahead = hooks.select(F.col("_n").alias("_m"), F.col("_r").alias("_s"))
        moved = _cut(hooks.join(ahead, F.col("_r") == F.col("_m"))
                     .select("_n", F.col("_s").alias("_r"), (F.col("_s") != F.col("_r")).alias("_moved")))
        hooks = moved.select("_n", "_r")
        if moved.filter("_moved").isEmpty():
            return hooks


# ---------------------------------------------------------------- pointer chains

def follow_pointers(next_of: DataFrame, keys: list[str]) -> DataFrame:
    """Walk ``node -> next`` pointers to the end of each chain.

    ``next_of`` has the group columns ``keys`` (e.g. ``db``) plus ``node`` and
    ``next`` (at most one ``next`` per node; NULL or absent for chain ends).
    Returns ``keys, node, head, hops`` for every node that has a pointer or is
    pointed to: ``head`` is where the walk stops and ``hops`` the number of
    moves. A walk that runs into a cycle stops before it would visit a node a
    second time.

    Pointer doubling: after round k every node knows the node 2^k moves ahead
    (or its chain end), so a chain of length L resolves in log2(L) rounds.
    Cycles, if any, are resolved in a second pass that finds each cycle's
    members and length the same way.
    """
    edges = _cut(next_of.filter(F.col("next").isNotNull())
                 .select(*keys, "node", "next"))
    ends = (edges.select(*keys, F.col("next").alias("node"))
            .join(edges.select(*keys, "node"), [*keys, "node"], "left_anti"))
    state = _cut(edges.select(*keys, "node", F.col("next").alias("end"), F.lit(1).alias("hops"))
                 .unionByName(ends.select(*keys, "node", F.col("node").alias("end"),
                                          F.lit(0).alias("hops"))).distinct())
    n = state.count()
    rounds = math.ceil(math.log2(n + 1)) + 1
    for _ in range(rounds):
        step = state.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                            F.col("node").alias("_m"), F.col("end").alias("_e"),
                            F.col("hops").alias("_h"))
        nxt = (state.join(step, _on(keys, "end", "_m"), "left")
               .select(*keys, "node", F.coalesce(F.col("_e"), F.col("end")).alias("end"),
                       (F.col("hops") + F.coalesce(F.col("_h"), F.lit(0))).alias("hops")))
        nxt = _cut(nxt)
        moved = (nxt.join(state.select(*keys, "node", F.col("end").alias("_old")),
                          [*keys, "node"])
                 .filter(F.col("end") != F.col("_old")).limit(1).count())
        state = nxt
        if moved == 0:
            break
    terminal = edges.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                            F.col("node").alias("_has"))
    flagged = state.join(terminal, _on(keys, "end", "_has"), "left")
    done = (flagged.filter(F.col("_has").isNull())
            .select(*keys, "node", F.col("end").alias("head"), F.col("hops").cast("long")))
    looping = flagged.filter(F.col("_has").isNotNull()).select(*keys, "node", "end")
    looping = _cut(looping)
    if looping.limit(1).count() == 0:
        return done
    return done.unionByName(_resolve_cycles(edges, looping, keys, rounds))


def _resolve_cycles(edges: DataFrame, looping: DataFrame, keys: list[str],
                    rounds: int) -> DataFrame:
    """Heads and hops of nodes whose walk enters a cycle.

    ``looping.end`` lies on the node's cycle (it is 2^rounds moves ahead). A
    cycle member's walk covers the whole cycle and stops at its predecessor
    (``length - 1`` hops); a tail node walks ``t`` moves to its entry node
    ``e`` and then stops at ``e``'s predecessor (``t + length - 1`` hops).
    """
    members = _cut(looping.select(*keys, F.col("end").alias("node")).distinct())
    ring = _cut(edges.join(members, [*keys, "node"], "left_semi"))
    # smallest member of each cycle by doubling a window minimum
    state = ring.select(*keys, "node", F.col("next").alias("end"),
                        F.least("node", "next").alias("low"))
    for _ in range(rounds):
        step = state.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                            F.col("node").alias("_m"), F.col("end").alias("_e"),
                            F.col("low").alias("_l"))
        state = _cut(state.join(step, _on(keys, "end", "_m"))
                     .select(*keys, "node", F.col("_e").alias("end"),
                             F.least(F.col("low"), F.col("_l")).alias("low")))
    cycle = state.select(*keys, "node", F.col("low").alias("cycle"))
    length = cycle.groupBy(*keys, "cycle").agg(F.count(F.lit(1)).alias("length"))
    pred = ring.select(*keys, F.col("next").alias("node"), F.col("node").alias("pred"))
    info = _cut(cycle.join(length, [*keys, "cycle"]).join(pred, [*keys, "node"])
                .select(*keys, F.col("node").alias("entry"), "pred", "length"))
    # distance from each looping node to its first cycle node
    tails = (edges.join(looping.select(*keys, "node"), [*keys, "node"], "left_semi")
             .join(members, [*keys, "node"], "left_anti"))
    dist = tails.select(*keys, "node", F.col("next").alias("end"), F.lit(1).alias("t"))
    for _ in range(rounds):
        step = dist.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                           F.col("node").alias("_m"), F.col("end").alias("_e"),
                           F.col("t").alias("_t"))
        dist = _cut(dist.join(step, _on(keys, "end", "_m"), "left")
                    .select(*keys, "node", F.coalesce(F.col("_e"), F.col("end")).alias("end"),
                            (F.col("t") + F.coalesce(F.col("_t"), F.lit(0))).alias("t")))
    walkers = (looping.select(*keys, "node")
               .join(dist, [*keys, "node"], "left")
               .select(*keys, "node", F.coalesce("end", "node").alias("entry"),
                       F.coalesce("t", F.lit(0)).alias("t")))
    return (walkers.join(info, [*keys, "entry"])
            .select(*keys, "node", F.col("pred").alias("head"),
                    (F.col("t") + F.col("length") - 1).cast("long").alias("hops")))
