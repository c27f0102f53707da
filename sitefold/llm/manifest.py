"""A Merkle manifest of a dataset: one root that stands for every row, and proofs for single rows.

Rows are leaves, in order within their group. A node's parent is the hash of a run of neighbours, up
to one node, the group's subroot; subroots lead to the root in the same way. A row's proof is the list
of its siblings from leaf to root: whoever holds it can check the row against the root alone.

The leaves of each group are numbered from 0, so that siblings lie at fixed distances. For every level
``lag`` and ``lead`` columns at these distances, masked by a node's slot in its run and by the length of
the run, supply the siblings; the row of a run's first child becomes the parent. Groups are cut into
blocks that hold whole runs, so a large group is spread over many tasks, and several levels need one
shuffle. The nodes left at the top of the blocks are far fewer, and are treated again in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitefold.llm.storage import stored

# Most rows of a block; a window keeps as many in memory.
BLOCK_ROWS = 4096

# Columns that a manifest adds.
RESULTS = ("subroot", "root", "siblings")


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts put together, as lowercase hex digits."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """Hash of a row: for every value its bytes in UTF-8 with their number before them, ``-`` for null."""
    text = lambda v: v.cast("string")
    return digest(*(F.coalesce(F.concat(F.octet_length(text(v)).cast("string"), F.lit(":"), text(v)), F.lit("-"))
                    for v in values))


def _numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` in the order of ``keys``, of which the first names their group.

    Adds ``_group`` (a number, in the groups' order), ``_at`` (place in it from 0) and ``_size``.
    """
    group = keys[0]
    ranged = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("_n", F.monotonically_increasing_id()), "ranged")
    part = F.shiftright("_n", 33)  # the id holds the partition and the place in it
    in_group = Window.partitionBy("_name")
    parts = (ranged.groupBy(F.col(group).alias("_name"), part.alias("_part"))
             .agg(F.min("_n").alias("_first"), F.count(F.lit(1)).alias("_rows")))
    before = F.sum("_rows").over(in_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = stored(parts.select("_name", "_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"),
                                F.sum("_rows").over(in_group).alias("_size"),
                                F.min("_first").over(in_group).alias("_group")), "parts")
    return (ranged.join(parts, F.col(group).eqNullSafe(F.col("_name")) & (part == F.col("_part")))
            .withColumn("_at", F.col("_n") - F.col("_first") + F.col("_before"))
            .drop("_n", "_name", "_part", "_first", "_before"))


def _climb(nodes: DataFrame, run: int, levels: int) -> DataFrame:
    """``nodes`` (``_group``, ``_at``, ``_size``, ``_hash``) after ``levels`` levels.

    ``_hash`` then holds the top node of a block in the block's first row, and ``_path`` each row's
    siblings on the way there, as those before and those after it.
    """
    block = F.floor(F.col("_at") / run ** levels)
    in_order = Window.partitionBy("_group", block).orderBy("_at")
    siblings = []
    for level in range(levels):
        step = run ** level
        slot = F.floor(F.col("_at") / step) % run
        goes_on = F.col("_size") > step  # a single node is the top
        is_node = goes_on & (F.col("_at") % step == 0)
        before = [F.when(slot >= k, F.lag("_hash", k * step).over(in_order)) for k in range(run - 1, 0, -1)]
        after = [F.when(slot + k < run, F.lead("_hash", k * step).over(in_order)) for k in range(1, run)]
        name = f"_level{level}"
        nodes = nodes.withColumn(name, F.when(is_node, F.struct(F.concat_ws("", *before).alias("before"),
                                                                F.concat_ws("", *after).alias("after"))))
        first_child = is_node & (slot == 0)
        nodes = nodes.withColumn("_hash", F.when(first_child, digest(F.col("_hash"), F.col(name)["after"]))
                                 .when(~goes_on, F.col("_hash")))
        # A row's ancestor is the last node at or before it.
        siblings.append(F.last(name, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return (nodes.withColumn("_path", F.filter(F.array(*siblings), lambda s: s.isNotNull()))
            .drop(*(f"_level{k}" for k in range(levels))))


def _grow(nodes: DataFrame, run: int) -> DataFrame:
    """``nodes`` with ``_top``, the last node of their group, and ``_path``, all siblings on the way there."""
    levels = 1
    while run ** (levels + 1) <= BLOCK_ROWS:
        levels += 1
    block = run ** levels
    climbed = _climb(nodes, run, levels)
    tops = stored(climbed.filter(F.col("_at") % block == 0)
                  .select("_group", F.floor(F.col("_at") / block).alias("_at"),
                          F.ceil(F.col("_size") / block).alias("_size"), "_hash"), "tops")
    if (tops.agg(F.max("_size").alias("n")).first()["n"] or 0) > 1:
        tops = stored(_grow(tops, run).select("_group", "_at", "_top", F.col("_path").alias("_above")), "above")
    else:
        tops = tops.select("_group", "_at", F.col("_hash").alias("_top"),
                           F.array().cast("array<struct<before: string, after: string>>").alias("_above"))
    tops = tops.withColumnRenamed("_group", "_g").withColumnRenamed("_at", "_block")
    return (climbed.join(tops, (F.col("_group") == F.col("_g")) & (F.floor(F.col("_at") / block) == F.col("_block")))
            .withColumn("_path", F.concat("_path", "_above")).drop("_g", "_block", "_above", "_hash"))


def build_manifest(leaves: DataFrame, group: str, order: list[str], leaf: str = "leaf", run: int = 2) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``siblings``, for the hashes in column ``leaf``.

    Leaves are ordered by ``order`` within ``group``, and subroots by the group; null comes first, and
    equal rows follow each other by their hash. Every ``run`` consecutive nodes (fewer at the end) become
    one node, until one is left; a lone leaf is its own subroot. ``siblings`` lists for each level, from
    the leaf to the root, the hashes ``before`` and ``after`` a row's node in its run. Other columns stay,
    but any of these names is replaced; of an empty table nothing is left. ``run`` must be between 2 and 4096.
    """
    if not 2 <= run <= BLOCK_ROWS:
        raise ValueError(f"run must be between 2 and {BLOCK_ROWS}")
    keys = {f"_key{k}": leaves[f"`{c}`"] for k, c in enumerate([group, *order])}
    nodes = leaves.select(F.struct(*(leaves[f"`{c}`"] for c in leaves.columns if c not in RESULTS)).alias("_row"),
                          leaves[f"`{leaf}`"].alias("_hash"), *(c.alias(name) for name, c in keys.items()))
    grown = _grow(_numbered(nodes, [*keys, "_hash"]).drop(*keys), run)
    tops = stored(grown.filter("_at = 0").select(F.col("_group").alias("_of"), F.col("_top").alias("_hash"),
                                                 F.lit(0).alias("_all")), "subroots")
    tops = _grow(_numbered(tops, ["_all", "_of"]), run)
    tops = stored(tops.select("_of", F.col("_top").alias("_root"), F.col("_path").alias("_above")), "root")
    return (grown.join(tops, F.col("_group") == F.col("_of"))
            .select("_row.*", F.col("_top").alias("subroot"), F.col("_root").alias("root"),
                    F.concat("_path", "_above").alias("siblings")))


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings; it differs from the true one if the row does."""
    return F.aggregate(siblings, leaf, lambda node, s: digest(s["before"], node, s["after"]))


def proof_digest(siblings: Column) -> Column:
    """One hash over all siblings of a proof, from leaf to root."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)
