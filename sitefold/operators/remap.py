"""Filters, key rewrites and crosswalk construction.

A crosswalk is a frame ``(source_id, target_id)`` with one row per
``source_id``: the site id of a row and the central id it became (or already
had). Crosswalks of fact tables (visits, orders, observations) are as large as
the tables, so no join here forces a broadcast: adaptive execution broadcasts a
side only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitefold.functions.exprs import normalised


# ---------------------------------------------------------------- filters

def keep_live(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose ``voided`` / ``retired`` flag is 0; a NULL flag drops the row."""
    return df.filter(F.col(flag) == 0)


def exclude_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Drop rows whose normalised ``column`` is one of ``values``; NULL drops too."""
    vals = [v.lower().rstrip(" ") for v in values]
    return df.filter(F.col(column).isNotNull() & ~normalised(column).isin(*vals))


def fill_default(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULLs of the named columns with constants (``creator`` -> user 1)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in defaults.items()})


def blank(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Set columns to a typed NULL."""
    return df.withColumns({c: F.lit(None).cast(df.schema[c].dataType) for c in columns})


def ensure_column(df: DataFrame, name: str, data_type: str, after: str | None = None) -> DataFrame:
    """Add a nullable column (after ``after``) only if it is missing."""
    if name in df.columns:
        return df
    cols = list(df.columns)
    pos = cols.index(after) + 1 if after in cols else len(cols)
    new = F.lit(None).cast(data_type).alias(name)
    return df.select(*[F.col(c) for c in cols[:pos]], new, *[F.col(c) for c in cols[pos:]])


# ---------------------------------------------------------------- key rewrites

def _xw(xw: DataFrame, column: str) -> DataFrame:
    return xw.select(F.col("source_id").alias(f"_src_{column}"),
                     F.col("target_id").alias(f"_tgt_{column}"))


def remap_required(df: DataFrame, column: str, xw: DataFrame) -> DataFrame:
    """Rewrite ``column`` through ``xw``; rows with a NULL or unmapped key are dropped."""
    m = _xw(xw, column)
    return (df.join(m, F.col(column) == F.col(f"_src_{column}"), "inner")
            .withColumn(column, F.col(f"_tgt_{column}"))
            .drop(f"_src_{column}", f"_tgt_{column}"))


def remap_optional(df: DataFrame, column: str, xw: DataFrame) -> DataFrame:
    """Rewrite ``column`` through ``xw``; an unmapped key becomes NULL and the row stays.

    Optional keys can be mostly NULL (an observation's order), which would send
    all those rows to one shuffle partition. NULL keys get a spread-out salt in
    a second join column that the crosswalk side never matches, so they pass
    through the join without meeting in one task.
    """
    m = _xw(xw, column).withColumn("_salt", F.lit(0).cast("int"))
    salted = df.withColumn(
        "_salt",
        F.when(F.col(column).isNull(),
               (F.pmod(F.xxhash64(F.col(df.columns[0])), F.lit(1023)) + 1).cast("int"))
        .otherwise(F.lit(0)))
    cond = (F.col(column) == F.col(f"_src_{column}")) & (salted["_salt"] == m["_salt"])
    return (salted.join(m, cond, "left")
            .withColumn(column, F.col(f"_tgt_{column}"))
            .drop(f"_src_{column}", f"_tgt_{column}", "_salt"))


def remap_guarded(df: DataFrame, column: str, source_parent_keys: DataFrame,
                  xw: DataFrame) -> DataFrame:
    """Drop rows whose ``column`` names no row of the source parent; else remap optionally.

    ``source_parent_keys`` has one column, the parent key, at the site. A NULL
    key names no parent and is dropped too.
    """
    keys = source_parent_keys.select(F.col(source_parent_keys.columns[0]).alias(f"_pk_{column}"))
    present = df.join(keys, F.col(column) == F.col(f"_pk_{column}"), "left_semi")
    return remap_optional(present, column, xw)


def new_rows(df: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key is absent from ``target``; rows with a NULL key always pass."""
    t = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    cond = None
    for k in keys:
        c = F.col(k) == F.col(f"_t_{k}")
        cond = c if cond is None else cond & c
    return df.join(t, cond, "left_anti")


def first_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Keep, per unique key, the row with the lowest ``order_col``; NULL keys never collide.

    An aggregation finds the first row of each key (map-side combined), so a key
    held by very many rows costs no more than one partial row per partition.
    """
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    firsts = (df.filter(not_null).groupBy(*[F.col(k).alias(f"_f_{k}") for k in keys])
              .agg(F.min(order_col).alias("_f_first")))
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_f_{k}") for k in keys])
    keyed = df.filter(not_null).join(firsts, cond & (F.col(order_col) == F.col("_f_first")),
                                     "left_semi")
    return keyed.unionByName(df.filter(~not_null))


def extend_parent(rows: DataFrame, key: str, xw: DataFrame, target: DataFrame) -> DataFrame:
    """Merge a one-to-one subtype: its key becomes the parent's new id, and keys
    the target already holds are skipped."""
    return new_rows(remap_required(rows, key, xw), target, [key])


def flag_present(df: DataFrame, target_values: DataFrame, column: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``column`` equals some value of ``target_values`` (one column)."""
    vals = (target_values.select(F.col(target_values.columns[0]).alias(f"_v_{flag}"))
            .distinct().withColumn(f"_hit_{flag}", F.lit(True)))
    return (df.join(vals, F.col(column) == F.col(f"_v_{flag}"), "left")
            .withColumn(flag, F.coalesce(F.col(f"_hit_{flag}"), F.lit(False)))
            .drop(f"_v_{flag}", f"_hit_{flag}"))


# ---------------------------------------------------------------- crosswalks

def crosswalk_by_uuid(source: DataFrame, source_key: str, target: DataFrame,
                      target_key: str) -> DataFrame:
    """Pair source and target ids on equal uuid: ``(source_id, target_id, source_uuid)``.

    Covers rows that were already central before the run. Target uuids are
    reduced to one id each first (the highest), so every source row gets at
    most one target; that aggregation and the join share the uuid partitioning.
    """
    t = (target.filter(F.col("uuid").isNotNull())
         .groupBy("uuid").agg(F.max(target_key).alias("target_id")))
    s = source.select(F.col(source_key).alias("source_id"), F.col("uuid").alias("source_uuid"))
    return (s.join(t, s["source_uuid"] == t["uuid"], "inner")
            .select("source_id", "target_id", "source_uuid"))


def person_map(site_persons: DataFrame, central_persons: DataFrame, site: str) -> DataFrame:
    """Site person id -> the highest central person id stamped with that site and id.

    Central persons with a NULL ``origin_site`` match nothing. Output:
    ``(source_id, target_id, source_uuid)``, one row per distinct site person.
    """
    origin = (central_persons
              .filter((F.col("origin_site") == F.lit(site)) & F.col("person_id2").isNotNull())
              .groupBy("person_id2").agg(F.max("person_id").alias("target_id")))
    s = site_persons.select(F.col("person_id").alias("source_id"),
                            F.col("uuid").alias("source_uuid"))
    return (s.join(origin, s["source_id"] == origin["person_id2"], "inner")
            .select("source_id", "target_id", "source_uuid"))
