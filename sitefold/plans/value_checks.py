"""Do central copies carry their site's values, and do they belong to the right person?

Row counts can't tell: a copy may be there and yet be out of date, or hang on another patient. All
sites are compared in one plan, on equal uuids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitefold.plans.specs import SPECS
from sitefold.plans.upkeep import EDITED_TABLES, content_columns
from sitefold.sources.tables import CENTRAL, StackedTables

# Longer texts are compared by their hash, so that they don't travel through the shuffle.
LONGEST_TEXT = 64


def _short(rows: DataFrame, column: str) -> Column:
    text = F.col(column)
    if rows.schema[column].dataType.typeName() != "string":
        return text
    return F.when(F.length(text) > LONGEST_TEXT, F.sha2(text, 256)).otherwise(text)


def compare_copies(stacked: StackedTables, table: str) -> DataFrame:
    """Counts per site of one table's pairs of site and central rows (``site`` and five counts)."""
    spec = SPECS[table]
    owner = spec.foreign_keys[0].column
    rows = stacked.raw(table)
    content = F.struct(*(_short(rows, c).alias(c) for c in content_columns(spec)))
    voided = F.coalesce("voided", F.lit(0))
    at_site = (rows.filter(F.col("db") != CENTRAL)
               .select("uuid", F.col("db").alias("site"), F.col(spec.key).alias("source_id"),
                       F.col(owner).alias("source_owner"), voided.alias("source_voided"), content.alias("source_content")))
    in_central = (rows.filter(F.col("db") == CENTRAL)
                  .select(F.col("uuid").alias("_uuid"), F.col(spec.key).alias("central_id"),
                          F.col(owner).alias("central_owner"), voided.alias("voided"), content.alias("content")))
    # Repeated rows pair up several times; dropping those needs no shuffle, since equal uuids are together.
    pairs = (at_site.join(in_central, F.col("uuid") == F.col("_uuid"))
             .select("uuid", "site", "source_id", "central_id", "source_owner", "central_owner",
                     (F.col("voided") != F.col("source_voided")).alias("voided_differs"),
                     (~F.col("content").eqNullSafe(F.col("source_content"))).alias("content_differs"))
             .dropDuplicates(["uuid", "site", "source_id", "central_id"]))
    persons = (stacked.raw("person").filter(F.col("db") == CENTRAL)
               .select("person_id", "origin_site", "person_id2").dropDuplicates(["person_id"]))
    right = (F.col("origin_site") == F.col("site")) & F.coalesce(F.col("person_id2") == F.col("source_owner"), F.lit(False))
    count = lambda wanted: F.count(F.when(wanted, F.lit(1)))
    return (pairs.join(persons, F.col("central_owner") == F.col("person_id"), "left")
            .groupBy("site").agg(
                F.count(F.lit(1)).alias("pairs"),
                count(F.col("origin_site").isNotNull() & ~right).alias("owner_wrong"),
                count(F.col("origin_site").isNull()).alias("owner_unknown"),
                count(F.col("voided_differs")).alias("voided_differs"),
                count(F.col("content_differs")).alias("content_differs")))


def compare_all_copies(stacked: StackedTables) -> DataFrame:
    """One row per site and table, zeros included."""
    sites = stacked.sites(("person", *EDITED_TABLES))
    counts = ("pairs", "owner_wrong", "owner_unknown", "voided_differs", "content_differs")
    parts = [sites.join(compare_copies(stacked, t), "site", "left")
             .select("site", F.lit(t).alias("table_name"), *(F.coalesce(c, F.lit(0)).alias(c) for c in counts))
             for t in EDITED_TABLES]
    return reduce(DataFrame.unionByName, parts)
