"""Find records of one person by name and birth date where no key links them."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Names may differ by this many single letters.
MAX_EDITS = 2


@F.pandas_udf(StringType())
def letters(names: pd.Series) -> pd.Series:
    """Letters alone, in lower case and without accents (Spark has no function for Unicode's decomposition)."""
    return names.map(lambda n: "".join(filter(str.isalpha, unicodedata.normalize("NFD", n))).lower())


def named_people(persons: DataFrame, names: DataFrame) -> DataFrame:
    """One row per live person with a birth date and each different live ``name`` of theirs that has letters."""
    called = (names.filter("voided = 0").select("db", "person_id", "given_name", "family_name").distinct()
              .select("db", "person_id",
                      letters(F.concat(F.coalesce("given_name", F.lit("")), F.coalesce("family_name", F.lit(""))))
                      .alias("name")))
    sex = F.upper(F.trim("gender"))
    known = (persons.filter("voided = 0 AND birthdate IS NOT NULL")
             .select("db", "person_id", "birthdate", F.when(sex.isin("F", "M"), sex).alias("sex"),
                     "origin_site", "person_id2").distinct())
    return known.join(called.filter("name <> ''").distinct(), ["db", "person_id"])


def _parts(size: str) -> str:
    """Where a name of ``size`` letters is cut into one part more than it may have edits: start and length."""
    n = MAX_EDITS + 1
    return (f"transform(sequence(0, {n - 1}), i -> struct(i AS part, CAST({size} * i DIV {n} AS INT) AS at, "
            f"CAST({size} * (i + 1) DIV {n} - {size} * i DIV {n} AS INT) AS long))")


def match_names(site: DataFrame, central: DataFrame) -> DataFrame:
    """Pairs of a site person and an unlinked central person with one birth date and nearly the same name.

    Both come from ``named_people``. Names cut into three parts keep one of them whole through any two
    edits, at most two letters away from its place. Pairs are therefore joined on birth date, length and
    such a part, and not on birth date alone: estimated dates such as the first of January are shared
    by very many people. Returns ``db``, ``person_id``, ``central_person_id`` and ``edits``.
    """
    # A person without a link on either side of the comparison is not linked.
    cut = (central.select(F.col("person_id").alias("central_person_id"), "birthdate", F.col("sex").alias("_sex"),
                          F.col("name").alias("_name"), "origin_site", "person_id2", F.length("name").alias("size"))
           .withColumn("p", F.explode(F.expr(_parts("size"))))
           .select("*", "p.part", F.expr("substring(_name, p.at + 1, p.long)").alias("piece")).drop("p"))
    near = f"sequence(-{MAX_EDITS}, {MAX_EDITS})"
    looked_up = (site.select("db", "person_id", "birthdate", "sex", "name")
                 .withColumn("size", F.explode(F.expr(f"transform({near}, d -> length(name) + d)"))).filter("size > 0")
                 .withColumn("p", F.explode(F.expr(_parts("size"))))
                 .withColumn("piece", F.explode(F.expr(
                     f"array_distinct(transform(filter({near}, d -> p.at + d >= 0 AND p.at + d + p.long <= length(name)), "
                     "d -> substring(name, p.at + d + 1, p.long)))")))
                 .select("db", "person_id", "birthdate", "sex", "name", "size", "p.part", "piece"))
    linked = F.coalesce((F.col("origin_site") == F.col("db")) & (F.col("person_id2") == F.col("person_id")), F.lit(False))
    return (looked_up.join(cut, ["birthdate", "size", "part", "piece"])
            .filter(F.coalesce(F.col("sex") == F.col("_sex"), F.lit(True)) & ~linked)
            .withColumn("edits", F.levenshtein("name", "_name", MAX_EDITS)).filter("edits >= 0")
            .groupBy("db", "person_id", "central_person_id").agg(F.min("edits").alias("edits")))
