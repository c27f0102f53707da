"""Changes to central rows that merges have brought: remove, unite and update them.

Merges only add rows. These functions do what has to happen afterwards: take a site's people out
again, fold patients who are one person, and carry edits made at a site to the central copies. Each
reads central tables through ``central`` (table name -> rows, one per key) and writes changed tables
to ``<out_dir>/central/<table>``; the tables read stay as they are, and so a stopped run leaves
them whole.

What changes is found first, on narrow columns, and written as a small table of keys. Only then is a
large table read in full, once, and joined with its changes, which Spark broadcasts if they are small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefold.operators.graph import connected_components
from sitefold.plans.references import CENTRAL_TABLES, columns_naming, references_of
from sitefold.plans.specs import SPECS, TableSpec
from sitefold.sources.tables import KEYS

Central = Callable[[str], DataFrame]

# Identifiers of this type are national numbers: one person has the same one at every clinic.
NATIONAL_NUMBER = 2

# Central tables written at once.
WRITERS = 4

EDITED_TABLES = ("patient_program", "visit", "encounter", "care_order", "obs")


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back, so that Spark knows its size and nothing is computed twice."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_tables(spark: SparkSession, out_dir: str, otherwise: Central) -> Central:
    """Central tables as a run left them; those that it didn't write come from ``otherwise``."""
    def read(table: str) -> DataFrame:
        try:
            return spark.read.parquet(f"{out_dir}/central/{table}")
        except AnalysisException:
            return otherwise(table)

    return read


def _of_each(tables: Iterable[str], job: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """Run a job for each of several tables, a few at once, so that small ones don't leave executors idle."""
    tables = list(tables)
    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        return dict(zip(tables, pool.map(job, tables)))


def _write_all(tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    return _of_each(tables, lambda t: store(tables[t], f"{out_dir}/central/{t}"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- removing people

def withdraw_persons(central: Central, persons: DataFrame, out_dir: str) -> DataFrame:
    """Central tables without ``persons`` (one column, their ids) and without all that needs them.

    A row goes if a key that it can't do without names a row that goes, over any number of steps.
    Other keys of rows that stay are set to NULL when they name a row that goes. A patient has its
    person's id, so records of a person without a patient row go as well. Returns per table:
    ``table_name``, ``removed_rows``, ``cleared_rows`` (with a key set to NULL) and ``remaining_rows``.
    """
    gone = {"person": store(persons.toDF("_id").distinct(), f"{out_dir}/removed/person")}
    gone["patient"] = gone["person"]

    def naming_gone(table: str, column: str, parent: str) -> DataFrame:
        keys = gone[parent].select(F.col("_id").alias("_gone"))
        return (central(table).filter(F.col(column).isNotNull())
                .join(keys, F.col(column) == F.col("_gone"), "left_semi").select(F.col(KEYS[table]).alias("_id")))

    def needing_gone(table: str) -> DataFrame:
        ids = [naming_gone(table, r.column, r.parent) for r in references_of(table, required=True)]
        return store(_union(ids).distinct(), f"{out_dir}/removed/{table}")

    removed = {"person": gone["person"]}
    waiting = [t for t in CENTRAL_TABLES[1:] if references_of(t, required=True)]
    while waiting:
        ready = [t for t in waiting if all(r.parent in gone for r in references_of(t, required=True))]
        removed |= _of_each(ready, needing_gone)
        gone = removed | gone
        waiting = [t for t in waiting if t not in ready]

    def changes(table: str) -> DataFrame:
        nothing = F.lit(None).cast("string")
        parts = [removed[table].select("_id", F.lit(True).alias("_removed"), nothing.alias("_column"))
                 ] if table in removed else []
        parts += [naming_gone(table, r.column, r.parent)
                  .select("_id", F.lit(False).alias("_removed"), F.lit(r.column).alias("_column"))
                  for r in references_of(table, required=False) if r.parent in gone]
        return store(_union(parts).groupBy("_id").agg(F.max("_removed").alias("_removed"),
                                                      F.collect_set("_column").alias("_cleared")),
                     f"{out_dir}/changes/{table}")

    remaining, counts = {}, []
    for table, changed in _of_each(CENTRAL_TABLES, changes).items():
        rows = central(table)
        clearable = {r.column for r in references_of(table, required=False)}
        remaining[table] = (
            rows.join(changed, F.col(KEYS[table]) == F.col("_id"), "left")
            .filter(~F.coalesce("_removed", F.lit(False)))
            .select(*(F.when(~F.coalesce(F.array_contains("_cleared", c), F.lit(False)), F.col(c)).alias(c)
                      if c in clearable else F.col(c) for c in rows.columns)))
        counts.append(changed.select(F.lit(table).alias("table_name"), F.col("_removed").cast("int").alias("removed"),
                                     (~F.col("_removed")).cast("int").alias("cleared"), F.lit(0).alias("stays")))
    written = _write_all(remaining, out_dir)
    for table, rows in written.items():
        counts.append(rows.select(F.lit(table).alias("table_name"), F.lit(0).alias("removed"),
                                  F.lit(0).alias("cleared"), F.lit(1).alias("stays")))
    # Every table has its row, also one that is empty on both sides.
    none = persons.sparkSession.createDataFrame([(t, 0, 0, 0) for t in CENTRAL_TABLES],
                                                "table_name string, removed int, cleared int, stays int")
    return (_union([none, *counts]).groupBy("table_name")
            .agg(F.sum("removed").alias("removed_rows"), F.sum("cleared").alias("cleared_rows"),
                 F.sum("stays").alias("remaining_rows")))


# ---------------------------------------------------------------- one person, several patients

def same_patients(central: Central, out_dir: str, number_type: int = NATIONAL_NUMBER) -> DataFrame:
    """``patient_id`` and ``survivor_id`` of live patients who share a number with an older one.

    A number links its holders to the one with the lowest id (a star, never all pairs), and links are
    followed to their end. Case and surrounding spaces of numbers don't count, and neither do voided or
    empty numbers. The survivor is the lowest id of each group.
    """
    numbers = (central("patient_identifier").filter((F.col("identifier_type") == number_type) & (F.col("voided") == 0))
               .select("patient_id", F.lower(F.trim("identifier")).alias("number")).filter("number != ''"))
    live = central("patient").filter(F.col("voided") == 0).select("patient_id")
    numbers = store(numbers.join(live, "patient_id", "left_semi").distinct(), f"{out_dir}/numbers")
    lowest = (numbers.groupBy("number").agg(F.min("patient_id").alias("dst"), F.count(F.lit(1)).alias("holders"))
              .filter("holders > 1"))
    links = (numbers.join(lowest, "number").filter("patient_id != dst")
             .select(F.col("patient_id").alias("src"), "dst").distinct())
    links = store(links, f"{out_dir}/links")
    nodes = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node")))
    absorbed = (connected_components(nodes, links).filter("node != label")
                .select(F.col("node").alias("patient_id"), F.col("label").alias("survivor_id")))
    return store(absorbed, f"{out_dir}/absorbed")


# Counted tables, and the column that reports how many of a patient's rows moved.
MOVED = {"patient_program": "moved_programs", "visit": "moved_visits", "encounter": "moved_encounters",
         "care_order": "moved_orders", "obs": "moved_obs"}


def unify_patients(central: Central, out_dir: str) -> DataFrame:
    """Fold patients with a shared national number into the one with the lowest id.

    All rows that name an absorbed patient name its survivor in the tables written; the absorbed
    patient stays, voided. Returns one row per absorbed patient with the numbers of rows moved. The map
    from absorbed to surviving patients is written to ``<out_dir>/absorbed``.
    """
    absorbed = same_patients(central, out_dir)
    to = absorbed.select(F.col("patient_id").alias("_from"), F.col("survivor_id").alias("_to"))
    patients = central("patient")
    tables = {"patient": patients.join(to, F.col("patient_id") == F.col("_from"), "left").withColumn(
        "voided", F.when(F.col("_from").isNotNull(), F.lit(1).cast(patients.schema["voided"].dataType))
        .otherwise(F.col("voided"))).select(*patients.columns)}
    counts = []
    for table, column in columns_naming("patient").items():
        rows = central(table)
        moved = rows.join(to, F.col(column) == F.col("_from"), "left")
        tables[table] = moved.withColumn(column, F.coalesce("_to", column)).select(*rows.columns)
        if table in MOVED:
            counts.append(rows.join(to, F.col(column) == F.col("_from"))
                          .select(F.col("_from").alias("patient_id"), F.lit(table).alias("_table")))
    _write_all(tables, out_dir)
    count = {name: F.count(F.when(F.col("_table") == table, F.lit(1))) for table, name in MOVED.items()}
    moved = _union(counts).groupBy("patient_id").agg(*(n.alias(name) for name, n in count.items()))
    return (absorbed.join(moved, "patient_id", "left")
            .select("patient_id", "survivor_id", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in MOVED.values())))


# ---------------------------------------------------------------- edits made at a site

USER_COLUMNS = ("creator", "changed_by", "voided_by")
AUDIT_COLUMNS = ("date_created", "date_changed", "date_voided", "void_reason", "voided")


def content_columns(spec: TableSpec) -> list[str]:
    """Columns that say the same at a site and in central: no ids, keys, places, users or audit."""
    keys = {spec.key, "uuid", "location_id", *(fk.column for fk in spec.foreign_keys), *spec.self_refs, *spec.blank}
    return [c for c in spec.columns if c not in keys and c not in USER_COLUMNS and c not in AUDIT_COLUMNS]


def last_change(rows: DataFrame) -> Column:
    """The latest of the dates at which a row was created, changed and voided."""
    return F.greatest(*(F.col(c) if c in rows.columns else F.lit(None).cast("timestamp_ntz")
                        for c in ("date_created", "date_changed", "date_voided")))


def apply_edits(site_rows: Central, central: Central, out_dir: str) -> DataFrame:
    """Bring later changes of a site's rows to the central rows with the same uuid.

    A central row whose copy at the site changed after it takes the site's values, but keeps its id,
    uuid, place, users and keys to other rows. Returns the rows that changed: ``table_name``,
    ``central_id``, ``source_id``, ``last_change`` (the site's), ``voided_before`` and ``voided_after``.
    """
    def taken_columns(table: str) -> list[str]:
        return [c for c in (*content_columns(SPECS[table]), *AUDIT_COLUMNS) if c in SPECS[table].columns]

    def edits_of(table: str) -> DataFrame:
        spec, rows, source = SPECS[table], central(table), site_rows(table)
        new = source.withColumn("voided", F.coalesce("voided", F.lit(0)))
        new = new.select(F.col("uuid").alias("_uuid"), F.col(spec.key).alias("source_id"),
                         last_change(source).alias("last_change"), F.struct(*taken_columns(table)).alias("_new"))
        old = rows.select("uuid", F.col(spec.key).alias("central_id"), last_change(rows).alias("_last"),
                          F.col("voided").alias("voided_before"))
        stale = old.join(new, (F.col("uuid") == F.col("_uuid")) & (F.col("last_change") > F.col("_last")))
        # One site row per central row, should a site have given a uuid twice: the one changed last.
        latest = F.max_by(F.struct("source_id", "last_change", "voided_before", "_new"),
                          F.struct("last_change", "source_id"))
        return store(stale.groupBy("central_id").agg(latest.alias("_e")).select("central_id", "_e.*"),
                     f"{out_dir}/edits/{table}")

    tables, reports = {}, []
    for table, edits in _of_each(EDITED_TABLES, edits_of).items():
        rows, taken = central(table), taken_columns(table)
        reports.append(edits.select(F.lit(table).alias("table_name"), "central_id", "source_id", "last_change",
                                    "voided_before", F.col("_new.voided").cast("int").alias("voided_after")))
        tables[table] = (rows.join(edits.select("central_id", "_new"), F.col(KEYS[table]) == F.col("central_id"), "left")
                         .select(*(F.when(F.col("central_id").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c)
                                   if c in taken else F.col(c) for c in rows.columns)))
    _write_all(tables, out_dir)
    return _union(reports)
