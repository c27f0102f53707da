"""Spec-driven merge of one site into the central database.

``merge_site`` applies one ``TableSpec`` after another (parents first). Each
table step

1. filters live rows and excluded values,
2. rewrites foreign keys through the crosswalks of earlier steps,
3. skips rows the central database already holds,
4. re-keys clashing uuids with a derived, repeatable uuid,
5. allocates dense ids above the central maximum,
6. writes the new rows (``steps/<table>/staged``),
7. builds and stores the table's crosswalk, partitioned by site,
8. relinks self-references of new and already-present rows, and
9. writes a one-row report, which also marks the step as finished.

Every step writes its results before the next one reads them, which keeps plans
short and lets a stopped run resume from the first unfinished table. The input
snapshot is never modified: a finished run writes a complete new central
snapshot (``central/<table>``) with self-references relinked and NULL
locations backfilled.
"""

from __future__ import annotations

import datetime as dt
import threading
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from sitefold.functions.exprs import derived_uuid
from sitefold.operators.keys import ROWS_PER_BUCKET, assign_ids
from sitefold.operators.remap import (
    blank,
    crosswalk_by_uuid,
    ensure_column,
    exclude_values,
    fill_default,
    first_per_key,
    flag_present,
    keep_live,
    new_rows,
    person_map,
    remap_guarded,
    remap_optional,
    remap_required,
)
from sitefold.plans.specs import (
    CLINICAL,
    DEFAULT_LOCATION_NAME,
    GUARDED,
    NATURAL,
    OPTIONAL,
    REQUIRED,
    SKIP_COLUMNS,
    SKIP_KEY,
    SKIP_ORIGIN,
    SKIP_OWNER_UUID,
    SKIP_UUID,
    TableSpec,
)
from sitefold.sources.tables import CENTRAL, StackedTables

DEFAULT_RUN_TS = dt.datetime(2027, 1, 1, 2, 0, 0)

# Snapshot tables written at once at the end of a run.
SNAPSHOT_WRITERS = 4
# Independent table merges run at once.
STEP_WORKERS = 4

REPORT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("source_rows", LongType()),
    StructField("inserted", LongType()),
    StructField("relinked", LongType()),
    StructField("central_rows_after", LongType()),
])


_UUID_XW = "source_id bigint, target_id bigint, source_uuid string, merge_status string"

# Stored layout of each crosswalk (the partition column ``site`` comes last).
CROSSWALK_SCHEMAS = {
    "person": "source_id bigint, target_id bigint, source_uuid string",
    "patient": "source_id bigint, target_id bigint, merge_status string",
    "user_tracking": ("system_id string, username string, source_user_id bigint, "
                      "new_user_id bigint, merge_timestamp timestamp_ntz, source_id bigint, "
                      "target_id bigint"),
}


def crosswalk_schema(name: str) -> StructType:
    return StructType.fromDDL(CROSSWALK_SCHEMAS.get(name, _UUID_XW) + ", site string")


class MergeStopped(Exception):
    """Raised when a run is told to stop after a table (used to exercise resumption)."""


@dataclass
class CentralInput:
    """A central snapshot: one DataFrame per table (without ``db``) plus the facility list.

    ``tables`` hold one row per key. ``lookups`` may hold the same rows as
    stored, exact repeats included: key and uuid lookups (skip tests,
    crosswalks, maxima) do not care about repeats, so they read those and
    spare the de-duplicating shuffle of a large central table. ``rows`` and
    ``tops`` are row counts and highest ids, where the caller knows them, and
    ``uuids`` lists of every row's uuid and key, where they are stored.
    """

    tables: dict[str, DataFrame]
    lookups: dict[str, DataFrame] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)
    tops: dict[str, int] = field(default_factory=dict)
    uuids: dict[str, DataFrame] = field(default_factory=dict)

    def lookup(self, table: str) -> DataFrame:
        return self.lookups.get(table, self.tables[table])

    @classmethod
    def from_stacked(cls, stacked: StackedTables, specs: Sequence[TableSpec] = CLINICAL):
        tables = {s.name: _with_origin(s, stacked.central(s.name)) for s in specs}
        tables["facility"] = stacked.central("facility")
        lookups = {s.name: _with_origin(s, stacked.raw(s.name)
                                        .filter(F.col("db") == F.lit(CENTRAL)).drop("db"))
                   for s in specs}
        return cls(tables, lookups)

    @classmethod
    def from_snapshot(cls, spark: SparkSession, path: str, facility: DataFrame,
                      specs: Sequence[TableSpec] = CLINICAL):
        tables = {s.name: spark.read.parquet(f"{path}/{s.name}") for s in specs}
        tables["facility"] = facility
        return cls(tables)


def _with_origin(spec: TableSpec, df: DataFrame) -> DataFrame:
    """A central table that has never received a merge may lack the origin
    columns; add them (NULL) after the key, as the first merge would."""
    if not spec.stamp_origin:
        return df
    id_col, site_col = spec.stamp_origin
    df = ensure_column(df, id_col, "bigint", after=spec.key)
    return ensure_column(df, site_col, "string", after=id_col)


@dataclass
class StepResult:
    spec: TableSpec
    staged: DataFrame                 # new rows with helper columns
    inserted: DataFrame               # new rows, final columns
    relink: DataFrame | None          # patch for rows that existed before the run
    report: dict


@dataclass
class MergeResult:
    """What a site merge produced; DataFrames read back from the run folder."""

    spark: SparkSession
    site: str
    run_dir: str
    run_ts: dt.datetime
    central_before: CentralInput
    site_table: Callable[[str], DataFrame]
    release: Callable[[], None]       # frees the site rows kept for the run
    steps: dict[str, StepResult] = field(default_factory=dict)
    crosswalks: dict[str, DataFrame] = field(default_factory=dict)
    central_after: dict[str, DataFrame] = field(default_factory=dict)
    backfill: dict[str, int] = field(default_factory=dict)
    default_location_id: int | None = None
    complete: bool = False
    _counts: dict[str, tuple[int, int]] | None = None

    def __enter__(self) -> MergeResult:
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def ledger(self) -> tuple[dict[str, int], dict[str, int]]:
        """Row counts and highest ids of the central tables after the run, for the next one."""
        rows = {name: n + self.steps[name].report["inserted"] for name, (_, n) in self.table_counts().items()}
        tops = {name: s.report["highest_id"] for name, s in self.steps.items() if s.report["highest_id"] is not None}
        return rows, tops

    def site_rows(self, table: str) -> DataFrame:
        """The site's rows of ``table`` (one per key)."""
        return self.site_table(table)

    def inserted(self, table: str) -> DataFrame:
        return self.steps[table].inserted

    def table_counts(self) -> dict[str, tuple[int, int]]:
        """Site rows and central rows before the run, per merged table, in one job."""
        if self._counts is None:
            parts = []
            known = self.central_before.rows
            for name in self.steps:
                parts.append(self.site_table(name).agg(F.count(F.lit(1)).alias("n"))
                             .select(F.lit(name).alias("t"), F.lit("s").alias("k"), "n"))
                if name in known:
                    continue
                parts.append(self.central_before.tables[name].agg(F.count(F.lit(1)).alias("n"))
                             .select(F.lit(name).alias("t"), F.lit("c").alias("k"), "n"))
            got = {(r["t"], r["k"]): int(r["n"]) for r in reduce(DataFrame.unionByName, parts)
                   .collect()}
            self._counts = {name: (got[(name, "s")], known.get(name, got.get((name, "c"), 0)))
                            for name in self.steps}
        return self._counts

    def report(self) -> DataFrame:
        """Per table: source rows, inserted, relinked, central rows after."""
        counts = self.table_counts()
        rows = [(name, counts[name][0], r.report["inserted"], r.report["relinked"],
                 counts[name][1] + r.report["inserted"])
                for name, r in self.steps.items()]
        return self.spark.createDataFrame(rows, REPORT_SCHEMA)

    def central(self, table: str) -> DataFrame:
        if table in self.central_after:
            return self.central_after[table]
        if table == "facility":
            return self.central_before.tables["facility"]
        base = self.central_before.tables[table]
        step = self.steps.get(table)
        if step is None:
            return base
        return base.unionByName(step.inserted, allowMissingColumns=True)


# ---------------------------------------------------------------- storage helpers

def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_site_partition(df: DataFrame, path: str, site: str) -> None:
    """Replace only this site's partition of a store partitioned by ``site``, by no rows if ``df``
    has none."""
    df.drop("site").write.mode("overwrite").parquet(f"{path}/site={site}")


def read_site_partition(spark: SparkSession, path: str, site: str,
                        schema: StructType | None = None) -> DataFrame:
    """Rows of one site from a store partitioned by ``site`` (partition pruning)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).filter(F.col("site") == F.lit(site))


# ---------------------------------------------------------------- the engine

class SiteMerge:
    """One run merging one site into a central snapshot."""

    def __init__(self, spark: SparkSession, site_table: Callable[[str], DataFrame],
                 central: CentralInput, site: str, run_dir: str,
                 run_ts: dt.datetime = DEFAULT_RUN_TS,
                 specs: Sequence[TableSpec] = CLINICAL,
                 default_location: str | None = DEFAULT_LOCATION_NAME,
                 rows_per_bucket: int = ROWS_PER_BUCKET, crosswalk_dir: str | None = None):
        self.spark = spark
        self.site_table = site_table
        self.site = site
        self.run_dir = run_dir.rstrip("/")
        self.specs = tuple(specs)
        self.default_location = default_location
        self.rows_per_bucket = rows_per_bucket
        self.crosswalk_dir = (crosswalk_dir or f"{self.run_dir}/crosswalks").rstrip("/")
        self._site_cache: dict[str, DataFrame] = {}
        self._lock = threading.Lock()
        self.result = MergeResult(spark, site, self.run_dir, run_ts, central, self.source,
                                  self.release)

    # -- inputs
    def source(self, table: str) -> DataFrame:
        """Site rows of ``table``, one per key; kept for the run, since every step
        reads them several times (candidates, crosswalk, relinks, counts)."""
        with self._lock:
            if table not in self._site_cache:
                self._site_cache[table] = (self.site_table(table)
                                           .persist(StorageLevel.MEMORY_AND_DISK))
            return self._site_cache[table]

    def release(self) -> None:
        for df in self._site_cache.values():
            df.unpersist()
        self._site_cache.clear()

    def central(self, table: str) -> DataFrame:
        return self.result.central_before.tables[table]

    def columns(self, spec: TableSpec) -> tuple[str, ...]:
        """Output columns of a table: the spec's, or the site table's own."""
        if spec.columns is not None:
            return spec.columns
        return tuple(c for c in self.source(spec.name).columns if c != "db")

    def xw(self, name: str) -> DataFrame:
        """Crosswalk ``(source_id, target_id)`` of an earlier step."""
        return self.result.crosswalks[name].select("source_id", "target_id")

    def after(self, specs: Sequence[TableSpec]) -> SiteMerge:
        """Use the stored crosswalks of tables that a finished run merged."""
        for spec in specs:
            self._load_crosswalk(spec)
        return self

    def _backfills(self, spec: TableSpec) -> bool:
        """Whether NULL locations of the table are filled; a site may lack the column."""
        return spec.location_backfill and "location_id" in self.columns(spec)

    def _step_dir(self, table: str) -> str:
        return f"{self.run_dir}/steps/{table}"

    def _xw_dir(self, name: str) -> str:
        return f"{self.crosswalk_dir}/{name}"

    # -- running the steps
    def dependencies(self, spec: TableSpec) -> set[str]:
        """Tables whose merge ``spec`` needs first (their crosswalks or merged rows)."""
        producer = {s.crosswalk: s.name for s in self.specs if s.crosswalk}
        deps = set()
        for fk in spec.foreign_keys:
            if fk.mode == NATURAL:
                deps.add(fk.parent_table)
            elif fk.crosswalk in producer:
                deps.add(producer[fk.crosswalk])
        if spec.creator_from_tracking:
            deps.add(producer["user_tracking"])
        deps.discard(spec.name)
        return deps

    def ancestors(self, table: str) -> set[str]:
        by_name = {s.name: s for s in self.specs}
        todo, seen = [table], {table}
        while todo:
            for dep in self.dependencies(by_name[todo.pop()]):
                if dep not in seen:
                    seen.add(dep)
                    todo.append(dep)
        return seen

    def _run_steps(self, wanted: set[str], stop_after: str | None = None) -> None:
        """Merge the ``wanted`` tables, parents first.

        Tables whose parents are done form a wave and are merged at the same
        time: their steps are independent Spark jobs, so a wave keeps the
        executors busy instead of running many small jobs one after another.
        Ids and crosswalks do not depend on this order.
        """
        pending = [s for s in self.specs if s.name in wanted]
        done: set[str] = set()

        def one(spec: TableSpec) -> StepResult:
            loaded = self._load_step(spec)
            return loaded if loaded is not None else self._merge_table(spec)

        while pending:
            wave = [s for s in pending if self.dependencies(s) & wanted <= done]
            if not wave:
                raise ValueError("cyclic table dependencies: "
                                 + ", ".join(s.name for s in pending))
            with ThreadPoolExecutor(max_workers=min(len(wave), STEP_WORKERS)) as pool:
                for spec, step in zip(wave, pool.map(one, wave)):
                    self.result.steps[spec.name] = step
            done.update(s.name for s in wave)
            pending = [s for s in pending if s.name not in done]
            if stop_after in done:
                raise MergeStopped(stop_after)
        # keep report order equal to the spec order
        self.result.steps = {s.name: self.result.steps[s.name] for s in self.specs
                             if s.name in self.result.steps}

    def run(self, stop_after: str | None = None, snapshot: bool = True) -> MergeResult:
        """Merge every table; ``snapshot=False`` leaves out the final snapshot (a
        fold over several sites writes one at the end, see ``folded_central``)."""
        self._run_steps({s.name for s in self.specs}, stop_after)
        if self.default_location:
            self.result.default_location_id = lookup_location_id(self.central("facility"), self.default_location)
        if snapshot:
            self._finish()
        return self.result

    def run_until(self, *tables: str) -> MergeResult:
        """Merge ``tables`` and those they depend on (no final snapshot)."""
        self._run_steps(set().union(*map(self.ancestors, tables)))
        return self.result

    # -- resumption
    def _load_step(self, spec: TableSpec) -> StepResult | None:
        d = self._step_dir(spec.name)
        report = _read_if_exists(self.spark, f"{d}/report")
        if report is None:
            return None
        rep = report.first().asDict()
        staged = self.spark.read.parquet(f"{d}/staged")
        inserted = (self.spark.read.parquet(f"{d}/inserted") if spec.self_refs
                    else staged.select(*self.columns(spec)))
        relink = self.spark.read.parquet(f"{d}/relink") if spec.self_refs else None
        self._load_crosswalk(spec)
        return StepResult(spec, staged, inserted, relink, rep)

    def _load_crosswalk(self, spec: TableSpec) -> None:
        if spec.crosswalk:
            self.result.crosswalks[spec.crosswalk] = read_site_partition(
                self.spark, self._xw_dir(spec.crosswalk), self.site,
                crosswalk_schema(spec.crosswalk)).drop("site")

    # -- one table
    def _central_index(self, spec: TableSpec, src: DataFrame) -> DataFrame:
        """The central columns a step looks up (key, uuid, owner and pointer columns).

        Kept for the step: the skip test, re-keying, the crosswalk and the
        relinks all read it. Where they go by uuid alone, it holds only rows
        whose uuid the site has, so central is searched once and one site's
        share of it is kept.
        """
        central = self.result.central_before.lookup(spec.name)
        wanted = [spec.key, "uuid", spec.owner, *spec.content_columns, *spec.self_refs,
                  *spec.skip_columns,
                  *(spec.stamp_origin or ()), *(("person_id", "system_id")
                                                 if spec.name == "user_account" else ())]
        cols = []
        for c in wanted:
            if c and c in central.columns and c not in cols:
                cols.append(c)
        index = central.select(*cols)
        if spec.skip == SKIP_UUID and not spec.rekey_uuid and spec.name != "user_account":
            at_site = src.select(F.col("uuid").alias("_site_uuid"))
            listed = self.result.central_before.uuids.get(spec.name)
            narrow = index if listed is None else listed.select(spec.key, "uuid")
            found = narrow.join(at_site, F.col("uuid") == F.col("_site_uuid"), "left_semi")
            if listed is None or set(cols) == {spec.key, "uuid"}:
                index = found
            else:  # pointers are in the rows alone: fetch those of the keys found
                index = index.join(found.select(F.col(spec.key).alias("_found")), F.col(spec.key) == F.col("_found"),
                                   "left_semi")
        return index.persist(StorageLevel.MEMORY_AND_DISK)

    def _merge_table(self, spec: TableSpec) -> StepResult:
        src = self.source(spec.name)
        central = self._central_index(spec, src)
        try:
            return self._merge_with(spec, src, central)
        finally:
            central.unpersist()

    def _merge_with(self, spec: TableSpec, src: DataFrame, central: DataFrame) -> StepResult:
        columns = self.columns(spec)
        cand = src.withColumn("_source_id", F.col(spec.key) if spec.key else F.lit(None)
                              .cast("long"))
        for c in spec.self_refs:
            cand = cand.withColumn(f"_src_{c}", F.col(c))
        if spec.live_flag:
            cand = keep_live(cand, spec.live_flag)
        for column, values in spec.exclude:
            cand = exclude_values(cand, column, values)
        for fk in spec.foreign_keys:
            xw = self.xw(fk.crosswalk) if fk.mode != NATURAL else None
            if fk.mode == REQUIRED:
                cand = remap_required(cand, fk.column, xw)
            elif fk.mode == OPTIONAL:
                cand = remap_optional(cand, fk.column, xw)
            elif fk.mode == GUARDED:
                parent = self.source(fk.parent_table).select(fk.parent_key)
                cand = remap_guarded(cand, fk.column, parent, xw)
            elif fk.mode == NATURAL:
                cand = remap_required(cand, fk.column, self._natural_xw(fk))
        cand = self._skip_present(spec, cand, central)
        if spec.first_per:
            cand = (first_per_key(cand, list(spec.first_per), "_source_id") if spec.key
                    else cand.dropDuplicates(list(spec.first_per)))
        if spec.rekey_uuid:
            cand = self._rekey(spec, cand, central)
        for column, value in spec.defaults:
            cand = fill_default(cand, {column: value})
        if spec.creator_from_tracking:
            cand = self._creator_from_tracking(cand)
        if spec.stamp_origin:
            id_col, site_col = spec.stamp_origin
            cand = cand.withColumns({id_col: F.col("_source_id").cast("long"),
                                     site_col: F.lit(self.site)})
        cand = blank(cand, spec.blank + spec.self_refs)
        helper = ["_source_id"] + [f"_src_{c}" for c in spec.self_refs]
        if spec.rekey_uuid:
            helper.append("_rekeyed")
        d = self._step_dir(spec.name)
        n_new = None
        if not spec.allocate:
            staged_df = cand.select(*columns, *helper)
            staged = _write(staged_df, f"{d}/staged")
        else:
            cand = cand.persist(StorageLevel.MEMORY_AND_DISK)
            # One job for the candidate count and, unless it is known, the central maximum.
            stats = cand.agg(F.count(F.lit(1)).alias("n"))
            top = self.result.central_before.tops.get(spec.name)
            if top is None:
                stats = stats.crossJoin(self.result.central_before.lookup(spec.name)
                                        .agg(F.coalesce(F.max(spec.key), F.lit(0)).alias("m")))
            counted = stats.first()
            start = top if top is not None else int(counted["m"])
            n_new = int(counted["n"])
            numbered = assign_ids(cand, "_source_id", spec.key, start, self.rows_per_bucket,
                                  n=n_new)
            staged = _write(numbered.select(*columns, *helper), f"{d}/staged")
            cand.unpersist()

        self._build_crosswalk(spec, src, central, staged)

        relink = None
        relinked = 0
        inserted = staged.select(*columns)
        if spec.self_refs:
            inserted, relink, relinked = self._relink(spec, src, central, staged, d)

        report = {
            "table_name": spec.name,
            "inserted": n_new if n_new is not None else staged.count(),
            "relinked": relinked,
            "highest_id": start + n_new if n_new is not None else None,
        }
        (self.spark.createDataFrame([report], "table_name string, inserted long, relinked long, highest_id long")
         .write.mode("overwrite").parquet(f"{d}/report"))
        return StepResult(spec, staged, inserted, relink, report)

    def _skip_present(self, spec: TableSpec, cand: DataFrame, central: DataFrame) -> DataFrame:
        if spec.skip == SKIP_UUID:
            return new_rows(cand, central, ["uuid"])
        if spec.skip == SKIP_KEY:
            return new_rows(cand, central, [spec.key])
        if spec.skip == SKIP_COLUMNS:
            return new_rows(cand, central, list(spec.skip_columns))
        if spec.skip == SKIP_ORIGIN:
            id_col, site_col = spec.stamp_origin
            merged = (central.filter(F.col(site_col) == F.lit(self.site))
                      .select(F.col(id_col).alias("_merged_id")))
            return cand.join(merged, F.col("_source_id") == F.col("_merged_id"), "left_anti")
        if spec.skip == SKIP_OWNER_UUID:
            owner = spec.owner
            cand = cand.withColumn("_derived", derived_uuid(self.site, spec.name, "uuid"))
            held = central.select(F.col(owner).alias("_o"), F.col("uuid").alias("_u"))
            same = (F.col("uuid") == F.col("_u")) | (F.col("_derived") == F.col("_u"))
            return cand.join(held, (F.col(owner) == F.col("_o")) & same, "left_anti")
        raise ValueError(f"unknown skip rule {spec.skip}")

    def _rekey(self, spec: TableSpec, cand: DataFrame, central: DataFrame) -> DataFrame:
        if "_derived" not in cand.columns:
            cand = cand.withColumn("_derived", derived_uuid(self.site, spec.name, "uuid"))
        cand = flag_present(cand, central.select("uuid"), "uuid", "_clash")
        rekey = F.col("_clash")
        if spec.content_columns:
            owner = spec.owner
            mapped = self.xw(spec.foreign_keys[0].crosswalk).select("target_id")
            owned = central.join(mapped, F.col(owner) == F.col("target_id"), "left_semi")
            tuples = (owned.select(F.col(owner).alias("_co"),
                                     *[F.col(c).alias(f"_c_{c}") for c in spec.content_columns])
                      .distinct().withColumn("_dup", F.lit(True)))
            cond = F.col(owner) == F.col("_co")
            for c in spec.content_columns:
                cond = cond & F.col(c).eqNullSafe(F.col(f"_c_{c}"))
            cand = (cand.join(tuples, cond, "left")
                    .drop("_co", *[f"_c_{c}" for c in spec.content_columns]))
            cand = cand.withColumn("_dup", F.coalesce(F.col("_dup"), F.lit(False)))
            rekey = rekey | F.col("_dup")
        return (cand.withColumn("_rekeyed", rekey)
                .withColumn("uuid", F.when(rekey, F.col("_derived")).otherwise(F.col("uuid")))
                .drop("_clash", "_dup", "_derived"))

    def _natural_xw(self, fk) -> DataFrame:
        """Crosswalk of a parent with no stored one: equal uuid, central rows after its merge."""
        parent = self.source(fk.parent_table)
        after = self.result.central(fk.parent_table).select(fk.parent_key, "uuid")
        return crosswalk_by_uuid(parent, fk.parent_key, after, fk.parent_key).select(
            "source_id", "target_id")

    def _creator_from_tracking(self, cand: DataFrame) -> DataFrame:
        tracking = (self.result.crosswalks["user_tracking"]
                    .groupBy("source_user_id").agg(F.min("new_user_id").alias("_new_creator")))
        return (cand.join(tracking, F.col("creator") == F.col("source_user_id"), "left")
                .withColumn("creator", F.coalesce(F.col("_new_creator"), F.lit(1).cast("long")))
                .drop("source_user_id", "_new_creator"))

    # -- crosswalks
    def _build_crosswalk(self, spec: TableSpec, src: DataFrame, central: DataFrame,
                         staged: DataFrame) -> None:
        if not spec.crosswalk:
            return
        site = self.site
        if spec.name == "person":
            after = central.select("person_id", "person_id2", "origin_site").unionByName(
                staged.select("person_id", "person_id2", "origin_site"))
            xw = person_map(src, after, site).select(
                F.lit(site).alias("site"), "source_id", "target_id", "source_uuid")
        elif spec.name == "user_account":
            xw = self._tracking(src, central, staged)
        elif spec.name == "patient":
            patients = keep_live(src, "voided").select(F.col("patient_id").alias("_p"))
            mapped = patients.join(self.xw("person"), F.col("_p") == F.col("source_id"))
            present = central.select("patient_id").unionByName(staged.select("patient_id"))
            xw = (flag_present(mapped, present, "target_id", "_merged")
                  .select(F.lit(site).alias("site"), "source_id", "target_id",
                          F.when(F.col("_merged"), F.lit("merged")).otherwise(F.lit("pending"))
                          .alias("merge_status")))
        else:
            after = central.select(spec.key, "uuid").unionByName(staged.select(spec.key, "uuid"))
            xw = (crosswalk_by_uuid(src, spec.key, after, spec.key)
                  .select(F.lit(site).alias("site"), "source_id", "target_id", "source_uuid",
                          F.lit(spec.crosswalk_status).alias("merge_status")))
        write_site_partition(xw, self._xw_dir(spec.crosswalk), self.site)
        self._load_crosswalk(spec)

    def _tracking(self, src: DataFrame, central: DataFrame, staged: DataFrame) -> DataFrame:
        accounts = exclude_values(keep_live(src, "retired"), "system_id", ("admin", "daemon"))
        accounts = accounts.join(self.xw("person"), F.col("person_id") == F.col("source_id"))
        after = central.select("user_id", "person_id", "system_id").unionByName(
            staged.select("user_id", "person_id", "system_id"))
        after = after.select(F.col("user_id").alias("new_user_id"),
                             F.col("person_id").alias("_cp"), F.col("system_id").alias("_cs"))
        pairs = accounts.join(after, (F.col("target_id") == F.col("_cp"))
                              & (F.col("system_id") == F.col("_cs")))
        return pairs.select(
            F.lit(self.site).alias("site"), "system_id", "username",
            F.col("user_id").alias("source_user_id"), "new_user_id",
            F.lit(self.result.run_ts.isoformat(sep=" ")).cast("timestamp_ntz").alias("merge_timestamp"),
            # uniform crosswalk columns
            F.col("user_id").alias("source_id"), F.col("new_user_id").alias("target_id"))

    # -- self-references
    def _relink(self, spec: TableSpec, src: DataFrame, central: DataFrame,
                staged: DataFrame, d: str):
        """Rewrite pointers into the same table for every crosswalked row.

        A pointer set at the source becomes the crosswalk target of the row it
        names, or NULL when that row is unmapped. A pointer NULL at the source
        leaves the central value alone.
        """
        xw = self.xw(spec.crosswalk)
        refs = spec.self_refs
        any_set = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in refs])
        patch = (src.filter(any_set).select(spec.key, *refs)
                 .join(xw, F.col(spec.key) == F.col("source_id"))
                 .select(F.col("target_id").alias("_target"), *refs))
        for c in refs:
            is_set = any_set if spec.relink_together else F.col(c).isNotNull()
            patch = remap_optional(patch.withColumn(f"_set_{c}", is_set), c, xw)
        patch = _write(patch, f"{d}/patch")

        def relinked_value(old: DataFrame, c: str):
            return F.when(patch[f"_set_{c}"], patch[c]).otherwise(old[c])

        joined = staged.join(patch, staged[spec.key] == patch["_target"], "left")
        inserted = _write(joined.select(*[
            F.when(F.coalesce(patch[f"_set_{c}"], F.lit(False)), patch[c])
            .otherwise(staged[c]).alias(c) if c in refs else staged[c]
            for c in self.columns(spec)]), f"{d}/inserted")

        old = central.select(spec.key, *refs)
        changed = reduce(lambda a, b: a | b,
                         [~relinked_value(old, c).eqNullSafe(old[c]) for c in refs])
        relink = (old.join(patch, old[spec.key] == patch["_target"], "inner")
                  .select(old[spec.key], *[relinked_value(old, c).alias(c) for c in refs],
                          changed.alias("_changed"))
                  .dropDuplicates([spec.key]))
        relink = _write(relink, f"{d}/relink")
        relinked = relink.filter(F.col("_changed")).count()
        return inserted, relink, relinked

    # -- final snapshot
    def _null_locations(self) -> dict[str, int]:
        """Central rows (before the backfill) with a NULL location, per table, in one job.

        Relinking never touches locations, so this is the NULL count of the
        input snapshot plus that of the inserted rows; only ``location_id`` is read.
        """
        parts = []
        for spec in self.specs:
            if not self._backfills(spec):
                continue
            for frame in (self.central(spec.name), self.result.steps[spec.name].inserted):
                parts.append(frame.filter(F.col("location_id").isNull())
                             .agg(F.count(F.lit(1)).alias("n"))
                             .select(F.lit(spec.name).alias("t"), "n"))
        out: dict[str, int] = {}
        for r in reduce(DataFrame.unionByName, parts).collect() if parts else ():
            out[r["t"]] = out.get(r["t"], 0) + int(r["n"])
        return out

    def _finish(self) -> None:
        res = self.result
        default_id = res.default_location_id
        res.backfill = self._null_locations() if default_id is not None else {
            s.name: 0 for s in self.specs if self._backfills(s)}
        frames = {}
        for spec in self.specs:
            step = res.steps[spec.name]
            base = self.central(spec.name)
            if step.relink is not None:
                # Only rows whose pointers change need rewriting; a re-merge
                # changes none, so the patch joined to the table stays small.
                patch = step.relink.filter(F.col("_changed")).drop("_changed")
                refs = spec.self_refs
                renamed = patch.select(F.col(spec.key).alias("_k"),
                                       *[F.col(c).alias(f"_new_{c}") for c in refs],
                                       F.lit(True).alias("_hit"))
                joined = base.join(renamed, base[spec.key] == renamed["_k"], "left")
                base = joined.select(*[
                    (F.when(F.col("_hit").isNotNull(), F.col(f"_new_{c}")).otherwise(base[c])
                     .alias(c)) if c in refs else base[c]
                    for c in base.columns])
            cols = self.columns(spec)
            after = base.select(*cols).unionByName(step.inserted.select(*cols))
            if self._backfills(spec) and default_id is not None:
                after = after.withColumn("location_id", F.coalesce(
                    F.col("location_id"), F.lit(default_id).cast("long")))
            frames[spec.name] = after
        # The table writes are independent jobs; submitting a few at once keeps
        # the executors busy while small tables finish.
        with ThreadPoolExecutor(max_workers=SNAPSHOT_WRITERS) as pool:
            written = pool.map(lambda kv: (kv[0], _write(kv[1], f"{self.run_dir}/central/{kv[0]}")),
                               frames.items())
            res.central_after = dict(written)
        res.complete = True


def folded_central(base: CentralInput, results: Sequence[MergeResult],
                   specs: Sequence[TableSpec] = CLINICAL,
                   default_location: str | None = DEFAULT_LOCATION_NAME) -> CentralInput:
    """The central database after ``results`` (site merges in order) on top of ``base``,
    without writing it.

    Each table is the base rows plus every run's inserted rows (parquet folders
    already written), with the runs' pointer rewrites applied (the latest run
    wins for a row) and NULL locations filled. Folding sites this way writes
    one snapshot at the end instead of rewriting the whole central database
    after every site.
    """
    default_id = (lookup_location_id(base.tables["facility"], default_location)
                  if default_location else None)
    tables: dict[str, DataFrame] = {"facility": base.tables["facility"]}
    for spec in specs:
        cols = list(results[0].steps[spec.name].inserted.columns) if results else None
        parts = [base.tables[spec.name]] + [r.steps[spec.name].inserted for r in results]
        cols = cols or list(base.tables[spec.name].columns)
        df = reduce(DataFrame.unionByName, [p.select(*cols) for p in parts])
        if spec.self_refs and results:
            refs = list(spec.self_refs)
            patches = [r.steps[spec.name].relink.filter(F.col("_changed"))
                       .select(F.col(spec.key).alias("_k"), *refs, F.lit(i).alias("_rank"))
                       for i, r in enumerate(results)]
            latest = (reduce(DataFrame.unionByName, patches).groupBy("_k")
                      .agg(F.max_by(F.struct(*refs), "_rank").alias("_new")))
            df = (df.join(latest, df[spec.key] == latest["_k"], "left")
                  .select(*[F.when(F.col("_k").isNotNull(), F.col(f"_new.{c}"))
                            .otherwise(df[c]).alias(c) if c in refs else df[c] for c in cols]))
        if spec.location_backfill and default_id is not None:
            df = df.withColumn("location_id", F.coalesce(F.col("location_id"),
                                                         F.lit(default_id).cast("long")))
        tables[spec.name] = df
    return CentralInput(tables)


def lookup_location_id(facility: DataFrame, name: str) -> int | None:
    """Lowest location id whose name equals ``name`` ignoring case and trailing spaces."""
    wanted = name.rstrip(" ").lower()
    row = (facility.filter(F.lower(F.rtrim(F.col("name"))) == F.lit(wanted))
           .agg(F.min("location_id").alias("id")).first())
    return None if row is None or row["id"] is None else int(row["id"])


def merge_site(spark: SparkSession, stacked: StackedTables, site: str, run_dir: str,
               central: CentralInput | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS,
               specs: Sequence[TableSpec] = CLINICAL,
               default_location: str | None = DEFAULT_LOCATION_NAME,
               stop_after: str | None = None, until: str | Sequence[str] | None = None,
               rows_per_bucket: int = ROWS_PER_BUCKET,
               after: Sequence[TableSpec] = ()) -> MergeResult:
    """Merge one site of ``stacked`` into ``central`` (the stacked central rows by default).

    ``after`` names tables that an earlier, finished run in the same ``run_dir`` merged: ``specs``
    then go on from its crosswalks.
    """
    central = central or CentralInput.from_stacked(stacked, specs)
    job = SiteMerge(spark, lambda t: stacked.site(t, site), central, site, run_dir, run_ts,
                    specs, default_location, rows_per_bucket).after(after)
    if until:
        return job.run_until(*([until] if isinstance(until, str) else until))
    return job.run(stop_after=stop_after)
