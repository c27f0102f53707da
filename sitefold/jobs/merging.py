"""Merge jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

A job that needs parents merged first runs the site merge up to its table, as
``merge_site`` would, against the central rows of ``data_dir``. Every run writes
to a new folder under the session's checkpoint folder; inputs are never
modified.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefold.functions.exprs import derived_uuid
from sitefold.jobs.reports import REPORTS, rows_at_location, write_reports
from sitefold.plans.merge import (
    DEFAULT_RUN_TS,
    CentralInput,
    MergeResult,
    MergeStopped,
    SiteMerge,
    folded_central,
    lookup_location_id,
    merge_site as run_site_merge,
)
from sitefold.plans.specs import CLINICAL, DEFAULT_LOCATION_NAME, LINKED, SPECS, TableSpec
from sitefold.session import new_run_dir
from sitefold.sources.central_uuids import CentralUuids
from sitefold.sources.growing import GrowingTable
from sitefold.sources.tables import STACKED_TABLES, DealtTables, StackedTables

DEFAULT_SITE = "f0001"

# Tables whose crosswalk pairs site and central rows on uuid, and its status label.
UUID_CROSSWALKS = (
    ("provider", "merged_by_uuid"),
    ("patient_program", "merged_by_uuid"),
    ("visit", "migrated_by_uuid"),
    ("encounter", "migrated_by_uuid"),
    ("care_order", "migrated_by_uuid"),
    ("obs", "migrated_by_uuid"),
)


def run_merge(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE,
              until: str | Sequence[str] | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS,
              run_dir: str | None = None, specs: Sequence[TableSpec] = CLINICAL) -> MergeResult:
    """Merge ``site`` of ``data_dir`` (the tables ``until`` and those they need, or completely)."""
    stacked = StackedTables(spark, data_dir)
    run_dir = run_dir or new_run_dir(spark, f"merge-{site}")
    return run_site_merge(spark, stacked, site, run_dir, run_ts=run_ts, until=until, specs=specs)


def _inserted(spark: SparkSession, data_dir: str, table: str, site: str) -> DataFrame:
    """Merge one table; its new rows are added to the stored table ``central/<table>`` of the run."""
    with run_merge(spark, data_dir, site, until=table, specs=CLINICAL + LINKED) as res:
        central = GrowingTable(spark, f"{res.run_dir}/central/{table}", res.central_before.tables[table])
        return central.append(res.inserted(table), f"merge-{site}")


def append_rows(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE,
                store_dir: str | None = None, run_dir: str | None = None) -> DataFrame:
    """Merge a site into stored central tables that only ever grow; counts before and after.

    ``store_dir`` keeps one ``GrowingTable`` per table. A new store starts with the central rows of
    ``data_dir``. Each merge then adds the rows that it brings and writes no stored row again; pointers
    of earlier rows and locations stay as they are. A run that stopped is repeated with its ``run_dir``.
    """
    stacked = StackedTables(spark, data_dir)
    store_dir = store_dir or new_run_dir(spark, "central")
    run_dir = run_dir or new_run_dir(spark, f"merge-{site}")
    given = CentralInput.from_stacked(stacked)
    stored = {spec.name: GrowingTable(spark, f"{store_dir}/{spec.name}") for spec in CLINICAL}
    increment = run_dir.rstrip("/").rsplit("/", 1)[-1]
    before = {}
    for name, table in stored.items():
        if not table.version:
            table.append(given.tables[name], "start")
        before[name] = [n for n in table.increments() if n != increment]
    central = CentralInput({name: table.read(len(before[name])) for name, table in stored.items()}
                           | {"facility": given.tables["facility"]})
    counts = []
    with run_site_merge(spark, stacked, site, run_dir, central=central, until=list(stored)) as res:
        for name, table in stored.items():
            table.append(res.inserted(name), increment)
            for column, rows in (("rows_before", central.tables[name]), ("appended", res.inserted(name)),
                                 ("rows_after", table.read())):
                counts.append(rows.select(F.lit(name).alias("table_name"), F.lit(column).alias("_column")))
    total = lambda column: F.count(F.when(F.col("_column") == column, F.lit(1))).alias(column)
    return (reduce(DataFrame.unionByName, counts).groupBy("table_name")
            .agg(total("rows_before"), total("appended"), total("rows_after")))


# ---------------------------------------------------------------- one table each

def merge_person(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Live site persons not yet merged from this site, under new ids; clashing uuids re-keyed."""
    return _inserted(spark, data_dir, "person", site)


def crosswalk_person(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Site person id -> central person id through the site-qualified origin key."""
    with run_merge(spark, data_dir, site, until="person") as res:
        return res.crosswalks["person"].select(F.lit(site).alias("site"), "source_id",
                                               "target_id", "source_uuid")


def merge_user_account(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Active, non-built-in accounts of merged persons, under new user ids."""
    return _inserted(spark, data_dir, "user_account", site)


def user_tracking(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE,
                  run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Each merged site account linked to its central account, system id kept as text."""
    with run_merge(spark, data_dir, site, until="user_account", run_ts=run_ts) as res:
        return res.crosswalks["user_tracking"].select(
            "system_id", "username", "source_user_id", "new_user_id", "merge_timestamp")


def merge_provider(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Active providers not yet central, under new ids, person remapped when possible."""
    return _inserted(spark, data_dir, "provider", site)


def merge_patient(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Live patients of merged persons keyed by the new person id; creator through tracking."""
    return _inserted(spark, data_dir, "patient", site)


def crosswalk_patient(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Live site patient -> central patient id of its merged person, with merge status."""
    with run_merge(spark, data_dir, site, until="patient") as res:
        return res.crosswalks["patient"].select(F.lit(site).alias("site"), "source_id",
                                                "target_id", "merge_status")


def merge_patient_program(spark: SparkSession, data_dir: str,
                          site: str = DEFAULT_SITE) -> DataFrame:
    """Programme enrolments of merged patients not yet central, under new ids."""
    return _inserted(spark, data_dir, "patient_program", site)


def merge_person_name(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Live names of merged persons the mapped person does not hold yet."""
    return _inserted(spark, data_dir, "person_name", site)


def merge_person_address(spark: SparkSession, data_dir: str,
                         site: str = DEFAULT_SITE) -> DataFrame:
    """Live addresses of merged persons; uuid clashes and content repeats get new uuids."""
    return _inserted(spark, data_dir, "person_address", site)


def merge_visit(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Visits of merged patients not yet central, under new ids, voided ones included."""
    return _inserted(spark, data_dir, "visit", site)


def merge_encounter(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Encounters of merged patients, visit remapped when possible."""
    return _inserted(spark, data_dir, "encounter", site)


def merge_care_order(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Orders with patient, encounter and orderer remapped, group blanked, previous relinked."""
    return _inserted(spark, data_dir, "care_order", site)


def merge_obs(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Observations of merged patients; groups and previous versions relinked."""
    return _inserted(spark, data_dir, "obs", site)


def merge_patient_identifier(spark: SparkSession, data_dir: str,
                             site: str = DEFAULT_SITE) -> DataFrame:
    """Identifiers of merged patients, the programme enrolment remapped when possible."""
    return _inserted(spark, data_dir, "patient_identifier", site)


def merge_patient_appointment(spark: SparkSession, data_dir: str,
                              site: str = DEFAULT_SITE) -> DataFrame:
    """Appointments of merged patients; provider optional, related appointments relinked."""
    return _inserted(spark, data_dir, "patient_appointment", site)


def merge_encounter_provider(spark: SparkSession, data_dir: str,
                             site: str = DEFAULT_SITE) -> DataFrame:
    """Providers of merged encounters; dropped if unknown at the site, NULL if not merged."""
    return _inserted(spark, data_dir, "encounter_provider", site)


def merge_one_table(spark: SparkSession, data_dir: str, table: str = "visit",
                    site: str = DEFAULT_SITE) -> DataFrame:
    """Generic spec-driven merge of one table (parents merged first)."""
    return _inserted(spark, data_dir, table, site)


# ---------------------------------------------------------------- whole runs

def crosswalk_by_uuid(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """After their merges, the uuid crosswalks of six tables, stacked with ``table_name``."""
    res = run_merge(spark, data_dir, site, until=[t for t, _ in UUID_CROSSWALKS])
    res.release()
    parts = [res.crosswalks[t].select(F.lit(t).alias("table_name"), "source_id", "target_id",
                                      "source_uuid", "merge_status")
             for t, _ in UUID_CROSSWALKS]
    return reduce(DataFrame.unionByName, parts)


def merge_site(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE,
               run_ts: dt.datetime = DEFAULT_RUN_TS, run_dir: str | None = None) -> DataFrame:
    """Merge every carried table of one site, then backfill locations; per-table counts.

    The run folder also gets the reports on addresses, accounts, providers, enrolments, visits,
    encounters, orders, observations and locations, each under ``reports/``.
    """
    res = run_merge(spark, data_dir, site, run_ts=run_ts, run_dir=run_dir)
    try:
        write_reports(res)
        return res.report()
    finally:
        res.release()


def merge_all_sites(spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                    compact_every: int = 50, run_dir: str | None = None) -> DataFrame:
    """Merge every site in code order, each starting from the previous result.

    The input is read once and dealt into one folder per database, so that each site's merge reads its
    own rows only. Between sites the central database is the previous one plus the inserted rows and
    pointer rewrites already written (``folded_central``), and its row counts and highest ids are carried
    along instead of being counted again. One final snapshot is written after the last site, and one
    every ``compact_every`` sites to keep plans short. Crosswalks of all sites share one store
    partitioned by site; each site's reports are in ``<run_dir>/<site>/reports``.
    """
    run_dir = run_dir or new_run_dir(spark, "merge-all")
    dealt = DealtTables.deal(StackedTables(spark, data_dir), STACKED_TABLES, f"{run_dir}/rows")
    base = central = CentralInput.from_stacked(dealt)
    pending: list[MergeResult] = []
    reports = []
    sites = dealt.site_codes(STACKED_TABLES)
    for i, site in enumerate(sites, 1):
        compact = i == len(sites) or i % compact_every == 0
        job = SiteMerge(spark, lambda t, s=site: dealt.site(t, s), central, site,
                        f"{run_dir}/{site}", run_ts, crosswalk_dir=f"{run_dir}/crosswalks")
        with job.run(snapshot=compact) as res:
            write_reports(res)
            reports.append(res.report().select(F.lit(site).alias("site"), "*"))
            rows, tops = res.ledger()
        if compact:
            base = central = CentralInput.from_snapshot(spark, f"{run_dir}/{site}/central",
                                                        base.tables["facility"])
            pending = []
        else:
            pending.append(res)
            central = folded_central(base, pending)
        central.rows, central.tops = rows, tops
    return reduce(DataFrame.unionByName, reports).orderBy("site")


def remerge_site(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Merge a site, then merge the same extract again into the result: nothing arrives twice."""
    stacked = StackedTables(spark, data_dir)
    with run_site_merge(spark, stacked, site, new_run_dir(spark, f"merge-{site}")) as first:
        a = first.report().select("table_name", F.col("inserted").alias("inserted_first"))
    central = CentralInput.from_snapshot(spark, f"{first.run_dir}/central",
                                         first.central_before.tables["facility"])
    with run_site_merge(spark, stacked, site, new_run_dir(spark, f"remerge-{site}"),
                        central=central) as second:
        b = second.report().select("table_name", F.col("inserted").alias("inserted_second"))
    return a.join(b, "table_name")


def central_uuid_index(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE, store_dir: str | None = None,
                       run_dir: str | None = None, central: CentralInput | None = None) -> DataFrame:
    """Merge a site with the help of a stored list of central uuids; the list after the merge.

    ``store_dir`` keeps the list (``CentralUuids``). A new one starts with the rows of ``central``, those of
    ``data_dir`` by default; each finished merge adds the rows that it brought, marked ``added``. A run
    that stopped is repeated with its ``run_dir``.
    """
    stacked = StackedTables(spark, data_dir)
    central = central or CentralInput.from_stacked(stacked)
    run_dir = run_dir or new_run_dir(spark, f"merge-{site}")
    increment = run_dir.rstrip("/").rsplit("/", 1)[-1]
    listed = CentralUuids(spark, store_dir or new_run_dir(spark, "uuids"))
    listed.start({t: central.lookup(t) for t in listed.lists})
    before = listed.known(without=increment)
    with run_site_merge(spark, stacked, site, run_dir, central=replace(central, uuids=before)) as res:
        brought = {t: res.inserted(t) for t in listed.lists}
        listed.extend(brought, increment)
    rows = [part[t].groupBy("uuid").agg(F.max(SPECS[t].key).alias("central_id"))
            .select(F.lit(t).alias("table_name"), "uuid", "central_id", F.lit(added).alias("added"))
            for t in listed.lists for part, added in ((before, False), (brought, True))]
    return reduce(DataFrame.unionByName, rows)


def resume_site_merge(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE,
                      stop_after: str = "encounter") -> DataFrame:
    """Stop a merge after ``stop_after``, restart it from its run folder; same result."""
    stacked = StackedTables(spark, data_dir)
    run_dir = new_run_dir(spark, f"merge-{site}")
    try:
        run_site_merge(spark, stacked, site, run_dir, stop_after=stop_after)
    except MergeStopped:
        pass
    with run_site_merge(spark, stacked, site, run_dir) as res:
        return res.report()


def merge_accounting(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Every site row of each merged table: inserted, already present, or excluded."""
    with run_merge(spark, data_dir, site) as res:
        before = res.central_before.tables
        counts = res.table_counts()
        present_parts = [_present_rows(res, spec.name, before).agg(F.count(F.lit(1)).alias("n"))
                         .select(F.lit(spec.name).alias("t"), "n") for spec in CLINICAL]
        present = {r["t"]: int(r["n"]) for r in reduce(DataFrame.unionByName, present_parts).collect()}
    rows = []
    for spec in CLINICAL:
        rows.append((spec.name, counts[spec.name][0], res.steps[spec.name].report["inserted"],
                     present[spec.name]))
    out = spark.createDataFrame(rows, "table_name string, source_rows bigint, inserted bigint, "
                                      "present bigint")
    return out.withColumn("excluded", F.col("source_rows") - F.col("inserted") - F.col("present"))


def _present_rows(res: MergeResult, table: str, before: dict[str, DataFrame]) -> DataFrame:
    """Site rows not inserted whose identity was central before the run."""
    spec = SPECS[table]
    stacked_src = res.site_rows(table)
    inserted_ids = res.steps[table].staged.select(F.col("_source_id").alias("_ins"))
    not_inserted = stacked_src.join(inserted_ids, stacked_src[spec.key] == F.col("_ins"),
                                    "left_anti")
    central = before[table]
    if table == "person":
        held = (central.filter(F.col("origin_site") == F.lit(res.site))
                .select(F.col("person_id2").alias("_h")).distinct())
        return not_inserted.join(held, F.col("person_id") == F.col("_h"), "left_semi")
    if table == "patient":
        xw = res.crosswalks["person"].select("source_id", "target_id")
        mapped = not_inserted.join(xw, F.col("patient_id") == F.col("source_id"))
        held = central.select(F.col("patient_id").alias("_h")).distinct()
        return mapped.join(held, F.col("target_id") == F.col("_h"), "left_semi")
    if table in ("person_name", "person_address"):
        xw = res.crosswalks["person"].select("source_id", "target_id")
        mapped = (not_inserted.join(xw, F.col("person_id") == F.col("source_id"))
                  .withColumn("_derived", derived_uuid(res.site, table, "uuid")))
        held = central.select(F.col("person_id").alias("_o"), F.col("uuid").alias("_u")).distinct()
        cond = (F.col("target_id") == F.col("_o")) & (
            (F.col("uuid") == F.col("_u")) | (F.col("_derived") == F.col("_u")))
        return mapped.join(held, cond, "left_semi")
    held = central.select(F.col("uuid").alias("_h")).distinct()
    return not_inserted.join(held, F.col("uuid") == F.col("_h"), "left_semi")


# ---------------------------------------------------------------- reports after a merge

def _report(spark: SparkSession, data_dir: str, site: str, name: str) -> DataFrame:
    """One report, after a merge of only the tables that it needs."""
    res = run_merge(spark, data_dir, site, until=REPORTS[name].table)
    try:
        return REPORTS[name].compute(res)
    finally:
        res.release()


def report_addresses(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Live addresses attempted, re-keyed, merged addresses and persons holding them."""
    return _report(spark, data_dir, site, "addresses")


def report_preferred_addresses(spark: SparkSession, data_dir: str,
                               site: str = DEFAULT_SITE) -> DataFrame:
    """Merged persons holding more than one preferred address after the merge."""
    return _report(spark, data_dir, site, "preferred_addresses")


def report_users(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Site accounts of every status, and accounts tracked into central."""
    return _report(spark, data_dir, site, "users")


def report_providers(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Source providers, providers crosswalked by uuid, providers left unmerged."""
    return _report(spark, data_dir, site, "providers")


def report_programs(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Source programme enrolments and enrolments crosswalked by uuid."""
    return _report(spark, data_dir, site, "programs")


def report_visits(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Source visits, visits crosswalked by uuid, visits left unmigrated."""
    return _report(spark, data_dir, site, "visits")


def report_encounters(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Source encounters, encounters crosswalked by uuid, encounters left unmigrated."""
    return _report(spark, data_dir, site, "encounters")


def report_orders_obs(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Source, migrated and unmigrated orders and observations."""
    return _report(spark, data_dir, site, "orders_obs")


def relink_obs_pointers(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Central observations present before the merge whose pointers the merge rewrote."""
    res = run_merge(spark, data_dir, site, until="obs")
    res.release()
    return res.steps["obs"].relink.select("obs_id", "obs_group_id", "previous_version")


def relink_previous_orders(spark: SparkSession, data_dir: str,
                           site: str = DEFAULT_SITE) -> DataFrame:
    """Central orders present before the merge whose previous order the merge rewrote."""
    res = run_merge(spark, data_dir, site, until="care_order")
    res.release()
    return res.steps["care_order"].relink.select("order_id", "previous_order_id")


# ---------------------------------------------------------------- locations

def lookup_default_location(spark: SparkSession, data_dir: str,
                            name: str = DEFAULT_LOCATION_NAME) -> DataFrame:
    """Lowest facility id named ``name``, ignoring case and trailing spaces; NULL if none."""
    facility = StackedTables(spark, data_dir).central("facility")
    wanted = name.rstrip(" ").lower()
    return (facility.filter(F.lower(F.rtrim(F.col("name"))) == F.lit(wanted))
            .agg(F.min("location_id").cast("long").alias("location_id")))


LOCATION_TABLES = ("encounter", "visit", "obs", "patient_program")


def backfill_default_location(spark: SparkSession, data_dir: str,
                              name: str = DEFAULT_LOCATION_NAME,
                              out_dir: str | None = None) -> DataFrame:
    """Fill NULL central locations of four tables with the default clinic; rows filled."""
    stacked = StackedTables(spark, data_dir)
    out_dir = out_dir or new_run_dir(spark, "backfill")
    default_id = lookup_location_id(stacked.central("facility"), name)
    rows = []
    for table in LOCATION_TABLES:
        central = stacked.central(table)
        if default_id is None:
            rows.append((table, 0))
            continue
        rows.append((table, central.filter(F.col("location_id").isNull()).count()))
        filled = central.withColumn("location_id", F.coalesce(
            F.col("location_id"), F.lit(default_id).cast("long")))
        filled.write.mode("overwrite").parquet(f"{out_dir}/{table}")
    return spark.createDataFrame(rows, "table_name string, rows_filled bigint")


def report_location(spark: SparkSession, data_dir: str,
                    name: str = DEFAULT_LOCATION_NAME) -> DataFrame:
    """Central encounter, visit and obs rows at the default clinic after the backfill."""
    stacked = StackedTables(spark, data_dir)
    return rows_at_location(stacked.central, lookup_location_id(stacked.central("facility"), name))
