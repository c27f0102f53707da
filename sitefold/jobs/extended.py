"""Finishing a site merge: the tables that hang on the eleven of the monthly extract.

``merge_site`` leaves a run folder with crosswalks and a central snapshot. The jobs here go on from
it, first with identifiers, appointments, encounter providers and drug orders (``LINKED``), then with
the rest of the schema (``REMAINING``: roles, attributes, relationships, contacts, risk scores, lab
manifests and more), and add their tables, crosswalks and reports to the same folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefold.jobs.merging import DEFAULT_SITE
from sitefold.jobs.reports import write_reports
from sitefold.plans.merge import DEFAULT_RUN_TS, CentralInput, MergeResult, merge_site
from sitefold.plans.specs import CLINICAL, LINKED, REMAINING, SPECS_EXTENDED, TableSpec
from sitefold.session import new_run_dir
from sitefold.sources.tables import StackedTables


# ---------------------------------------------------------------- reports on linked tables

def count_panel(frames: dict[str, DataFrame]) -> DataFrame:
    """One row with a named count per frame, 0 for an empty one, in one job."""
    tagged = reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("_of")) for name, rows in frames.items()])
    return tagged.agg(*(F.count(F.when(F.col("_of") == name, F.lit(1))).alias(name) for name in frames))


def children_of_merged(res: MergeResult, table: str, column: str, crosswalk: str) -> DataFrame:
    """Central rows of merged parents, those from before the run included."""
    parents = res.crosswalks[crosswalk].select(F.col("target_id").alias("_p"))
    return res.central(table).join(parents, F.col(column) == F.col("_p"), "left_semi")


def _covered(res: MergeResult, table: str, name: str, merged: str = "migrated") -> dict[str, DataFrame]:
    """Source rows of a table, those with a central row, and the rest."""
    key, source = SPECS_EXTENDED[table].key, res.site_rows(table)
    pairs = res.crosswalks[table].select(F.col("source_id").alias("_s"))
    return {f"source_{name}": source, f"{merged}_{name}": pairs,
            f"un{merged}_{name}": source.join(pairs, F.col(key) == F.col("_s"), "left_anti")}


def _without_rest(counts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: rows for name, rows in counts.items() if not name.startswith("un")}


def report_programs(res: MergeResult) -> DataFrame:
    """Source and merged programme enrolments and patient identifiers."""
    return count_panel(_without_rest(_covered(res, "patient_program", "programs", "merged"))
                       | _without_rest(_covered(res, "patient_identifier", "identifiers", "merged")))


def report_encounters(res: MergeResult) -> DataFrame:
    """Source, migrated and unmigrated encounters; source providers and those of merged encounters."""
    return count_panel(_covered(res, "encounter", "encounters") | {
        "source_providers": res.site_rows("encounter_provider"),
        "migrated_providers": children_of_merged(res, "encounter_provider", "encounter_id", "encounter")})


def report_appointments(res: MergeResult) -> DataFrame:
    """Source, migrated and unmigrated appointments, and their providers and audits."""
    provider, audit = "appointment_provider", "appointment_audit"
    return count_panel(_covered(res, "patient_appointment", "appointments") | {
        "source_providers": res.site_rows(provider),
        "migrated_providers": children_of_merged(res, provider, "patient_appointment_id", "patient_appointment"),
        "source_audits": res.site_rows(audit),
        "migrated_audits": children_of_merged(res, audit, "appointment_id", "patient_appointment")})


def report_extensions(res: MergeResult) -> DataFrame:
    """Source and migrated relationships, contacts, traces, risk scores, manifests and their orders.

    Manifests and manifest orders have no crosswalk; all central ones count as migrated.
    """
    return count_panel(
        _without_rest(_covered(res, "relationship", "relationships"))
        | _without_rest(_covered(res, "patient_contact", "contacts")) | {
            "source_traces": res.site_rows("client_trace"),
            "migrated_traces": children_of_merged(res, "client_trace", "client_id", "patient_contact"),
            "source_risk_scores": res.site_rows("patient_risk_score"),
            "migrated_risk_scores": children_of_merged(res, "patient_risk_score", "patient_id", "patient"),
            "source_manifests": res.site_rows("lab_manifest"),
            "migrated_manifests": res.central("lab_manifest"),
            "source_manifest_orders": res.site_rows("lab_manifest_order"),
            "migrated_manifest_orders": res.central("lab_manifest_order")})


# ---------------------------------------------------------------- merges

def merge_linked(spark: SparkSession, stacked: StackedTables, site: str, run_dir: str,
                 central: CentralInput | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS) -> MergeResult:
    """Add the four linked tables to the finished merge in ``run_dir``, with their reports."""
    res = merge_site(spark, stacked, site, run_dir, central, run_ts, LINKED, after=CLINICAL)
    write_reports(res, {"programs": report_programs, "encounters": report_encounters})
    return res


def merge_remaining(spark: SparkSession, stacked: StackedTables, site: str, run_dir: str,
                    central: CentralInput | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS) -> MergeResult:
    """Add the last twelve tables to the finished merge in ``run_dir``, with their reports."""
    res = merge_site(spark, stacked, site, run_dir, central, run_ts, REMAINING, after=CLINICAL + LINKED)
    write_reports(res, {"appointments": report_appointments, "extensions": report_extensions})
    return res


def merge_whole_site(spark: SparkSession, stacked: StackedTables, site: str = DEFAULT_SITE,
                     run_dir: str | None = None) -> MergeResult:
    """Merge every table of the schema in three steps; the result of the last one."""
    run_dir = run_dir or new_run_dir(spark, f"merge-{site}")
    merge_site(spark, stacked, site, run_dir).release()
    merge_linked(spark, stacked, site, run_dir).release()
    return merge_remaining(spark, stacked, site, run_dir)


def merged_rows(spark: SparkSession, stacked: StackedTables, table: str, site: str = DEFAULT_SITE,
                specs: Sequence[TableSpec] = CLINICAL + LINKED + REMAINING) -> DataFrame:
    """Rows that one table's merge inserts (its parents merged first)."""
    res = merge_site(spark, stacked, site, new_run_dir(spark, f"merge-{site}"), specs=specs, until=table)
    res.release()
    return res.inserted(table)


def merge_site_extensions(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE,
                          run_ts: dt.datetime = DEFAULT_RUN_TS, run_dir: str | None = None) -> DataFrame:
    """Merge a site, then its identifiers, appointments, encounter providers and drug orders.

    Identifiers without a location get the default clinic. Counts per table of these four; the run
    folder holds central snapshots of all fifteen tables, crosswalks and reports.
    """
    stacked, run_dir = StackedTables(spark, data_dir), run_dir or new_run_dir(spark, f"merge-{site}")
    first = merge_site(spark, stacked, site, run_dir, run_ts=run_ts)
    write_reports(first)
    first.release()
    res = merge_linked(spark, stacked, site, run_dir, run_ts=run_ts)
    try:
        filled = F.create_map(*(F.lit(v) for t in LINKED for v in (t.name, res.backfill.get(t.name, 0))))
        return (res.report().withColumn("locations_filled", filled[F.col("table_name")].cast("long"))
                .select("table_name", "source_rows", "inserted", "relinked", "locations_filled", "central_rows_after"))
    finally:
        res.release()
