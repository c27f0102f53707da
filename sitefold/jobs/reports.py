"""Reports on what a site's merge brought into the central database.

Each report reads a finished merge. A monthly run writes all of them next to its crosswalks; a report
asked for alone needs only the tables named in ``REPORTS`` to be merged.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitefold.plans.merge import MergeResult
from sitefold.sources.tables import KEYS

# Reports written at once.
WRITERS = 4


def _one_row(res: MergeResult, **values: int) -> DataFrame:
    return res.spark.createDataFrame([tuple(values.values())], ", ".join(f"{c} bigint" for c in values))


def _coverage(res: MergeResult, table: str) -> tuple[int, int, int]:
    """Source rows, rows with a crosswalk entry, rows without."""
    key = KEYS[table]
    src = res.site_rows(table).select(key)
    xw = res.crosswalks[table].select(F.col("source_id").alias("_s"), F.lit(1).alias("_hit"))
    row = (src.join(xw, F.col(key) == F.col("_s"), "left")
           .agg(F.count(F.lit(1)).alias("n"), F.count("_hit").alias("m")).first())
    return int(row["n"]), int(row["m"]), int(row["n"]) - int(row["m"])


def _merged_addresses(res: MergeResult) -> DataFrame:
    """Central addresses of the site's merged persons."""
    targets = res.crosswalks["person"].select(F.col("target_id").alias("_t"))
    return res.central("person_address").join(targets, F.col("person_id") == F.col("_t"), "left_semi")


def addresses(res: MergeResult) -> DataFrame:
    """Live addresses attempted, re-keyed, merged addresses and persons holding them."""
    attempted = res.site_rows("person_address").filter(F.col("voided") == 0).count()
    conflicts = res.steps["person_address"].staged.filter(F.col("_rekeyed")).count()
    merged = _merged_addresses(res).agg(F.count(F.lit(1)).alias("n"),
                                        F.countDistinct("person_id").alias("p")).first()
    return _one_row(res, attempted=attempted, conflicts_resolved=conflicts, merged_addresses=merged["n"],
                    persons_with_address=merged["p"])


def preferred_addresses(res: MergeResult) -> DataFrame:
    """Merged persons holding more than one preferred address after the merge."""
    return (_merged_addresses(res).groupBy(F.col("person_id").alias("new_person_id"))
            .agg(F.count(F.when(F.col("preferred") == 1, F.lit(1))).cast("long")
                 .alias("preferred_addresses"))
            .filter(F.col("preferred_addresses") > 1))


def users(res: MergeResult) -> DataFrame:
    """Site accounts of every status, and accounts tracked into central."""
    return _one_row(res, source_users=res.site_rows("user_account").count(),
                    merged_users=res.crosswalks["user_tracking"].count())


def providers(res: MergeResult) -> DataFrame:
    """Source providers, providers crosswalked by uuid, providers left unmerged."""
    n, m, u = _coverage(res, "provider")
    return _one_row(res, source_providers=n, merged_providers=m, unmerged_providers=u)


def programs(res: MergeResult) -> DataFrame:
    """Source programme enrolments and enrolments crosswalked by uuid."""
    n, m, _ = _coverage(res, "patient_program")
    return _one_row(res, source_programs=n, merged_programs=m)


def visits(res: MergeResult) -> DataFrame:
    """Source visits, visits crosswalked by uuid, visits left unmigrated."""
    n, m, u = _coverage(res, "visit")
    return _one_row(res, source_visits=n, migrated_visits=m, unmigrated_visits=u)


def encounters(res: MergeResult) -> DataFrame:
    """Source encounters, encounters crosswalked by uuid, encounters left unmigrated."""
    n, m, u = _coverage(res, "encounter")
    return _one_row(res, source_encounters=n, migrated_encounters=m, unmigrated_encounters=u)


def orders_obs(res: MergeResult) -> DataFrame:
    """Source, migrated and unmigrated orders and observations."""
    on, om, ou = _coverage(res, "care_order")
    bn, bm, bu = _coverage(res, "obs")
    return _one_row(res, source_orders=on, migrated_orders=om, unmigrated_orders=ou,
                    source_obs=bn, migrated_obs=bm, unmigrated_obs=bu)


def rows_at_location(central: Callable[[str], DataFrame], location_id: int | None) -> DataFrame:
    """Encounter, visit and obs rows at a location, rows without one counted as backfilled with it."""
    parts = []
    for i, table in enumerate(("encounter", "visit", "obs")):
        n = (F.count(F.when(F.coalesce(F.col("location_id"), F.lit(location_id)) == location_id, F.lit(1)))
             if location_id is not None else F.lit(0))
        parts.append(central(table).select("location_id").agg(n.cast("long").alias("rows_at_location"))
                     .select(F.lit(i).alias("_o"), F.lit(table).alias("table_name"), "rows_at_location"))
    return reduce(DataFrame.unionByName, parts).orderBy("_o").drop("_o")


def location(res: MergeResult) -> DataFrame:
    """Central encounter, visit and obs rows at the default clinic after the backfill."""
    return rows_at_location(res.central, res.default_location_id)


class Report(NamedTuple):
    compute: Callable[[MergeResult], DataFrame]
    table: str  # the last table that has to be merged for it


REPORTS = {
    "addresses": Report(addresses, "person_address"),
    "preferred_addresses": Report(preferred_addresses, "person_address"),
    "users": Report(users, "user_account"),
    "providers": Report(providers, "provider"),
    "programs": Report(programs, "patient_program"),
    "visits": Report(visits, "visit"),
    "encounters": Report(encounters, "encounter"),
    "orders_obs": Report(orders_obs, "obs"),
    "location": Report(location, "obs"),
}


def write_reports(res: MergeResult, reports: dict[str, Callable[[MergeResult], DataFrame]] | None = None) -> None:
    """Write reports of a complete merge, by default all of the above, to ``reports/<name>`` in its run folder."""
    reports = reports or {name: report.compute for name, report in REPORTS.items()}

    def write(name: str) -> None:
        reports[name](res).coalesce(1).write.mode("overwrite").parquet(f"{res.run_dir}/reports/{name}")

    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        list(pool.map(write, reports))
