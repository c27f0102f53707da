"""Jobs that change central rows after merges: each takes ``(spark, data_dir)`` and writes new tables.

The changed central tables are written under ``out_dir``, a new folder under the session's checkpoint
folder by default. The input stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefold.jobs.merging import DEFAULT_SITE
from sitefold.plans import upkeep
from sitefold.session import new_run_dir
from sitefold.sources.tables import StackedTables


def unify_duplicate_patients(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold central patients who share a national number into one record; the patients absorbed."""
    central = StackedTables(spark, data_dir).central
    return upkeep.unify_patients(central, out_dir or new_run_dir(spark, "unify"))


def withdraw_site(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE,
                  out_dir: str | None = None) -> DataFrame:
    """Take one site's people and all their records out of central again; rows removed per table."""
    central = StackedTables(spark, data_dir).central
    persons = central("person").filter(F.col("origin_site") == site).select("person_id")
    return upkeep.withdraw_persons(central, persons, out_dir or new_run_dir(spark, f"withdraw-{site}"))


def apply_site_edits(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE,
                     out_dir: str | None = None) -> DataFrame:
    """Bring edits and voids made at a site after its merge to the central copies; rows changed."""
    stacked = StackedTables(spark, data_dir)
    return upkeep.apply_edits(lambda t: stacked.site(t, site), stacked.central,
                              out_dir or new_run_dir(spark, f"edits-{site}"))
