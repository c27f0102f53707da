"""Jobs that read, mend or release patients' records: each takes ``(spark, data_dir)``.

What they write goes to ``out_dir``, a new folder under the session's checkpoint folder by default.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefold.plans import care_history, people, research
from sitefold.plans.upkeep import store
from sitefold.session import new_run_dir
from sitefold.sources.tables import CENTRAL, StackedTables


def restore_encounter_visits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give encounters of every database their lost visit; writes the new ``encounter`` table."""
    stacked, out_dir = StackedTables(spark, data_dir), out_dir or new_run_dir(spark, "visits")
    encounters = stacked.all_rows("encounter")
    found = store(care_history.fitting_visits(encounters, stacked.all_rows("visit")), f"{out_dir}/found")
    care_history.with_visits(encounters, found).write.parquet(f"{out_dir}/encounter.parquet")
    return found


def treatment_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each central patient was under drug treatment, and for how long it was interrupted."""
    central = StackedTables(spark, data_dir).central
    return care_history.drug_treatment(central("care_order"), central("drug_order"))


def match_people_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site persons who seem to be in central already, though no key links them."""
    stacked = StackedTables(spark, data_dir)
    named = people.named_people(stacked.raw("person"), stacked.raw("person_name"))
    return people.match_names(named.filter(F.col("db") != CENTRAL), named.filter(F.col("db") == CENTRAL))


def research_extract(spark: SparkSession, data_dir: str, secret: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Central observations for research; writes all released tables to ``out_dir/extract``.

    The list of persons and their codes goes to ``out_dir/subjects``, which must not leave with the
    extract. Without a ``secret`` a new one is drawn, and no later extract can be joined with this one.
    The secret is part of the query plan: keep event logs of this job as safe as the list.
    """
    central, out_dir = StackedTables(spark, data_dir).central, out_dir or new_run_dir(spark, "research")
    subjects = store(research.subjects_of(central("person"), secret or secrets.token_hex(32)), f"{out_dir}/subjects")
    released = {t: store(research.release(t, central(t), subjects), f"{out_dir}/extract/{t}") for t in research.RELEASED}
    return released["obs"]
