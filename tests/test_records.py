"""Jobs on patients' records: against SQL, run on their own results, and on small made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from sitefold.jobs import records, reference_sql
from sitefold.plans import care_history, people, research
from sitefold.session import new_run_dir
from sitefold.sources.tables import StackedTables
from tests.conftest import rows_of, same_bag, sql_rows

JOBS = {
    "restore_encounter_visits": records.restore_encounter_visits,
    "treatment_episodes": records.treatment_episodes,
    "match_people_by_name": records.match_people_by_name,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert same_bag(rows_of(JOBS[name](spark, data_dir)), sql_rows(data_dir, reference_sql.load(name)))


def test_restored_visits_stay_and_nothing_else_changes(spark, sf001):
    out_dir, stacked = new_run_dir(spark, "visits"), StackedTables(spark, sf001)
    found = records.restore_encounter_visits(spark, sf001, out_dir)
    after, before = spark.read.parquet(f"{out_dir}/encounter.parquet"), stacked.all_rows("encounter")
    again = care_history.fitting_visits(after, stacked.all_rows("visit"))
    assert same_bag(rows_of(again), rows_of(found.filter("new_visit_id IS NULL")))
    assert after.drop("visit_id").exceptAll(before.drop("visit_id")).isEmpty() and after.count() == before.count()


def test_visits_left_open_last_to_the_end_of_their_day(spark):
    # made-up visits: one left open, one closed at the very moment, one void
    day = dt.datetime(2024, 3, 30, 22)
    visits = spark.createDataFrame(
        [("a", 1, 1, 0, day, None), ("a", 2, 1, 0, day, day + dt.timedelta(hours=1)), ("a", 3, 1, 1, day, None)],
        "db string, visit_id long, patient_id long, voided int, date_started timestamp_ntz, date_stopped timestamp_ntz")
    times = {1: 0, 2: 60, 3: 119, 4: 120, 5: -1}
    encounters = spark.createDataFrame(
        [("a", k, 1, 9 if k == 1 else None, day + dt.timedelta(minutes=m)) for k, m in times.items()],
        "db string, encounter_id long, patient_id long, visit_id long, encounter_datetime timestamp_ntz")
    found = {r.encounter_id: (r.fitting_visits, r.new_visit_id) for r in care_history.fitting_visits(encounters, visits).collect()}
    assert found == {1: (2, 2), 2: (2, 2), 3: (1, 1), 4: (0, None), 5: (0, None)}


def test_periods_that_touch_or_lie_inside_others_are_one(spark):
    at = lambda hours: None if hours is None else dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)
    spans = [(1, 0, 100), (1, 10, 20), (1, 100, 110), (1, 133, 140), (1, 165, None), (1, 170, 180), (1, 999, None), (2, 5, 6)]
    periods = spark.createDataFrame([(o, at(a), at(b)) for o, a, b in spans],
                                    "owner long, started timestamp_ntz, ended timestamp_ntz")
    got = sorted(tuple(r) for r in care_history.covered_periods(periods, "owner").collect())
    assert got == [(1, 1, at(0), at(110), 3, None), (1, 2, at(133), at(140), 1, 0), (1, 3, at(165), None, 3, 1),
                   (2, 1, at(5), at(6), 1, None)]
    assert care_history.covered_periods(periods.limit(0), "owner").count() == 0


def test_names_match_through_accents_and_two_edits(spark):
    born = dt.date(1990, 1, 1)

    def people_called(names, db):  # made-up people, all born on one day
        persons = spark.createDataFrame([(db, i, born, " f ", 0, None, None) for i in range(len(names))],
                                        "db string, person_id long, birthdate date, gender string, voided int, "
                                        "origin_site string, person_id2 long")
        called = spark.createDataFrame([(db, i, *n, 0) for i, n in enumerate(names)],
                                       "db string, person_id long, given_name string, family_name string, voided int")
        return people.named_people(persons, called)

    central = [("Zoë", "O'Brien"), ("Li", None), ("Marianne", "Lund"), ("Ab", "C")]
    site = [("ZOE", " o brien"), ("Zoé", "Brie"), ("Bo", ""), ("arianne", "Lundx"), ("Mxriaxnx", "Lund"), ("-", "1"), ("", "X")]
    found = {(r.person_id, r.central_person_id): r.edits
             for r in people.match_names(people_called(site, "s"), people_called(central, "central")).collect()}
    assert found == {(0, 0): 0, (1, 0): 2, (2, 1): 2, (2, 3): 2, (3, 2): 2, (6, 1): 2}


def test_extract_keeps_records_together_and_nothing_personal(spark, sf001):
    out_dir = new_run_dir(spark, "research")
    extract = records.research_extract(spark, sf001, "first", out_dir)
    subjects = spark.read.parquet(f"{out_dir}/subjects")
    one = subjects.first()
    key = hashlib.sha256(b"first").digest()
    assert one.subject == hmac.new(key, f"subject {one.person_id}".encode(), "sha256").hexdigest()
    assert subjects.filter("abs(shift) NOT BETWEEN 1 AND 365").isEmpty()
    central = StackedTables(spark, sf001).central("obs").filter("voided = 0").join(subjects, "person_id")
    moved = central.select("subject", (F.col("obs_datetime") + F.make_dt_interval("shift")).alias("at"), "concept_id")
    assert same_bag(rows_of(moved), rows_of(extract.select("subject", "obs_datetime", "concept_id")))
    assert extract.columns == ["subject", "gender", "age", "obs_datetime", "concept_id", "value_coded", "value_numeric",
                               "value_datetime", "status", "interpretation"]
    assert extract.filter("age > 90 OR gender NOT IN ('F', 'M')").isEmpty()
    for table in research.RELEASED:
        released = spark.read.parquet(f"{out_dir}/extract/{table}")
        assert released.join(subjects, "subject", "left_anti").isEmpty()
        assert not {"uuid", "person_id", "patient_id", "location_id", "creator", "comments"} & set(released.columns)
    other = records.research_extract(spark, sf001, "second").select("subject")
    assert other.join(subjects, "subject").isEmpty()
