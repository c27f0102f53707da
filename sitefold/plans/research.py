"""Central records for research, without names, ids or true dates.

Every person gets a code and a number of days by which all their dates are moved. Both come from a keyed
hash (HMAC with SHA-256) of the person's id, so that they are the same in every table and nobody can
work them out, or try all ids, without the secret.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What leaves each table: the person's column, which is replaced, the date that tells the age, and the rest.
# Free text, uuids, locations and ids of records or users are in none of them.
RELEASED = {
    "obs": ("person_id", "obs_datetime", "concept_id", "value_coded", "value_numeric", "value_datetime", "status",
            "interpretation"),
    "patient_program": ("patient_id", "date_enrolled", "date_completed", "program_id", "outcome_concept_id"),
    "visit": ("patient_id", "date_started", "date_stopped", "visit_type_id", "indication_concept_id"),
    "encounter": ("patient_id", "encounter_datetime", "encounter_type"),
    "care_order": ("patient_id", "date_activated", "auto_expire_date", "date_stopped", "order_type_id", "concept_id",
                   "order_reason", "urgency", "order_action", "care_setting"),
}

OLDEST = 90


def keyed_hash(secret: str, value: Column) -> Column:
    """HMAC-SHA-256 of a string column, as lowercase hex; its key is the SHA-256 of the secret."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def subjects_of(persons: DataFrame, secret: str) -> DataFrame:
    """Live persons with ``subject``, ``shift`` (1 to 365 days, either way), ``gender`` and ``born`` (year)."""
    id_ = F.col("person_id").cast("string")
    number = F.conv(F.substring(keyed_hash(secret, F.concat(F.lit("days "), id_)), 1, 12), 16, 10).cast("long") % 730
    sex = F.upper(F.trim("gender"))
    return (persons.filter("voided = 0")
            .select("person_id", keyed_hash(secret, F.concat(F.lit("subject "), id_)).alias("subject"),
                    F.when(number < 365, number - 365).otherwise(number - 364).cast("int").alias("shift"),
                    F.when(sex.isin("F", "M"), sex).alias("gender"), F.year("birthdate").alias("born")))


def release(table: str, rows: DataFrame, subjects: DataFrame) -> DataFrame:
    """Live rows of one table as they may leave: with codes for persons, and every date moved."""
    person, first_date, *_ = columns = RELEASED[table]
    live = rows.filter("voided = 0").select(*columns)
    dates = {name for name, kind in live.dtypes if kind == "timestamp_ntz"}
    released = [(F.col(c) + F.make_dt_interval("shift")).alias(c) if c in dates else F.col(c) for c in columns[1:]]
    age = F.when(F.col("born").isNotNull(), F.least(F.year(first_date) - F.col("born"), F.lit(OLDEST)))
    return (live.join(subjects.withColumnRenamed("person_id", "_person"), F.col(person) == F.col("_person"))
            .select("subject", "gender", age.alias("age"), *released))
