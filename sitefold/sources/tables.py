"""Stacked extracts: declared schemas, keys and readers.

Every business table stacks the rows of several databases; column ``db`` names
the database (a site code such as ``f0001``, or ``central``). Ids are local to
their database, so site and central ids collide. ``facility`` is a shared
dictionary without ``db``.

Rows that repeat exactly are extract artefacts: a database table cannot hold
two rows with the same primary key, and rows equal in ``(db, key)`` are copies.
Readers therefore keep one row per ``(db, key)``, which equals dropping exact
repeats but shuffles on two narrow columns instead of whole rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CENTRAL = "central"

_AUDIT = "creator bigint, date_created timestamp_ntz, changed_by bigint, date_changed timestamp_ntz"
_VOID = "voided int, voided_by bigint, date_voided timestamp_ntz, void_reason string"
_RETIRE = "retired int, retired_by bigint, date_retired timestamp_ntz, retire_reason string"

# Declared column names and types of the stacked tables, in file order.
SCHEMAS: dict[str, str] = {
    "facility": (
        "location_id bigint, name string, description string, city_village string, "
        "county_district string, parent_location bigint, retired int, uuid string, "
        "date_created timestamp_ntz"),
    "person": (
        "person_id bigint, db string, uuid string, gender string, birthdate date, "
        "birthdate_estimated int, dead int, death_date timestamp_ntz, cause_of_death bigint, "
        f"deathdate_estimated int, birthtime string, {_AUDIT}, {_VOID}, "
        "person_id2 bigint, origin_site string"),
    "person_name": (
        "person_name_id bigint, db string, person_id bigint, uuid string, preferred int, "
        "prefix string, given_name string, middle_name string, family_name string, "
        "family_name2 string, degree string, creator bigint, date_created timestamp_ntz, "
        f"{_VOID}"),
    "person_address": (
        "person_address_id bigint, db string, person_id bigint, uuid string, preferred int, "
        "address1 string, address2 string, address3 string, city_village string, "
        "county_district string, state_province string, postal_code string, country string, "
        "latitude string, longitude string, start_date timestamp_ntz, end_date timestamp_ntz, "
        f"{_AUDIT}, {_VOID}"),
    "user_account": (
        "user_id bigint, db string, person_id bigint, system_id string, username string, "
        "password string, salt string, secret_question string, secret_answer string, "
        f"activation_key string, email string, uuid string, {_AUDIT}, {_RETIRE}"),
    "provider": (
        "provider_id bigint, db string, person_id bigint, name string, identifier string, "
        f"uuid string, role_id bigint, speciality_id bigint, {_AUDIT}, {_RETIRE}"),
    "patient": f"patient_id bigint, db string, allergy_status string, {_AUDIT}, {_VOID}",
    "patient_program": (
        "patient_program_id bigint, db string, patient_id bigint, program_id bigint, "
        "date_enrolled timestamp_ntz, date_completed timestamp_ntz, location_id bigint, "
        f"outcome_concept_id bigint, uuid string, {_AUDIT}, {_VOID}"),
    "visit": (
        "visit_id bigint, db string, patient_id bigint, visit_type_id bigint, "
        "date_started timestamp_ntz, date_stopped timestamp_ntz, indication_concept_id bigint, "
        f"location_id bigint, uuid string, {_AUDIT}, {_VOID}"),
    "encounter": (
        "encounter_id bigint, db string, patient_id bigint, visit_id bigint, "
        "encounter_type bigint, location_id bigint, form_id bigint, "
        f"encounter_datetime timestamp_ntz, uuid string, {_AUDIT}, {_VOID}"),
    "care_order": (
        "order_id bigint, db string, patient_id bigint, encounter_id bigint, orderer bigint, "
        "previous_order_id bigint, order_group_id bigint, order_type_id bigint, "
        "concept_id bigint, instructions string, date_activated timestamp_ntz, "
        "auto_expire_date timestamp_ntz, date_stopped timestamp_ntz, order_reason bigint, "
        "urgency string, order_number string, order_action string, care_setting bigint, "
        "accession_number string, uuid string, creator bigint, date_created timestamp_ntz, "
        f"{_VOID}"),
    "obs": (
        "obs_id bigint, db string, person_id bigint, encounter_id bigint, order_id bigint, "
        "obs_group_id bigint, previous_version bigint, concept_id bigint, "
        "obs_datetime timestamp_ntz, location_id bigint, value_coded bigint, "
        "value_numeric double, value_datetime timestamp_ntz, value_text string, "
        "comments string, status string, interpretation string, uuid string, "
        f"creator bigint, date_created timestamp_ntz, {_VOID}"),
    "patient_identifier": (
        "patient_identifier_id bigint, db string, patient_id bigint, patient_program_id bigint, "
        "identifier string, identifier_type bigint, preferred int, location_id bigint, "
        f"uuid string, {_AUDIT}, {_VOID}"),
    "patient_appointment": (
        "patient_appointment_id bigint, db string, patient_id bigint, provider_id bigint, "
        "appointment_number string, start_date_time timestamp_ntz, end_date_time timestamp_ntz, "
        "appointment_service_id bigint, appointment_service_type_id bigint, status string, "
        "location_id bigint, appointment_kind string, comments string, "
        "related_appointment_id bigint, tele_health_video_link string, "
        "date_honored timestamp_ntz, priority string, date_appointment_scheduled timestamp_ntz, "
        f"uuid string, {_AUDIT}, {_VOID}"),
    "encounter_provider": (
        "encounter_provider_id bigint, db string, encounter_id bigint, provider_id bigint, "
        f"encounter_role_id bigint, uuid string, {_AUDIT}, {_VOID}"),
    "drug_order": (
        "order_id bigint, db string, drug_inventory_id bigint, dose double, as_needed int, "
        "dosing_type string, quantity double, as_needed_condition string, num_refills bigint, "
        "dosing_instructions string, duration bigint, duration_units bigint, "
        "quantity_units bigint, route bigint, dose_units bigint, frequency bigint, "
        "brand_name string, dispense_as_written int, drug_non_coded string"),
}

# Tables that hang on the others and merge after them.
LINKED_TABLES = ("patient_identifier", "patient_appointment", "encounter_provider", "drug_order")

# Primary key of each stacked table (within one database).
KEYS: dict[str, str] = {
    "facility": "location_id",
    "person": "person_id",
    "person_name": "person_name_id",
    "person_address": "person_address_id",
    "user_account": "user_id",
    "provider": "provider_id",
    "patient": "patient_id",
    "patient_program": "patient_program_id",
    "visit": "visit_id",
    "encounter": "encounter_id",
    "care_order": "order_id",
    "obs": "obs_id",
    "patient_identifier": "patient_identifier_id",
    "patient_appointment": "patient_appointment_id",
    "encounter_provider": "encounter_provider_id",
    "drug_order": "order_id",
}

# The tables of a site's monthly extract.
STACKED_TABLES = tuple(t for t in SCHEMAS if t != "facility" and t not in LINKED_TABLES)


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def columns_of(table: str, without_db: bool = True) -> list[str]:
    """Declared column names, in order (no session needed: the DDL is flat)."""
    names = [part.strip().split(" ")[0] for part in SCHEMAS[table].split(",")]
    return [n for n in names if not (without_db and n == "db")]


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


class StackedTables:
    """Reader of the stacked tables in one folder (one parquet dataset per table).

    ``derived`` maps table names to functions building that table from the
    others (for tables an extract does not carry); every other table is read
    from ``data_dir``.
    """

    def __init__(self, spark: SparkSession, data_dir: str,
                 derived: dict[str, Callable[[], DataFrame]] | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.derived = dict(derived or {})

    def raw(self, table: str) -> DataFrame:
        """All rows as stored, repeats included."""
        if table in self.derived:
            return self.derived[table]()
        return self.spark.read.parquet(table_path(self.data_dir, table))

    def all_rows(self, table: str) -> DataFrame:
        """One row per (db, key) of every database (exact repeats once for tables
        without a declared key)."""
        df = self.raw(table)
        if table not in KEYS:
            return df.distinct()
        if table == "facility":
            return df.dropDuplicates([KEYS[table]])
        return df.dropDuplicates(["db", KEYS[table]])

    def db_rows(self, table: str, db: str) -> DataFrame:
        """One row per key of one database, without the ``db`` column.

        The filter on ``db`` reaches the parquet scan, so a database partitioned
        layout reads only that database's files.
        """
        df = self.raw(table).filter(F.col("db") == F.lit(db)).drop("db")
        return df.dropDuplicates([KEYS[table]]) if table in KEYS else df.distinct()

    def site(self, table: str, site: str) -> DataFrame:
        return self.db_rows(table, site)

    def central(self, table: str) -> DataFrame:
        if table == "facility":
            return self.all_rows("facility")
        return self.db_rows(table, CENTRAL)

    def site_rows(self, table: str) -> DataFrame:
        """One row per (db, key) of every site database (central excluded)."""
        df = self.raw(table).filter(F.col("db") != F.lit(CENTRAL))
        return df.dropDuplicates(["db", KEYS[table]]) if table in KEYS else df.distinct()

    def sites(self, tables: Iterable[str] = ("person",)) -> DataFrame:
        """Distinct site codes found in the given tables, one column ``site``."""
        frames = [self.raw(t).select(F.col("db").alias("site")) for t in tables]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.filter(F.col("site") != F.lit(CENTRAL)).distinct()

    def site_codes(self, tables: Iterable[str] = ("person",)) -> list[str]:
        """Sorted site codes; a short list of names, the only thing collected."""
        return sorted(r["site"] for r in self.sites(tables).collect())


class DealtTables(StackedTables):
    """Stacked tables dealt once into one folder per database, each row kept once.

    Reading one database then reads its folder only, however many databases there are, and has no
    repeats to drop.
    """

    @classmethod
    def deal(cls, stacked: StackedTables, tables: Iterable[str], path: str) -> DealtTables:
        """Write ``tables`` of ``stacked`` to ``path``, with the shared ``facility`` list."""
        def write(table: str) -> None:
            rows = stacked.all_rows(table) if table == "facility" else cls._once(stacked, table, f"{path}/repeated")
            writer = rows.write.mode("overwrite")
            (writer if table == "facility" else writer.partitionBy("db")).parquet(table_path(path, table))

        # Small tables don't leave executors idle. Children come first: they are larger, and none is left alone at the end.
        with ThreadPoolExecutor(max_workers=4) as pool:
            list(pool.map(write, [*reversed(list(tables)), "facility"]))
        return cls(stacked.spark, path)

    @staticmethod
    def _once(stacked: StackedTables, table: str, path: str) -> DataFrame:
        """The rows of ``all_rows``, with only those shuffled and sorted whole that are repeated.

        The keys of repeated rows are written to ``path`` first: Spark then knows how few they are.
        """
        rows, keys = stacked.raw(table), ["db", KEYS[table]]
        (rows.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(F.count(F.lit(1)).alias("_n"))
         .filter(F.col("_n") > 1).drop("_n").write.mode("overwrite").parquet(table_path(path, table)))
        repeated = stacked.spark.read.parquet(table_path(path, table))
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        return (rows.join(repeated, same, "left_anti")
                .unionByName(rows.join(repeated, same, "left_semi").dropDuplicates(keys)))

    def raw(self, table: str) -> DataFrame:
        # Declared types: a database called 0001 is not the number 1.
        return self.spark.read.schema(schema_of(table)).parquet(table_path(self.data_dir, table))

    def all_rows(self, table: str) -> DataFrame:
        return self.raw(table)

    def db_rows(self, table: str, db: str) -> DataFrame:
        return self.raw(table).filter(F.col("db") == F.lit(db)).drop("db")
