"""Declarative merge specs: one ``TableSpec`` per table says how its rows merge.

The merge engine (``sitefold.plans.merge``) knows nothing about clinics; it
reads these specs. ``CLINICAL`` is the bundled profile for the eleven carried
tables of a clinical records schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# How a foreign key is rewritten.
REQUIRED = "required"   # NULL or unmapped key drops the row
OPTIONAL = "optional"   # unmapped key becomes NULL, row stays
GUARDED = "guarded"     # drop if the parent is absent at the site, NULL if not merged
NATURAL = "natural"     # no stored crosswalk: site id -> parent uuid -> central id (required)

# How rows already central are recognised (and skipped).
SKIP_UUID = "uuid"              # a central row has the same uuid
SKIP_ORIGIN = "origin"          # a central row carries this site and source id
SKIP_OWNER_UUID = "owner_uuid"  # the mapped owner already has the uuid or its derived uuid
SKIP_KEY = "key"                # the remapped key already exists centrally
SKIP_COLUMNS = "columns"        # the remapped composite key already exists centrally


@dataclass(frozen=True)
class ForeignKey:
    column: str
    crosswalk: str                  # name of the crosswalk used to rewrite it
    mode: str = REQUIRED
    parent_table: str | None = None  # site parent table (GUARDED)
    parent_key: str | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str | None
    columns: tuple[str, ...] | None        # central columns in output order (None: the site's)
    live_flag: str | None = None           # 'voided' / 'retired': keep rows where it is 0
    exclude: tuple[tuple[str, tuple[str, ...]], ...] = ()  # (column, normalised values)
    foreign_keys: tuple[ForeignKey, ...] = ()
    skip: str = SKIP_UUID
    key_from: str | None = None            # the key is this remapped foreign key (subtypes)
    rekey_uuid: bool = False               # clashing uuids get a derived uuid
    content_columns: tuple[str, ...] = ()  # owner + columns whose repeat triggers a derived uuid
    owner: str | None = None               # owner column for SKIP_OWNER_UUID
    self_refs: tuple[str, ...] = ()        # pointers into the same table, relinked
    blank: tuple[str, ...] = ()            # columns set to NULL
    defaults: tuple[tuple[str, object], ...] = ()
    creator_from_tracking: bool = False    # creator mapped through account tracking
    stamp_origin: tuple[str, str] | None = None  # (source id column, site column)
    crosswalk: str | None = None           # name of the crosswalk this table produces
    crosswalk_status: str | None = None
    location_backfill: bool = False
    allocate: bool = True                  # give new rows ids above the central maximum
    skip_columns: tuple[str, ...] = ()     # composite key for SKIP_COLUMNS
    first_per: tuple[str, ...] = ()        # unique key kept once within the batch (first wins)
    relink_together: bool = False          # when one pointer is set, rewrite them all
    extra: dict = field(default_factory=dict, hash=False, compare=False)


_AUDIT = ("creator", "date_created", "changed_by", "date_changed")
_VOID = ("voided", "voided_by", "date_voided", "void_reason")
_RETIRE = ("retired", "retired_by", "date_retired", "retire_reason")
_CREATOR_1 = (("creator", 1),)

PERSON = TableSpec(
    name="person", key="person_id",
    columns=("person_id", "person_id2", "origin_site", "uuid", "gender", "birthdate",
             "birthdate_estimated", "dead", "death_date", "cause_of_death",
             "deathdate_estimated", "birthtime") + _AUDIT + _VOID,
    live_flag="voided", skip=SKIP_ORIGIN, rekey_uuid=True,
    stamp_origin=("person_id2", "origin_site"), crosswalk="person")

USER_ACCOUNT = TableSpec(
    name="user_account", key="user_id",
    columns=("user_id", "person_id", "system_id", "username", "password", "salt",
             "secret_question", "secret_answer", "activation_key", "email", "uuid")
    + _AUDIT + _RETIRE,
    live_flag="retired", exclude=(("system_id", ("admin", "daemon")),),
    foreign_keys=(ForeignKey("person_id", "person"),),
    skip=SKIP_UUID, crosswalk="user_tracking")

PROVIDER = TableSpec(
    name="provider", key="provider_id",
    columns=("provider_id", "person_id", "name", "identifier", "uuid", "role_id",
             "speciality_id") + _AUDIT + _RETIRE,
    live_flag="retired", foreign_keys=(ForeignKey("person_id", "person", OPTIONAL),),
    defaults=_CREATOR_1, crosswalk="provider", crosswalk_status="merged_by_uuid")

PATIENT = TableSpec(
    name="patient", key="patient_id",
    columns=("patient_id", "allergy_status") + _AUDIT + _VOID,
    live_flag="voided", foreign_keys=(ForeignKey("patient_id", "person"),),
    skip=SKIP_KEY, key_from="patient_id", allocate=False, creator_from_tracking=True,
    crosswalk="patient")

PATIENT_PROGRAM = TableSpec(
    name="patient_program", key="patient_program_id",
    columns=("patient_program_id", "patient_id", "program_id", "date_enrolled",
             "date_completed", "location_id", "outcome_concept_id", "uuid") + _AUDIT + _VOID,
    foreign_keys=(ForeignKey("patient_id", "patient"),),
    defaults=_CREATOR_1, crosswalk="patient_program", crosswalk_status="merged_by_uuid",
    location_backfill=True)

PERSON_NAME = TableSpec(
    name="person_name", key="person_name_id",
    columns=("person_name_id", "person_id", "uuid", "preferred", "prefix", "given_name",
             "middle_name", "family_name", "family_name2", "degree", "creator",
             "date_created") + _VOID,
    live_flag="voided", foreign_keys=(ForeignKey("person_id", "person"),),
    skip=SKIP_OWNER_UUID, owner="person_id", rekey_uuid=True)

PERSON_ADDRESS = TableSpec(
    name="person_address", key="person_address_id",
    columns=("person_address_id", "person_id", "uuid", "preferred", "address1", "address2",
             "address3", "city_village", "county_district", "state_province", "postal_code",
             "country", "latitude", "longitude", "start_date", "end_date") + _AUDIT + _VOID,
    live_flag="voided", foreign_keys=(ForeignKey("person_id", "person"),),
    skip=SKIP_OWNER_UUID, owner="person_id", rekey_uuid=True,
    content_columns=("address1", "city_village", "postal_code"))

VISIT = TableSpec(
    name="visit", key="visit_id",
    columns=("visit_id", "patient_id", "visit_type_id", "date_started", "date_stopped",
             "indication_concept_id", "location_id", "uuid") + _AUDIT + _VOID,
    foreign_keys=(ForeignKey("patient_id", "patient"),),
    defaults=_CREATOR_1, crosswalk="visit", crosswalk_status="migrated_by_uuid",
    location_backfill=True)

ENCOUNTER = TableSpec(
    name="encounter", key="encounter_id",
    columns=("encounter_id", "patient_id", "visit_id", "encounter_type", "location_id",
             "form_id", "encounter_datetime", "uuid") + _AUDIT + _VOID,
    foreign_keys=(ForeignKey("patient_id", "patient"),
                  ForeignKey("visit_id", "visit", OPTIONAL)),
    defaults=_CREATOR_1, crosswalk="encounter", crosswalk_status="migrated_by_uuid",
    location_backfill=True)

CARE_ORDER = TableSpec(
    name="care_order", key="order_id",
    columns=("order_id", "patient_id", "encounter_id", "orderer", "previous_order_id",
             "order_group_id", "order_type_id", "concept_id", "instructions",
             "date_activated", "auto_expire_date", "date_stopped", "order_reason", "urgency",
             "order_number", "order_action", "care_setting", "accession_number", "uuid",
             "creator", "date_created") + _VOID,
    foreign_keys=(ForeignKey("patient_id", "patient"),
                  ForeignKey("encounter_id", "encounter"),
                  ForeignKey("orderer", "provider", OPTIONAL)),
    blank=("order_group_id",), self_refs=("previous_order_id",),
    defaults=_CREATOR_1, crosswalk="care_order", crosswalk_status="migrated_by_uuid")

OBS = TableSpec(
    name="obs", key="obs_id",
    columns=("obs_id", "person_id", "encounter_id", "order_id", "obs_group_id",
             "previous_version", "concept_id", "obs_datetime", "location_id", "value_coded",
             "value_numeric", "value_datetime", "value_text", "comments", "status",
             "interpretation", "uuid", "creator", "date_created") + _VOID,
    foreign_keys=(ForeignKey("person_id", "patient"),
                  ForeignKey("encounter_id", "encounter", OPTIONAL),
                  ForeignKey("order_id", "care_order", OPTIONAL)),
    self_refs=("obs_group_id", "previous_version"),
    defaults=_CREATOR_1, crosswalk="obs", crosswalk_status="migrated_by_uuid",
    location_backfill=True)

# Merge order of the carried tables: parents before children.
CLINICAL: tuple[TableSpec, ...] = (
    PERSON, USER_ACCOUNT, PROVIDER, PATIENT, PATIENT_PROGRAM, PERSON_NAME, PERSON_ADDRESS,
    VISIT, ENCOUNTER, CARE_ORDER, OBS,
)

SPECS: dict[str, TableSpec] = {s.name: s for s in CLINICAL}

# The other tables of the schema. Their columns are taken from the site table as
# it is; the specs state only keys, foreign keys and rules.
USER_ROLE = TableSpec(
    name="user_role", key=None, columns=("user_id", "role"),
    foreign_keys=(ForeignKey("user_id", "user_tracking"),),
    skip=SKIP_COLUMNS, skip_columns=("user_id", "role"), first_per=("user_id", "role"),
    allocate=False)

PROVIDER_ATTRIBUTE = TableSpec(
    name="provider_attribute", key="provider_attribute_id", columns=None,
    live_flag="voided", foreign_keys=(ForeignKey("provider_id", "provider"),),
    first_per=("uuid",), defaults=_CREATOR_1)

PATIENT_IDENTIFIER = TableSpec(
    name="patient_identifier", key="patient_identifier_id", columns=None,
    foreign_keys=(ForeignKey("patient_id", "patient"),
                  ForeignKey("patient_program_id", "patient_program", OPTIONAL)),
    defaults=_CREATOR_1, crosswalk="patient_identifier", crosswalk_status="merged_by_uuid",
    location_backfill=True)

PATIENT_APPOINTMENT = TableSpec(
    name="patient_appointment", key="patient_appointment_id", columns=None,
    foreign_keys=(ForeignKey("patient_id", "patient"),
                  ForeignKey("provider_id", "provider", OPTIONAL)),
    blank=("date_honored",), self_refs=("related_appointment_id",),
    defaults=_CREATOR_1, crosswalk="patient_appointment", crosswalk_status="migrated_by_uuid")

APPOINTMENT_PROVIDER = TableSpec(
    name="appointment_provider", key="patient_appointment_provider_id", columns=None,
    foreign_keys=(ForeignKey("patient_appointment_id", "patient_appointment"),
                  ForeignKey("provider_id", "provider", GUARDED, "provider", "provider_id")),
    defaults=_CREATOR_1)

APPOINTMENT_AUDIT = TableSpec(
    name="appointment_audit", key="patient_appointment_audit_id", columns=None,
    foreign_keys=(ForeignKey("appointment_id", "patient_appointment"),), defaults=_CREATOR_1)

VISIT_ATTRIBUTE = TableSpec(
    name="visit_attribute", key="visit_attribute_id", columns=None,
    foreign_keys=(ForeignKey("visit_id", "visit"),), defaults=_CREATOR_1)

ENCOUNTER_PROVIDER = TableSpec(
    name="encounter_provider", key="encounter_provider_id", columns=None,
    foreign_keys=(ForeignKey("encounter_id", "encounter"),
                  ForeignKey("provider_id", "provider", GUARDED, "provider", "provider_id")),
    defaults=_CREATOR_1)

DRUG_ORDER = TableSpec(
    name="drug_order", key="order_id", columns=None,
    foreign_keys=(ForeignKey("order_id", "care_order"),),
    skip=SKIP_KEY, key_from="order_id", allocate=False)

ORDER_GROUP = TableSpec(
    name="order_group", key="order_group_id", columns=None,
    foreign_keys=(ForeignKey("patient_id", "patient"), ForeignKey("encounter_id", "encounter")),
    self_refs=("parent_order_group", "previous_order_group"), relink_together=True,
    defaults=_CREATOR_1, crosswalk="order_group", crosswalk_status="MIGRATED")

RELATIONSHIP = TableSpec(
    name="relationship", key="relationship_id", columns=None,
    foreign_keys=(ForeignKey("person_a", "patient"), ForeignKey("person_b", "patient")),
    defaults=_CREATOR_1, crosswalk="relationship", crosswalk_status="migrated_by_uuid")

PATIENT_CONTACT = TableSpec(
    name="patient_contact", key="id", columns=None,
    foreign_keys=(ForeignKey("patient_related_to", "patient"),
                  ForeignKey("patient_id", "patient", OPTIONAL),
                  ForeignKey("obs_group_id", "obs", OPTIONAL)),
    crosswalk="patient_contact", crosswalk_status="migrated_by_uuid")

CLIENT_TRACE = TableSpec(
    name="client_trace", key="id", columns=None,
    foreign_keys=(ForeignKey("client_id", "patient_contact"),))

RISK_SCORE = TableSpec(
    name="patient_risk_score", key="id", columns=None,
    foreign_keys=(ForeignKey("patient_id", "patient"),),
    skip=SKIP_COLUMNS, skip_columns=("source_system_uuid", "patient_id"), defaults=_CREATOR_1)

LAB_MANIFEST = TableSpec(name="lab_manifest", key="id", columns=None, defaults=_CREATOR_1)

LAB_MANIFEST_ORDER = TableSpec(
    name="lab_manifest_order", key="id", columns=None,
    foreign_keys=(ForeignKey("manifest_id", "lab_manifest", NATURAL, "lab_manifest", "id"),
                  ForeignKey("order_id", "care_order", GUARDED, "care_order", "order_id")))

# Tables that finish a site merge: they hang on the carried ones.
LINKED: tuple[TableSpec, ...] = (
    PATIENT_IDENTIFIER, PATIENT_APPOINTMENT, ENCOUNTER_PROVIDER, DRUG_ORDER,
)

# The rest of the schema, merged last.
REMAINING: tuple[TableSpec, ...] = (
    USER_ROLE, PROVIDER_ATTRIBUTE, APPOINTMENT_PROVIDER, APPOINTMENT_AUDIT, VISIT_ATTRIBUTE,
    ORDER_GROUP, RELATIONSHIP, PATIENT_CONTACT, CLIENT_TRACE, RISK_SCORE, LAB_MANIFEST,
    LAB_MANIFEST_ORDER,
)

# Every table, parents first: the carried eleven plus the rest of the schema.
EXTENDED: tuple[TableSpec, ...] = (
    PERSON, USER_ACCOUNT, USER_ROLE, PROVIDER, PROVIDER_ATTRIBUTE, PATIENT, PATIENT_PROGRAM,
    PATIENT_IDENTIFIER, PATIENT_APPOINTMENT, APPOINTMENT_PROVIDER, APPOINTMENT_AUDIT,
    PERSON_NAME, PERSON_ADDRESS, VISIT, VISIT_ATTRIBUTE, ENCOUNTER, ENCOUNTER_PROVIDER,
    CARE_ORDER, DRUG_ORDER, ORDER_GROUP, OBS, RELATIONSHIP, PATIENT_CONTACT, CLIENT_TRACE,
    RISK_SCORE, LAB_MANIFEST, LAB_MANIFEST_ORDER,
)

SPECS_EXTENDED: dict[str, TableSpec] = {s.name: s for s in EXTENDED}

# Name of the clinic that NULL locations are backfilled with.
DEFAULT_LOCATION_NAME = "Riverbend Sub-County Clinic"
