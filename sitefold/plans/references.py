"""Which columns of the central database name rows of which tables.

Jobs that remove or replace central rows follow these references. Columns that name users
(``creator`` and the like), the origin columns of ``person`` and ``care_order.order_group_id`` are
left out: they are records of the past, not links.
"""

from __future__ import annotations

from typing import NamedTuple


class Reference(NamedTuple):
    table: str
    column: str
    parent: str
    required: bool = True  # a row can't be without the row that it names


# Parents come before the tables that name them; a patient has the id of its person.
REFERENCES = (
    Reference("person_name", "person_id", "person"),
    Reference("person_address", "person_id", "person"),
    Reference("user_account", "person_id", "person"),
    Reference("provider", "person_id", "person", required=False),
    Reference("patient", "patient_id", "person"),
    Reference("patient_program", "patient_id", "patient"),
    Reference("visit", "patient_id", "patient"),
    Reference("patient_identifier", "patient_id", "patient"),
    Reference("patient_identifier", "patient_program_id", "patient_program", required=False),
    Reference("patient_appointment", "patient_id", "patient"),
    Reference("patient_appointment", "provider_id", "provider", required=False),
    Reference("patient_appointment", "related_appointment_id", "patient_appointment", required=False),
    Reference("encounter", "patient_id", "patient"),
    Reference("encounter", "visit_id", "visit", required=False),
    Reference("encounter_provider", "encounter_id", "encounter"),
    Reference("encounter_provider", "provider_id", "provider", required=False),
    Reference("care_order", "patient_id", "patient"),
    Reference("care_order", "encounter_id", "encounter"),
    Reference("care_order", "orderer", "provider", required=False),
    Reference("care_order", "previous_order_id", "care_order", required=False),
    Reference("drug_order", "order_id", "care_order"),
    Reference("obs", "person_id", "patient"),
    Reference("obs", "encounter_id", "encounter", required=False),
    Reference("obs", "order_id", "care_order", required=False),
    Reference("obs", "obs_group_id", "obs", required=False),
    Reference("obs", "previous_version", "obs", required=False),
)

# Every central table but the shared dictionaries, parents first.
CENTRAL_TABLES = ("person", *dict.fromkeys(r.table for r in REFERENCES))


def references_of(table: str, required: bool) -> list[Reference]:
    return [r for r in REFERENCES if r.table == table and r.required == required]


def columns_naming(parent: str) -> dict[str, str]:
    """Tables that name rows of ``parent``, each with the column that does."""
    return {r.table: r.column for r in REFERENCES if r.parent == parent}
