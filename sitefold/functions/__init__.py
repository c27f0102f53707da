"""Column expressions shared by the operators and plans."""

from sitefold.functions.exprs import (
    derived_uuid,
    discrepancy_status,
    is_builtin_account,
    keyed_note,
    normalised,
    percent_text,
)

__all__ = [
    "derived_uuid",
    "discrepancy_status",
    "is_builtin_account",
    "keyed_note",
    "normalised",
    "percent_text",
]
