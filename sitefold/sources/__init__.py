"""Sources and sinks: stacked extracts, snapshots and crosswalk stores."""

from sitefold.sources.tables import (
    CENTRAL,
    KEYS,
    SCHEMAS,
    STACKED_TABLES,
    StackedTables,
    columns_of,
    schema_of,
)

__all__ = [
    "CENTRAL",
    "KEYS",
    "SCHEMAS",
    "STACKED_TABLES",
    "StackedTables",
    "columns_of",
    "schema_of",
]
