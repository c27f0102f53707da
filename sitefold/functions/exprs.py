"""Scalar column expressions, all built from Spark built-ins (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the reconciliation status column.
STATUS_MATCH = "✓ Match"
STATUS_EXTRA = "⚠ Extra in destination"
STATUS_MISSING = "✗ Missing in destination"
STATUS_NO_DEST = "❗ No matching records in destination"

# System ids of the two accounts every database ships with; they are never merged.
BUILTIN_ACCOUNTS = ("admin", "daemon")


def normalised(col: Column | str) -> Column:
    """String as a case-insensitive, trailing-space-insensitive database collation sees it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def is_builtin_account(system_id: Column | str) -> Column:
    """True for the built-in accounts (NULL when the system id is NULL)."""
    return normalised(system_id).isin(*BUILTIN_ACCOUNTS)


def derived_uuid(site: str, table: str, source_uuid: Column | str) -> Column:
    """Replacement uuid for a row whose uuid is already taken centrally.

    It is the md5 of site, table and source uuid, laid out 8-4-4-4-12, so every
    run (and every retry of a task) derives the same value.
    """
    src = F.col(source_uuid) if isinstance(source_uuid, str) else source_uuid
    h = F.md5(F.concat_ws("|", F.lit(site), F.lit(table), src))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def derived_uuid_by_column(site: Column | str, table: str, source_uuid: Column | str) -> Column:
    """``derived_uuid`` with the site taken from a column (multi-site plans)."""
    s = F.col(site) if isinstance(site, str) else site
    src = F.col(source_uuid) if isinstance(source_uuid, str) else source_uuid
    h = F.md5(F.concat_ws("|", s, F.lit(table), src))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def discrepancy_status(discrepancy: Column | str, dest_count: Column | str) -> Column:
    """Status label of a reconciliation row."""
    d = F.col(discrepancy) if isinstance(discrepancy, str) else discrepancy
    dest = F.col(dest_count) if isinstance(dest_count, str) else dest_count
    return (F.when(d == 0, F.lit(STATUS_MATCH))
            .when(d > 0, F.lit(STATUS_EXTRA))
            .when(d < 0, F.lit(STATUS_MISSING))
            .when(dest.isNull(), F.lit(STATUS_NO_DEST)))


def percent_text(numerator: str, denominator: str) -> Column:
    """100 * numerator / denominator, rounded half up, as text with two decimals and '%'.

    Integer arithmetic in basis points keeps the digits exact ('14.38%',
    '100.00%'); a zero denominator gives '0%'. Inputs are names of
    non-negative count columns.
    """
    basis_points = f"((`{numerator}` * 20000 + `{denominator}`) div nullif(`{denominator}` * 2, 0))"
    text = F.expr(
        f"concat(cast({basis_points} div 100 as string), '.', "
        f"lpad(cast({basis_points} % 100 as string), 2, '0'), '%')")
    return F.when(F.col(denominator) == 0, F.lit("0%")).otherwise(text)


def keyed_note(prefix: str, key: Column | str) -> Column:
    """'<prefix><key>' in decimal; NULL when the key is NULL, like SQL CONCAT."""
    k = F.col(key) if isinstance(key, str) else key
    return F.concat(F.lit(prefix), k.cast("string"))
