"""Plain SQL statements of what some jobs return, used to test the jobs.

Each statement runs on DuckDB (or any engine with the same dialect) over views
named like the stacked tables, for site ``f0001`` and the default parameters.
The per-check statements live in ``sql/<job>.sql``; the reports built on top
of them are composed here.
"""

from __future__ import annotations

from pathlib import Path

from sitefold.jobs import linked_sql, merge_sql

SQL_DIR = Path(__file__).with_name("sql")

CHECKS = ("check_person", "check_patient", "check_visit", "check_encounter", "check_obs",
          "check_orders", "check_patient_program")


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> dict[str, str]:
    """Every statement by job name."""
    out = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    out.update(composed())
    out.update(merge_sql.statements())
    out.update(linked_sql.statements())
    return out


def _detail() -> str:
    return "\nUNION ALL\n".join(f"SELECT * FROM ({load(c)})" for c in CHECKS)


def composed() -> dict[str, str]:
    detail = _detail()
    status = ("CASE WHEN discrepancy = 0 THEN '✓ Match' "
              "WHEN discrepancy > 0 THEN '⚠ Extra in destination' "
              "WHEN discrepancy < 0 THEN '✗ Missing in destination' "
              "WHEN dest_count IS NULL THEN '❗ No matching records in destination' END")
    summary = (f"SELECT table_name, CAST(sum(source_count) AS BIGINT) AS total_source, "
               f"CAST(sum(dest_count) AS BIGINT) AS total_dest, "
               f"CAST(sum(discrepancy) AS BIGINT) AS total_discrepancy, "
               f"CAST(count(*) AS BIGINT) AS discrepancy_cases "
               f"FROM ({detail}) GROUP BY table_name")
    rate = ("CASE WHEN total_source = 0 THEN '0%' ELSE "
            "CAST((total_dest * 20000 + total_source) // (2 * total_source) // 100 AS VARCHAR) "
            "|| '.' || lpad(CAST(((total_dest * 20000 + total_source) // (2 * total_source)) % 100 "
            "AS VARCHAR), 2, '0') || '%' END")
    return {
        "validate_merge": (f"SELECT *, {status} AS status FROM ({detail}) "
                           "ORDER BY table_name, grouping_column NULLS FIRST, notes"),
        "discrepancy_summary": f"SELECT * FROM ({summary}) ORDER BY table_name",
        "migration_rate": (f"SELECT *, {rate} AS migration_rate FROM ({summary}) "
                           "ORDER BY table_name"),
    }
