"""A stored list of central uuids and ids, which each merge extends by the rows that it brings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefold.sources.growing import GrowingTable
from sitefold.sources.tables import KEYS

# Tables whose rows are recognised in central by uuid alone.
LISTED_TABLES = ("provider", "patient_program", "visit", "encounter", "care_order", "obs")


class CentralUuids:
    """Two narrow columns per table, so that finding known uuids needs no pass over central's wide rows.

    Add a merge's rows only once its run is complete: then every entry has its central row. A run that
    stopped before that is repeated, and offers the same rows under the same name.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.lists = {t: GrowingTable(spark, f"{path.rstrip('/')}/{t}") for t in LISTED_TABLES}

    def extend(self, rows: Mapping[str, DataFrame], increment: str) -> None:
        """Add the uuids of new central ``rows``, each with its highest id."""
        for table, stored in self.lists.items():
            stored.append(rows[table].groupBy("uuid").agg(F.max(KEYS[table]).alias(KEYS[table])), increment)

    def start(self, central: Mapping[str, DataFrame]) -> None:
        """List the rows that central has before the first merge, unless that is done."""
        self.extend(central, "start")

    def known(self, without: str | None = None) -> dict[str, DataFrame]:
        """Per table: uuid and key of all listed rows, or of those listed before the increment ``without``."""
        names = {t: stored.increments() for t, stored in self.lists.items()}
        return {t: stored.read(names[t].index(without) if without in names[t] else None)
                for t, stored in self.lists.items()}
