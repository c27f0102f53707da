"""Site extract ingestion job."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from sitefold.session import new_run_dir
from sitefold.sources.ingest import INGESTED_TABLES, ingest_counts, ingest_table
from sitefold.sources.tables import StackedTables

DEFAULT_SITE = "f0001"


def ingest_site_extract(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE,
                        out_dir: str | None = None) -> DataFrame:
    """Validate one site's extract of the eleven tables and split it.

    Fails on a missing or mistyped column. Writes the kept rows as the site
    snapshot (``snapshot/<table>``) and the quarantined rows with their reason
    (``quarantine/<table>``); returns per-table counts.
    """
    stacked = StackedTables(spark, data_dir)
    out_dir = out_dir or new_run_dir(spark, f"ingest-{site}")
    parts = [ingest_table(stacked.raw(t), t, site) for t in INGESTED_TABLES]

    def write(p):
        p.kept.write.mode("overwrite").parquet(f"{out_dir}/snapshot/{p.name}")
        p.quarantined.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{p.name}")
        p.kept = spark.read.parquet(f"{out_dir}/snapshot/{p.name}")
        p.quarantined = spark.read.parquet(f"{out_dir}/quarantine/{p.name}")
        return p

    # Independent tables: a few writes at once keep the executors busy.
    with ThreadPoolExecutor(max_workers=4) as pool:
        written = list(pool.map(write, parts))
    return ingest_counts(written)
