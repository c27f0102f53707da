"""sitefold: consolidate many site databases into one central database on Spark.

The library merges related tables from clinic (site) databases into a central
copy whose integer keys overlap the sites' keys. It skips rows that are already
present, allocates dense repeatable surrogate keys, records old-to-new key
crosswalks, rewrites foreign keys and self-references, backfills defaults, and
reconciles every site against the central database.

Layout:

- ``sources``    reading stacked extracts, declared schemas, snapshots on disk
- ``functions``  column expressions (normalised strings, derived uuids, rates)
- ``operators``  reusable DataFrame -> DataFrame building blocks
- ``plans``      declarative table specs and the merge / validation plans
- ``streaming``  Structured Streaming variants of the merge and the checks
- ``jobs``       ready-made jobs taking ``(spark, data_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
