"""Jobs exposing single merge building blocks on the stacked tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame: id allocation,
unique-key insertion, uuid and content re-keying flags, guarded remapping and
a crosswalk store partitioned by site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefold.jobs.merging import DEFAULT_SITE, run_merge
from sitefold.operators.crosswalk import read_store, replace_partitions
from sitefold.operators.keys import assign_ids as allocate
from sitefold.operators.remap import flag_present, keep_live, new_rows
from sitefold.plans.validate import person_maps
from sitefold.session import new_run_dir, work_root
from sitefold.sources.tables import CENTRAL, StackedTables


def assign_ids(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Dense, repeatable central ids for the site's observations not yet central.

    New ids run from the central maximum + 1 in source-id order, whatever the
    partitioning or file layout of the input.
    """
    st = StackedTables(spark, data_dir)
    central = st.central("obs")
    rows = new_rows(st.site("obs", site).select("obs_id", "uuid"), central, ["uuid"])
    work_root(spark)
    rows = rows.select(F.col("obs_id").alias("source_id")).checkpoint(eager=True)
    start = int(central.agg(F.max("obs_id").alias("m")).first()["m"] or 0)
    return allocate(rows, "source_id", "new_id", start)


def insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live persons of all sites that central does not hold, first row per uuid winning.

    The batch is ordered by site code, then person id. The first holder of each
    uuid is found with a ``min`` aggregation (map-side combined, so a uuid
    shared by a third of all rows costs one partial row per partition), not a
    window that would sort all holders of a uuid in one task. NULL uuids never
    collide.
    """
    st = StackedTables(spark, data_dir)
    batch = keep_live(st.site_rows("person"), "voided").select("db", "person_id", "uuid")
    batch = new_rows(batch, st.central("person"), ["uuid"])
    first = (batch.filter(F.col("uuid").isNotNull()).groupBy("uuid")
             .agg(F.min(F.struct("db", "person_id")).alias("_first"))
             .select(F.col("_first.db").alias("db"), F.col("_first.person_id").alias("person_id"),
                     "uuid"))
    return first.unionByName(batch.filter(F.col("uuid").isNull()))


def rekey_uuid_conflicts(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Live site persons, flagged when a central person already has their uuid."""
    st = StackedTables(spark, data_dir)
    persons = keep_live(st.site("person", site), "voided").select(
        F.col("person_id").alias("source_id"), "uuid")
    flagged = flag_present(persons, st.central("person").select("uuid"), "uuid", "uuid_clash")
    return flagged.select("source_id", "uuid_clash")


def rekey_content_duplicates(spark: SparkSession, data_dir: str,
                             site: str = DEFAULT_SITE) -> DataFrame:
    """Live addresses of merged persons, flagged for uuid clashes and repeated content.

    Content repeats compare address1, city_village and postal_code with the
    mapped person's central addresses from before the address merge, NULL
    equal to NULL.
    """
    with run_merge(spark, data_dir, site, until="person") as res:
        addresses = keep_live(StackedTables(spark, data_dir).site("person_address", site), "voided")
    central = res.central_before.tables["person_address"]
    xw = res.crosswalks["person"].select(F.col("source_id").alias("_s"), "target_id")
    rows = addresses.join(xw, F.col("person_id") == F.col("_s"))
    rows = flag_present(rows, central.select("uuid"), "uuid", "uuid_clash")
    content = ("address1", "city_village", "postal_code")
    held = (central.select(F.col("person_id").alias("_o"),
                           *[F.col(c).alias(f"_c_{c}") for c in content])
            .distinct().withColumn("_dup", F.lit(True)))
    cond = F.col("target_id") == F.col("_o")
    for c in content:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_c_{c}"))
    return (rows.join(held, cond, "left")
            .groupBy(F.col("person_address_id").alias("source_id"))
            .agg(F.max("uuid_clash").alias("uuid_clash"),
                 F.max(F.coalesce("_dup", F.lit(False))).alias("content_duplicate")))


def remap_guarded(spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE) -> DataFrame:
    """Site orders whose orderer is a site provider, with the orderer's central id or NULL."""
    with run_merge(spark, data_dir, site, until="provider") as res:
        stacked = StackedTables(spark, data_dir)
    providers = stacked.site("provider", site).select(F.col("provider_id").alias("_pk"))
    xw = res.crosswalks["provider"].select(F.col("source_id").alias("_s"),
                                           F.col("target_id").alias("orderer_target"))
    orders = (stacked.site("care_order", site).select("order_id", "orderer")
              .join(providers, F.col("orderer") == F.col("_pk"), "left_semi"))
    return (orders.join(xw, F.col("orderer") == F.col("_s"), "left")
            .select(F.col("order_id").alias("source_id"), "orderer_target"))


def replace_crosswalk_partition(spark: SparkSession, data_dir: str,
                                rebuild_site: str = DEFAULT_SITE,
                                store: str | None = None) -> DataFrame:
    """Person crosswalks of every site in one store partitioned by site.

    Writes every site's map, then rebuilds one site's partition from the same
    input; dynamic partition overwrite leaves the other partitions untouched.
    """
    st = StackedTables(spark, data_dir)
    store = store or f"{new_run_dir(spark, 'crosswalk-store')}/person"

    def maps(site: str | None) -> DataFrame:
        m = person_maps(st, site)
        uuids = (st.raw("person").filter(F.col("db") != F.lit(CENTRAL))
                 .select(F.col("db").alias("_db"), F.col("person_id").alias("_pid"),
                         F.col("uuid").alias("source_uuid"))
                 .dropDuplicates(["_db", "_pid"]))
        return (m.join(uuids, (F.col("site") == F.col("_db")) & (F.col("source_id") == F.col("_pid")))
                .select("source_id", "target_id", "source_uuid", "site"))

    replace_partitions(maps(None), store)
    replace_partitions(maps(rebuild_site), store, value=rebuild_site)
    return read_store(spark, store).select("site", "source_id", "target_id", "source_uuid")
