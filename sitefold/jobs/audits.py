"""Audits of the stacked databases: each takes ``(spark, data_dir)`` and returns a DataFrame.

They look across all databases at once (referential closure of the central
database, uuids shared between databases, rows still pending per site, late
entries, identity clusters, replacement chains) without merging anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitefold.operators.graph import connected_components, follow_pointers
from sitefold.session import work_root
from sitefold.sources.tables import CENTRAL, KEYS, StackedTables

# Foreign keys of the central database: (table, column, parent table, parent key).
FOREIGN_KEYS = (
    ("person_name", "person_id", "person", "person_id"),
    ("person_address", "person_id", "person", "person_id"),
    ("user_account", "person_id", "person", "person_id"),
    ("provider", "person_id", "person", "person_id"),
    ("patient", "patient_id", "person", "person_id"),
    ("obs", "person_id", "person", "person_id"),
    ("patient_program", "patient_id", "patient", "patient_id"),
    ("visit", "patient_id", "patient", "patient_id"),
    ("encounter", "patient_id", "patient", "patient_id"),
    ("care_order", "patient_id", "patient", "patient_id"),
    ("encounter", "visit_id", "visit", "visit_id"),
    ("care_order", "encounter_id", "encounter", "encounter_id"),
    ("obs", "encounter_id", "encounter", "encounter_id"),
    ("care_order", "orderer", "provider", "provider_id"),
    ("care_order", "previous_order_id", "care_order", "order_id"),
    ("obs", "order_id", "care_order", "order_id"),
    ("obs", "obs_group_id", "obs", "obs_id"),
    ("obs", "previous_version", "obs", "obs_id"),
    ("patient_program", "location_id", "facility", "location_id"),
    ("visit", "location_id", "facility", "location_id"),
    ("encounter", "location_id", "facility", "location_id"),
    ("obs", "location_id", "facility", "location_id"),
)

UUID_TABLES = ("person", "person_name", "person_address", "user_account", "provider",
               "patient_program", "visit", "encounter", "care_order", "obs")

PENDING_TABLES = ("provider", "patient_program", "visit", "encounter", "care_order", "obs")

LATE_TABLES = ("visit", "encounter", "obs")


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per foreign key: central rows whose non-NULL value names no central parent row."""
    st = StackedTables(spark, data_dir)

    def central(table: str) -> DataFrame:
        raw = st.raw(table)
        return raw if table == "facility" else raw.filter(F.col("db") == F.lit(CENTRAL))

    parts = []
    for i, (table, column, parent, parent_key) in enumerate(FOREIGN_KEYS):
        # Repeated rows share their key, so counting distinct keys after the
        # anti join equals counting distinct rows, without de-duplicating first.
        child = central(table).select(KEYS[table], column).filter(F.col(column).isNotNull())
        keys = central(parent).select(F.col(parent_key).alias("_pk")).distinct()
        orphans = child.join(keys, F.col(column) == F.col("_pk"), "left_anti")
        parts.append(orphans.agg(F.countDistinct(KEYS[table]).cast("long").alias("orphan_rows"))
                     .select(F.lit(i).alias("_o"), F.lit(table).alias("table_name"),
                             F.lit(column).alias("column_name"), "orphan_rows"))
    return reduce(DataFrame.unionByName, parts).orderBy("_o").drop("_o")


def shared_uuids(spark: SparkSession, data_dir: str) -> DataFrame:
    """uuids held by rows of more than one database, per table."""
    st = StackedTables(spark, data_dir)
    parts = []
    for table in UUID_TABLES:
        held = (st.raw(table).select("db", "uuid").filter(F.col("uuid").isNotNull()).distinct()
                .groupBy("uuid")
                .agg(F.count(F.lit(1)).alias("db_count"),
                     F.max((F.col("db") == F.lit(CENTRAL)).cast("int")).alias("_c"))
                .filter(F.col("db_count") > 1))
        parts.append(held.select(F.lit(table).alias("table_name"), "uuid",
                                 F.col("db_count").cast("long"),
                                 (F.col("_c") == 1).alias("central_holds")))
    return reduce(DataFrame.unionByName, parts)


def _site_list(st: StackedTables, tables) -> DataFrame:
    return st.sites(tables)


def pending_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and table: its rows, and those whose uuid no central row has yet."""
    st = StackedTables(spark, data_dir)
    sites = _site_list(st, PENDING_TABLES)
    parts = []
    for table in PENDING_TABLES:
        key = KEYS[table]
        rows = st.raw(table).filter(F.col("db") != F.lit(CENTRAL)).select("db", key, "uuid")
        central = (st.raw(table).filter(F.col("db") == F.lit(CENTRAL))
                   .select(F.col("uuid").alias("_u")).distinct().withColumn("_hit", F.lit(1)))
        # repeated rows share their key: distinct keys count distinct rows
        counted = (rows.join(central, F.col("uuid") == F.col("_u"), "left")
                   .groupBy("db").agg(
                       F.countDistinct(key).alias("site_rows"),
                       F.countDistinct(F.when(F.col("_hit").isNull(), F.col(key)))
                       .alias("pending_rows")))
        parts.append(sites.join(counted, sites["site"] == counted["db"], "left")
                     .select("site", F.lit(table).alias("table_name"),
                             F.coalesce("site_rows", F.lit(0)).cast("long").alias("site_rows"),
                             F.coalesce("pending_rows", F.lit(0)).cast("long")
                             .alias("pending_rows")))
    return reduce(DataFrame.unionByName, parts)


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site rows created before the site's last merge that never reached central.

    A site's watermark is the latest ``date_created`` among central persons
    merged from it.
    """
    st = StackedTables(spark, data_dir)
    sites = _site_list(st, ("person",) + LATE_TABLES)
    marks = (st.raw("person").filter((F.col("db") == F.lit(CENTRAL))
                                     & F.col("origin_site").isNotNull())
             .groupBy("origin_site").agg(F.max("date_created").alias("watermark")))
    sites = sites.join(marks, sites["site"] == marks["origin_site"], "left").select(
        "site", "watermark")
    parts = []
    for table in LATE_TABLES:
        central = (st.raw(table).filter(F.col("db") == F.lit(CENTRAL))
                   .select(F.col("uuid").alias("_u")).distinct())
        key = KEYS[table]
        rows = (st.raw(table).filter(F.col("db") != F.lit(CENTRAL))
                .select("db", key, "uuid", "date_created"))
        # repeated rows share their key: distinct keys count distinct rows
        late = (rows.join(marks, rows["db"] == marks["origin_site"])
                .filter(F.col("date_created") <= F.col("watermark"))
                .join(central, F.col("uuid") == F.col("_u"), "left_anti")
                .groupBy("db").agg(F.countDistinct(key).alias("late_rows")))
        parts.append(sites.join(late, sites["site"] == late["db"], "left")
                     .select("site", F.lit(table).alias("table_name"), "watermark",
                             F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows")))
    return reduce(DataFrame.unionByName, parts)


def infer_origin_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Central persons merged without a site code, with the one site matching id and uuid."""
    st = StackedTables(spark, data_dir)
    orphans = (st.central("person")
               .filter(F.col("person_id2").isNotNull() & F.col("origin_site").isNull())
               .select("person_id", "person_id2", "uuid"))
    candidates = st.site_rows("person").select(
        F.col("db").alias("_db"), F.col("person_id").alias("_pid"), F.col("uuid").alias("_u"))
    matched = orphans.join(candidates, (F.col("person_id2") == F.col("_pid"))
                           & (F.col("uuid") == F.col("_u")), "left")
    return (matched.groupBy("person_id", "person_id2")
            .agg(F.countDistinct("_db").cast("long").alias("candidates"),
                 F.min("_db").alias("_one"))
            .select("person_id", "person_id2", "candidates",
                    F.when(F.col("candidates") == 1, F.col("_one")).alias("inferred_site")))


def approx_persons_with_obs(spark: SparkSession, data_dir: str,
                            relative_error: float = 0.005) -> DataFrame:
    """Estimated distinct persons with observations per database (HyperLogLog++).

    Partial sketches merge map-side, so the shuffle carries one small sketch
    per database and partition, not the person ids.
    """
    obs = StackedTables(spark, data_dir).raw("obs")
    return (obs.groupBy("db")
            .agg(F.approx_count_distinct("person_id", relative_error).cast("double")
                 .alias("approx_persons")))


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows of all databases denoting one individual, by shared uuid or origin key.

    Nodes are ``(db, person_id)``. A uuid links its holders to the smallest of
    them (a star, never all pairs), and a central person links to the site
    person named by its origin site and id. Components come from label
    propagation; each is labelled by its smallest node (``db`` in binary
    order, then ``person_id``).
    """
    st = StackedTables(spark, data_dir)
    persons = (st.raw("person").select("db", "person_id", "uuid", "origin_site", "person_id2")
               .dropDuplicates(["db", "person_id"])
               .withColumn("node", F.struct(F.col("db"), F.col("person_id"))))
    work_root(spark)
    persons = persons.checkpoint(eager=True)
    nodes = persons.select("node")
    hub = (persons.filter(F.col("uuid").isNotNull()).groupBy("uuid")
           .agg(F.min("node").alias("hub")))
    by_uuid = (persons.join(hub, "uuid").filter(F.col("node") != F.col("hub"))
               .select(F.col("node").alias("src"), F.col("hub").alias("dst")))
    present = persons.select(F.col("db").alias("_d"), F.col("person_id").alias("_p"))
    origin = (persons.filter((F.col("db") == F.lit(CENTRAL)) & F.col("origin_site").isNotNull()
                             & F.col("person_id2").isNotNull())
              .join(present, (F.col("origin_site") == F.col("_d"))
                    & (F.col("person_id2") == F.col("_p")), "left_semi")
              .select(F.col("node").alias("src"),
                      F.struct(F.col("origin_site").alias("db"),
                               F.col("person_id2").alias("person_id")).alias("dst")))
    labels = connected_components(nodes, by_uuid.unionByName(origin))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node.db").alias("db"), F.col("node.person_id").alias("person_id"),
                    F.col("label.db").alias("cluster_db"),
                    F.col("label.person_id").alias("cluster_person_id"), "cluster_size"))


def obs_version_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every observation, the newest version reached through replacement links.

    Within a database, obs B replaces obs A when ``B.previous_version = A.obs_id``;
    from each obs the walk moves to the lowest-id replacement until none is left.
    """
    obs = (StackedTables(spark, data_dir).raw("obs").select("db", "obs_id", "previous_version")
           .dropDuplicates(["db", "obs_id"]))
    targets = obs.select(F.col("db").alias("_db"), F.col("obs_id").alias("_id"))
    replacing = (obs.filter(F.col("previous_version").isNotNull())
                 .join(targets, (F.col("db") == F.col("_db"))
                       & (F.col("previous_version") == F.col("_id")), "left_semi")
                 .groupBy("db", F.col("previous_version").alias("node"))
                 .agg(F.min("obs_id").alias("next")))
    walked = follow_pointers(replacing, ["db"]).select(
        F.col("db").alias("_db"), F.col("node").alias("_node"), F.col("head").alias("_head"),
        F.col("hops").alias("_hops"))
    return (obs.join(walked, (F.col("db") == F.col("_db")) & (F.col("obs_id") == F.col("_node")),
                     "left")
            .select("db", "obs_id", F.coalesce("_head", "obs_id").alias("head_obs_id"),
                    F.coalesce("_hops", F.lit(0)).cast("long").alias("hops")))
