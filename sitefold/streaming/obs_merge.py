"""Merging a site's observations continuously as they arrive.

The parents (persons, patients, encounters, orders) are merged first by the
batch merge, which leaves their crosswalks. Observation rows then arrive as
parquet files, in any order and batching, repeats and late rows included.
Every micro-batch

1. sees each uuid once: the stream drops repeats with keyed state
   (``dropDuplicates``), so a uuid that arrived in an earlier batch never
   passes again and no batch re-reads what earlier batches appended,
2. drops rows whose uuid central already holds,
3. keeps obs of merged patients and remaps person, encounter and order,
4. numbers the new rows above the highest id in use (a one-row high-water
   mark per batch, not a scan of everything appended), and
5. writes them to ``<state_dir>/appended/batch=<id>``, replacing that folder if
   the batch is replayed after a failure, so the sink is idempotent; the
   keyed state and the sink advance together through the checkpoint.

The appended rows keep their source group and previous-version pointers, and
the source id and uuid of every arrived row are kept too, those already central
included. ``merged_obs`` resolves the pointers from these when it is read, so a
pointer resolves even when its target arrived in a later batch than the row
pointing at it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitefold.operators.keys import assign_ids, max_value
from sitefold.operators.remap import crosswalk_by_uuid, remap_optional, remap_required
from sitefold.plans.specs import OBS
from sitefold.sources.tables import schema_of

APPENDED_SCHEMA = (
    "obs_id bigint, person_id bigint, encounter_id bigint, order_id bigint, "
    "src_obs_id bigint, src_obs_group_id bigint, src_previous_version bigint, "
    "concept_id bigint, obs_datetime timestamp_ntz, location_id bigint, value_coded bigint, "
    "value_numeric double, value_datetime timestamp_ntz, value_text string, comments string, "
    "status string, interpretation string, uuid string, creator bigint, "
    "date_created timestamp_ntz, voided int, voided_by bigint, date_voided timestamp_ntz, "
    "void_reason string, batch long")


ARRIVED_SCHEMA = "source_id bigint, uuid string, batch long"

# Keeps the uuids seen so far on disk instead of in the executors' heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class ObsMergeStream:
    """Merge state for one site: the central obs before the stream, parent crosswalks.

    Of ``central_obs`` only ids and uuids are read: a stored list (``CentralUuids.known()["obs"]``) spares
    each batch the pass over the whole table.
    """

    def __init__(self, spark: SparkSession, central_obs: DataFrame,
                 crosswalks: dict[str, DataFrame], state_dir: str):
        self.spark = spark
        self.central_obs = central_obs.select("obs_id", "uuid")
        self.crosswalks = {k: v.select("source_id", "target_id") for k, v in crosswalks.items()}
        self.state_dir = state_dir.rstrip("/")
        self._central_top: int | None = None

    def _stored(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.state_dir}/{name}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _store(self, rows: DataFrame, name: str, batch_id: int) -> None:
        """Write a batch's rows, in place of those of an earlier attempt at the same batch."""
        (rows.withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{self.state_dir}/{name}"))

    def appended(self) -> DataFrame:
        return self._stored("appended", APPENDED_SCHEMA)

    def high_water(self, before_batch: int) -> int:
        """Highest obs id in use before a batch: central's, or an earlier batch's mark."""
        if self._central_top is None:
            self._central_top = max_value(self.central_obs, "obs_id")
        marks = self._stored("high_water", "max_id bigint, batch long")
        return max(self._central_top, max_value(marks.filter(F.col("batch") < before_batch), "max_id"))

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.drop("db").persist()
        self._store(batch.select(F.col("obs_id").alias("source_id"), "uuid"), "arrived", batch_id)
        rows = batch
        held = self.central_obs.select(F.col("uuid").alias("_u"))
        rows = rows.join(held, F.col("uuid") == F.col("_u"), "left_anti")
        rows = remap_required(rows, "person_id", self.crosswalks["patient"])
        rows = remap_optional(rows, "encounter_id", self.crosswalks["encounter"])
        rows = remap_optional(rows, "order_id", self.crosswalks["care_order"])
        rows = rows.withColumns({
            "src_obs_id": F.col("obs_id"), "src_obs_group_id": F.col("obs_group_id"),
            "src_previous_version": F.col("previous_version"),
            "creator": F.coalesce(F.col("creator"), F.lit(1).cast("long"))})
        rows = rows.persist()
        top = self.high_water(batch_id)
        numbered = assign_ids(rows, "src_obs_id", "obs_id", top)
        cols = [c.split(" ")[0] for c in APPENDED_SCHEMA.split(", ") if not c.startswith("batch")]
        self._store(numbered.select(*cols), "appended", batch_id)
        written = (self.appended().filter(F.col("batch") == batch_id)
                   .agg(F.max("obs_id").alias("m")).first()["m"])
        self._store(self.spark.createDataFrame([(int(written or top),)], "max_id bigint"),
                    "high_water", batch_id)
        rows.unpersist()
        batch.unpersist()

    def start(self, source_dir: str, available_now: bool = True,
              files_per_batch: int | None = None) -> StreamingQuery:
        self.spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
        reader = self.spark.readStream.schema(schema_of("obs"))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream = reader.parquet(source_dir).dropDuplicates(["uuid"])
        writer = (stream.writeStream.foreachBatch(self.merge_batch)
                  .option("checkpointLocation", f"{self.state_dir}/checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def merged_obs(self) -> DataFrame:
        """Appended observations with group and previous-version pointers resolved."""
        appended = self.appended()
        arrived = self._stored("arrived", ARRIVED_SCHEMA).select("source_id", "uuid")
        held = self.central_obs.join(arrived.select(F.col("uuid").alias("_u")),
                                     F.col("uuid") == F.col("_u"), "left_semi")
        after = held.unionByName(appended.select("obs_id", "uuid"))
        xw = crosswalk_by_uuid(arrived, "source_id", after, "obs_id").select(
            "source_id", "target_id")
        out = appended.withColumns({"obs_group_id": F.col("src_obs_group_id"),
                                    "previous_version": F.col("src_previous_version")})
        out = remap_optional(out, "obs_group_id", xw)
        out = remap_optional(out, "previous_version", xw)
        return out.select(*OBS.columns)
