"""What happened to patients, read from their records: visits of encounters and periods of treatment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fitting_visits(encounters: DataFrame, visits: DataFrame) -> DataFrame:
    """Encounters without an existing visit, with the visit during which they took place.

    Both tables have one row per ``db`` and key. A visit fits if it is the same patient's, isn't void and
    lasts at the time of the encounter; one that was never closed lasts until the end of its first day.
    Returns ``db``, ``encounter_id``, ``old_visit_id``, ``fitting_visits`` (their number) and
    ``new_visit_id``, the one that started last, or NULL.
    """
    without = (encounters.join(visits.select("db", "visit_id"), ["db", "visit_id"], "left_anti")
               .select("db", "encounter_id", "patient_id", "encounter_datetime", F.col("visit_id").alias("old_visit_id")))
    next_day = F.date_add(F.to_date("date_started"), 1).cast("timestamp_ntz")
    lasting = (visits.filter("voided = 0")
               .select(F.col("db").alias("_db"), F.col("patient_id").alias("_patient"), "visit_id", "date_started",
                       "date_stopped", next_day.alias("_next_day")))
    fits = ((F.col("db") == F.col("_db")) & (F.col("patient_id") == F.col("_patient"))
            & (F.col("date_started") <= F.col("encounter_datetime"))
            & F.coalesce(F.col("encounter_datetime") <= F.col("date_stopped"),
                         F.col("encounter_datetime") < F.col("_next_day")))
    return (without.join(lasting, fits, "left").groupBy("db", "encounter_id")
            .agg(F.first("old_visit_id").alias("old_visit_id"), F.count("visit_id").alias("fitting_visits"),
                 F.max(F.when(F.col("visit_id").isNotNull(), F.struct("date_started", "visit_id")))["visit_id"]
                 .alias("new_visit_id")))


def with_visits(encounters: DataFrame, found: DataFrame) -> DataFrame:
    """All ``encounters``, those in ``found`` with their new visit."""
    new = found.filter("new_visit_id IS NOT NULL").select("db", "encounter_id", "new_visit_id")
    return (encounters.join(new, ["db", "encounter_id"], "left")
            .withColumn("visit_id", F.coalesce("new_visit_id", "visit_id")).select(encounters.columns))


def covered_periods(periods: DataFrame, owner: str) -> DataFrame:
    """The longest stretches of time that each owner's ``periods`` cover without a break.

    ``periods`` has the owner, ``started`` and ``ended`` (NULL: no end), which lies after the start.
    Periods that touch belong together. Returns the owner, ``episode`` (from 1), ``started``, ``ended``,
    ``periods`` (their number) and ``gap_days``, whole days since the owner's previous episode ended.

    Both windows and the grouping need the rows by owner only, so the table is shuffled once.
    """
    in_order = Window.partitionBy(owner).orderBy("started", F.col("ended").asc_nulls_last())
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    endless = F.max(F.col("ended").isNull()).over(earlier)
    apart = ~endless & (F.max("ended").over(earlier) < F.col("started"))
    numbered = (periods.withColumn("_apart", F.coalesce(apart, F.lit(False)).cast("long"))
                .withColumn("episode", F.sum("_apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) + 1))
    episodes = numbered.groupBy(owner, "episode").agg(
        F.min("started").alias("started"),
        F.when(~F.max(F.col("ended").isNull()), F.max("ended")).alias("ended"),
        F.count(F.lit(1)).alias("periods"))
    before = F.lag("ended").over(Window.partitionBy(owner).orderBy("episode"))
    return (episodes.withColumn("_before", before)
            .withColumn("gap_days", F.expr("CAST(EXTRACT(DAY FROM started - _before) AS BIGINT)")).drop("_before"))


def drug_treatment(orders: DataFrame, drug_orders: DataFrame) -> DataFrame:
    """When each patient was under drug treatment: ``covered_periods`` of orders that prescribe a drug.

    Void orders and those that discontinue a drug don't count, nor do orders that end before they start.
    """
    ended = F.least("auto_expire_date", "date_stopped")
    counted = (orders.filter("voided = 0 AND NOT (order_action <=> 'DISCONTINUE')")
               .join(drug_orders.select("order_id"), "order_id", "left_semi")
               .select("patient_id", F.col("date_activated").alias("started"), ended.alias("ended"))
               .filter("ended IS NULL OR ended > started"))
    return covered_periods(counted, "patient_id").withColumnRenamed("periods", "orders")
