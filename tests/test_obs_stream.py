"""Observations merged batch by batch, with pointers to rows of other batches."""

from __future__ import annotations

from sitefold.sources.tables import schema_of
from sitefold.streaming import ObsMergeStream


def arrivals(spark, *rows):
    """Observations of patient 1, made up for the test: (id, uuid, group)."""
    schema = schema_of("obs")
    values = [dict(obs_id=i, uuid=u, obs_group_id=g, person_id=1) for i, u, g in rows]
    return spark.createDataFrame([tuple(v.get(c) for c in schema.names) for v in values], schema)


def test_pointers_resolve_from_arrived_rows(spark, tmp_path):
    central = spark.createDataFrame([(50, "held"), (51, "elsewhere")], "obs_id bigint, uuid string")
    nobody = spark.createDataFrame([], "source_id bigint, target_id bigint")
    patients = spark.createDataFrame([(1, 900)], "source_id bigint, target_id bigint")
    merger = ObsMergeStream(spark, central, {"patient": patients, "encounter": nobody, "care_order": nobody},
                            str(tmp_path))
    # member before its parent, member of a parent that is already central, member of an unknown one
    first = arrivals(spark, (1, "early", 4), (2, "of-held", 3), (3, "held", None), (5, "lost", 99))
    merger.merge_batch(first, 0)
    merger.merge_batch(arrivals(spark, (4, "parent", None)), 1)
    merger.merge_batch(arrivals(spark, (4, "parent", None)), 1)  # the batch is repeated after a failure
    got = {r["uuid"]: (r["obs_id"], r["obs_group_id"], r["person_id"]) for r in merger.merged_obs().collect()}
    assert got == {"early": (52, 55, 900), "of-held": (53, 50, 900), "lost": (54, None, 900),
                   "parent": (55, None, 900)}
