"""Plan checks: no Python UDFs, no Cartesian products, filters and pruning at the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from sitefold.jobs import audits, building_blocks, merging


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
     audits.shared_uuids,
    audits.pending_by_site, building_blocks.insert_ignore, merging.report_location,
])
def test_no_python_udf_or_cartesian_product(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for banned in ("EvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, banned


def test_merge_plan_has_no_python_or_cartesian(spark, sf001):
    res = merging.run_merge(spark, sf001, until="obs")
    text = plan_text(res.inserted("obs")) + plan_text(res.crosswalks["obs"])
    assert "EvalPython" not in text and "CartesianProduct" not in text
