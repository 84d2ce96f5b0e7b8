"""Physical plans of every job: no cartesian products, no nested-loop joins over data."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from recordflow.plans.catalog import JOBS

# Joins with a single-row side (a total) are planned as a broadcast nested loop on purpose.
ONE_ROW_SIDE = {"busiest_profiles", "profile_freshness"}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_pairwise_join(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(JOBS[name](spark, root))
    assert "CartesianProduct" not in plan
    if name not in ONE_ROW_SIDE:
        assert "NestedLoopJoin" not in plan
