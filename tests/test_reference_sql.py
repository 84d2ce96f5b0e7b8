"""Every job with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from recordflow.plans.catalog import JOBS, reference_sql, reference_sql_all
from tests.compare import diff, duckdb_rows, normalize, spark_rows

NAMES = sorted(reference_sql_all())


@pytest.mark.parametrize("folder", os.environ.get("REFERENCE_SQL_FOLDERS", "sf0.001,odd").split(","))
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = spark_rows(JOBS[name](spark, root))
    want = duckdb_rows(root, reference_sql(name))
    assert normalize(got) == normalize(want), diff(got, want)
