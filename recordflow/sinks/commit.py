"""One commit over two Parquet tables.

Spark writes each table in its own job, so a failure between the identity
rows and the attribute rows could expose one without the other.  Both are
written under the same ``load_id`` partition, and only then is the load id
appended to a small ``_loads`` table.  Readers see a load only through that
table (a semi-join on ``load_id``), so they see both tables' rows or
neither.  Rewriting an uncommitted load replaces its partitions; a committed
load is never rewritten, a further load under its id gets an id of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.sinks.parquet import partition_path, read_or_empty, write_partition

LOADS_SCHEMA = "load_id STRING, committed_at TIMESTAMP, rows_parent BIGINT, rows_child BIGINT"


def commit_pair(parent: DataFrame, child: DataFrame, root: str, load_id: str,
                parent_name: str = "identity", child_name: str = "attribute",
                fail_between: bool = False) -> dict:
    """Write parent and child rows for ``load_id``, then commit the load.

    ``fail_between`` raises after the parent write, to check that an
    interrupted load stays invisible.
    """
    spark = parent.sparkSession
    load_id = unused_id(read_or_empty(spark, f"{root}/_loads", LOADS_SCHEMA), "load_id", load_id)
    write_partition(parent, f"{root}/{parent_name}", "load_id", load_id)
    if fail_between:
        raise RuntimeError("load interrupted between the two writes")
    write_partition(child, f"{root}/{child_name}", "load_id", load_id)
    n_parent, n_child = (spark.read.schema(df.schema).parquet(partition_path(f"{root}/{name}", "load_id", load_id)).count()
                         for name, df in ((parent_name, parent), (child_name, child)))
    marker = spark.createDataFrame([(load_id, n_parent, n_child)],
                                   "load_id STRING, rows_parent BIGINT, rows_child BIGINT")
    marker = marker.select("load_id", F.current_timestamp().alias("committed_at"),
                           "rows_parent", "rows_child")
    write_partition(marker.drop("load_id"), f"{root}/_loads", "load_id", load_id)
    return {"load_id": load_id, "parent_rows": n_parent, "child_rows": n_child}


def unused_id(commits: DataFrame, column: str, wanted: str) -> str:
    """``wanted``, or a new id that begins with it if ``commits`` has it already."""
    if commits.where(F.col(column) == wanted).isEmpty():
        return wanted
    return f"{wanted}-{uuid.uuid4().hex[:12]}"


def committed(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """Rows of table ``name`` that belong to committed loads only."""
    loads = read_or_empty(spark, f"{root}/_loads", LOADS_SCHEMA).select("load_id")
    rows = read_or_empty(spark, f"{root}/{name}", schema + ", load_id STRING")
    return rows.join(loads.distinct(), "load_id", "left_semi")
