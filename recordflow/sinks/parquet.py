"""Replay-safe Parquet sinks.

Every micro-batch or load writes only the folder of its own partition
(``batch_id=N`` or ``load_id=X``).  Writing the same batch again replaces that
folder, also when there is nothing to write, which makes the at-least-once
``foreachBatch`` delivery exactly-once for the stored rows.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_partition(df: DataFrame, path: str, column: str, value) -> None:
    """Replace partition ``column=value`` of the Parquet table at ``path`` with ``df``."""
    df.drop(column).write.mode("overwrite").parquet(partition_path(path, column, value))


def partition_path(path: str, column: str, value) -> str:
    """The folder of a partition; special characters of the value are escaped."""
    return f"{path}/{column}={quote(str(value), safe=' ')}"


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` if it has no files yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, path: str, schema: StructType | str,
                 before: int | None = None) -> DataFrame:
    """Rows of a batch-partitioned table, optionally only of batches before ``before``."""
    df = read_or_empty(spark, path, schema)
    return df if before is None else df.where(F.col("batch_id") < before)


def write_snapshot(df: DataFrame, path: str, load_id_column: str, load_id: str) -> DataFrame:
    """Write ``df`` as partition ``load_id`` of a snapshot table and read it back."""
    write_partition(df, path, load_id_column, load_id)
    # The schema is given, so an id such as 007 or 2026-07-01 stays text.
    stored = df.drop(load_id_column).schema.add(load_id_column, "string")
    return df.sparkSession.read.schema(stored).parquet(path).where(F.col(load_id_column) == load_id)


def ensure_tables(spark: SparkSession, location: str, specs) -> list[str]:
    """Create the namespaces and Parquet tables of ``specs`` if absent.

    Returns the qualified table names.  Lengths, required columns and keys
    are recorded as table properties; Parquet does not enforce them, the
    operators in :mod:`recordflow.operators.rules` do.
    """
    names = []
    for spec in specs:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {spec.namespace} LOCATION '{location}/{spec.namespace}.db'")
        props = {
            "recordflow.lengths": ",".join(f"{k}:{v}" for k, v in spec.lengths.items()),
            "recordflow.required": ",".join(spec.required),
            "recordflow.unique": ",".join(spec.unique),
            "recordflow.primary_key": ",".join(spec.primary_key),
        }
        tbl = ", ".join(f"'{k}'='{v}'" for k, v in props.items())
        name = f"{spec.namespace}.{spec.name}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({spec.ddl_columns()}) USING parquet "
                  f"TBLPROPERTIES ({tbl})")
        names.append(name)
    return names
