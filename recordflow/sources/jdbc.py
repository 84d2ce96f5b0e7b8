"""Parallel scans of a staging table, by ranges of its numeric id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def id_bounds(df: DataFrame, column: str = "id") -> tuple[int | None, int | None]:
    """Least and greatest id; a single aggregate row."""
    row = df.agg(F.min(column), F.max(column)).first()
    return row[0], row[1]


def jdbc_scan(spark: SparkSession, url: str, table: str, column: str = "id",
              num_partitions: int = 64, properties: dict | None = None) -> DataFrame:
    """Read a whole database table in ``num_partitions`` parallel id ranges.

    The bounds are read from the table first, and Spark's JDBC reader leaves
    the first and last ranges open, so rows outside any guessed bounds and
    rows with a null id are still read exactly once.
    """
    props = dict(properties or {})
    # The bounds come from one aggregate the database computes (pushed down
    # by Spark, quoted by the JDBC dialect), not from a guess.
    whole = spark.read.jdbc(url, table, properties={**props, "pushDownAggregate": "true"})
    bounds = whole.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                           properties=props)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """The file form of the staging table: Spark splits the files into parallel scans."""
    return spark.read.parquet(path)
