"""Keeping joins on frequent keys spread over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dealt_out(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly over the shuffle partitions.

    A join of rows that were just aggregated on the join key keeps their partitioning, and
    then Spark can't split a partition with a frequent key; after this it can.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
