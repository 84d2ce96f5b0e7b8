"""Dense, gap-free numbering in a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
:func:`dense_ordinals` instead range-partitions the rows on the order columns
(Spark samples the keys, so ties in a leading column are split by the later
ones), sorts each range, numbers rows within their range and adds the number
of rows in all earlier ranges.  The per-range counts form a table with one
row per partition, a size bounded by the partition count, which is broadcast
back.  The numbered rows are checkpointed, so a recomputed task cannot
renumber them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_ordinals(df: DataFrame, order: list[str | Column], name: str = "ordinal",
                   start: Column | int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = ``start`` + position of the row in ``order`` (0-based).

    ``order`` must identify rows uniquely, otherwise ties are numbered in an
    arbitrary but fixed way.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Sampling the ranges reads the input once, and numbering it once more.
    held_here = not df.is_cached
    if held_here:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    try:
        ranged = cut_lineage(ranged)
    finally:
        if held_here:
            df.unpersist()
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ranged.groupBy(part.alias("_part")).count()
    offsets = counts.select(
        "_part",
        (F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    ).fillna(0, ["_before"])
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (start_col + F.col("_before") + local).cast("bigint"))
        .drop("_mid", "_part", "_before")
    )
