"""Tiles of rows that must meet, shared by the near-duplicate operators.

No task gets all rows of a frequent key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from recordflow.operators.skew import dealt_out


def in_tiles(rows: DataFrame, keys: list[str], member: str, weight: str, most: int) -> DataFrame:
    """Cut the rows of each key into tiles in which every two of them meet.

    Keys with a single row are left out.  The rows of a key are dealt into parts
    of about ``most`` total ``weight`` by a hash of ``member``; a tile holds two
    parts, or one if the key has no more.  Adds ``part``, ``low`` and ``high``; two
    rows of different parts meet in one tile, and rows of the same part are compared
    in the tile where ``low`` equals ``high``.
    """
    totals = (rows.groupBy(*keys).agg(F.count("*").alias("n"), F.sum(weight).alias("w")).where("n > 1")
              .select(*keys, F.ceil(F.col("w") / most).alias("parts")))
    part = F.pmod(F.xxhash64(member), "parts")
    return (rows.join(dealt_out(totals), keys).withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
            .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
            .drop("other", "parts"))


def by_tile(tiles: DataFrame, keys: list[str]) -> GroupedData:
    """The tiles of :func:`in_tiles` as groups, those of one key in different tasks.

    Without its own shuffle, a group by the tile would stay where the join by key left it.
    """
    return tiles.repartition(*keys, "low", "high").groupBy(*keys, "low", "high")
