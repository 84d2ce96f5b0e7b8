"""Appending to a database table over JDBC.

Spark's JDBC writer sends batched ``INSERT`` statements from every task and
commits per partition; ``num_partitions`` bounds the concurrent connections
and ``batchsize`` the rows per round trip.  Generated columns (a serial id)
are left out of ``df`` so the database fills them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batchsize: int = 1000, num_partitions: int | None = None) -> None:
    """Append the rows of ``df`` to ``table``."""
    out = df.coalesce(num_partitions) if num_partitions else df
    props = dict(properties or {})
    props.setdefault("batchsize", str(batchsize))
    out.write.jdbc(url, table, mode="append", properties=props)
