"""Per-key neighbours in a total order, safe for keys with a huge share of rows.

``lag``/``lead`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; one monitoring profile can be a tenth of a topic.  Here rows are
first cut into buckets of at most ``bucket_rows`` consecutive ordinals.  The
window runs per (key, bucket), and the first (or last) row of a bucket takes
its neighbour from the key's nearest non-empty bucket, found over a table
with one row per (key, bucket).  No task holds more than ``bucket_rows``
rows of one key, however skewed the keys are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_ROWS = 1 << 20


def _neighbour(df: DataFrame, keys: list[str], ordinal: str, cols: list[str], prefix: str,
               bucket_rows: int, forward: bool) -> DataFrame:
    payload = F.struct(*[F.col(c) for c in cols])
    d = df.withColumn("_bucket", F.floor(F.col(ordinal) / F.lit(bucket_rows)))
    within = Window.partitionBy(*keys, "_bucket").orderBy(ordinal)
    step = F.lead if forward else F.lag
    d = d.withColumn("_in", step(payload).over(within))
    edge_fn = F.min_by if forward else F.max_by
    edges = d.groupBy(*keys, "_bucket").agg(edge_fn(payload, F.col(ordinal)).alias("_edge"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    carry = edges.select(*keys, "_bucket", step("_edge").over(across).alias("_carry"))
    d = d.join(carry, [*keys, "_bucket"], "left")
    nb = F.coalesce(F.col("_in"), F.col("_carry"))
    return d.select(*df.columns, *[nb[c].alias(f"{prefix}{c}") for c in cols])


def previous_in_key(df: DataFrame, keys: list[str], ordinal: str, cols: list[str],
                    prefix: str = "prev_", bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``<prefix><col>``: the values of the key's previous row in ordinal order."""
    return _neighbour(df, keys, ordinal, cols, prefix, bucket_rows, forward=False)


def next_in_key(df: DataFrame, keys: list[str], ordinal: str, cols: list[str],
                prefix: str = "next_", bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``<prefix><col>``: the values of the key's next row in ordinal order."""
    return _neighbour(df, keys, ordinal, cols, prefix, bucket_rows, forward=True)


def change_history(rows: DataFrame, keys: list[str], ordinal: str, tracked: list[str],
                   valid_from: str = "timestamp", bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Validity-dated versions per key: a row starts a version when it is the key's
    first or a tracked field differs (null-safe) from the key's previous row.

    Adds ``valid_from``, ``valid_to`` (the next version's start, null for the
    latest) and ``is_current``.
    """
    with_prev = previous_in_key(rows, keys, ordinal, [ordinal] + tracked, "_p_", bucket_rows)
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in tracked])
    versions = with_prev.where(F.col(f"_p_{ordinal}").isNull() | changed).select(*rows.columns)
    versions = versions.withColumn("valid_from", F.col(valid_from))
    with_next = next_in_key(versions, keys, ordinal, ["valid_from"], "_n_", bucket_rows)
    return (with_next.withColumn("valid_to", F.col("_n_valid_from"))
            .withColumn("is_current", F.col("valid_to").isNull())
            .drop("_n_valid_from"))


def running_max_before(df: DataFrame, group: str, position: str, value: str, out: str,
                       bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the group with a smaller position.

    Positions are unique within a group.  Buckets of ``bucket_rows``
    positions bound the rows per task; bucket maxima carry the running
    value across buckets.
    """
    d = df.withColumn("_bucket", F.floor(F.col(position) / F.lit(bucket_rows)))
    within = (Window.partitionBy(group, "_bucket").orderBy(position)
              .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_in", F.max(value).over(within))
    tops = d.groupBy(group, "_bucket").agg(F.max(value).alias("_top"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.select(group, "_bucket", F.max("_top").over(earlier).alias("_carry"))
    d = d.join(carry, [group, "_bucket"], "left")
    return d.withColumn(out, F.greatest("_in", "_carry")).drop("_bucket", "_in", "_carry")


def next_filled(df: DataFrame, keys: list[str], ordinal: str, value: str, out: str,
                bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``out``: the first non-null ``value`` of the key at or after the row in ordinal order.

    This is an as-of join forward in time, once the rows of both sides are numbered together
    and only the other side's rows have a value.  Rows are cut into buckets as above.
    """
    d = df.withColumn("_bucket", F.floor(F.col(ordinal) / F.lit(bucket_rows)))
    # From the last row back, so that each row takes one step.
    within = (Window.partitionBy(*keys, "_bucket").orderBy(F.col(ordinal).desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_in", F.last(value, True).over(within))
    firsts = d.groupBy(*keys, "_bucket").agg(F.min_by(value, F.when(F.col(value).isNotNull(), F.col(ordinal))).alias("_first"))
    later = (Window.partitionBy(*keys).orderBy(F.col("_bucket").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    carry = firsts.select(*keys, "_bucket", F.last("_first", True).over(later).alias("_carry"))
    d = d.join(carry, [*keys, "_bucket"], "left")
    return d.withColumn(out, F.coalesce("_in", "_carry")).drop("_bucket", "_in", "_carry")
