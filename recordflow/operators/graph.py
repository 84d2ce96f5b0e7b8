"""Connected components of linked records, and of records linked by shared key values.

Each key value links its records to the first of them, so a value has one link
for each of its records and not one for each pair.  Records without links take no
part in the rounds that follow.  Neither step collects links, components or the
records of one key value in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.skew import dealt_out
from recordflow.session import cut_lineage, stored


def components(links: DataFrame) -> DataFrame:
    """The connected components of ``links`` (``a``, ``b``) as (``node``, ``root``).

    ``root`` is the least node of the component; nodes without links are absent.
    Every round has two steps.  First each node hands its larger neighbours to the least
    node among itself and its neighbours; then it hands its smaller neighbours, and itself,
    to the least of them.  Each link is replaced by one link, so their number never grows,
    until each component is a star around its least node.  The minima are combined before
    they are shuffled, and every round is stored.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while True:
        # The larger node of a link is ``a``.
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("b"), F.least("a", "m").alias("m"))
        handed = links.join(dealt_out(least), "b").select("a", F.col("m").alias("b"), (F.col("m") < F.col("b")).alias("moved"))
        handed = stored(handed.groupBy("a", "b").agg(F.max("moved").alias("moved")), "larger-links")
        least = handed.groupBy("a").agg(F.min("b").alias("m"))
        met = handed.join(dealt_out(least), "a")
        joined = met.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"), F.lit(True).alias("moved")).union(
            met.where("b = m").select("a", "b", "moved"))
        links = stored(joined.groupBy("a", "b").agg(F.max("moved").alias("moved")), "links")
        if links.where("moved").isEmpty():
            roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(roots.select("root", "root").distinct())


def connected_components(nodes: DataFrame, node: str, keys: list[str], label: str = "component") -> DataFrame:
    """Add ``label``: the least ``node`` value of the record's component.

    ``node`` is a unique, orderable id per record (a long ordinal).  Records
    sharing an equal non-null value in any of ``keys`` are linked; a record
    with no links is its own component.
    """
    # Store the caller's rows once; the links and the result read the copy.
    base = cut_lineage(nodes)
    values = reduce(
        DataFrame.unionByName,
        [base.where(F.col(k).isNotNull())
         .select(F.col(node).alias("a"), F.concat(F.lit(f"{i}:"), F.col(k)).alias("_v"))
         for i, k in enumerate(keys)],
    )
    first = values.groupBy("_v").agg(F.min("a").alias("b"), F.count("*").alias("_times")).where("_times > 1")
    found = components(values.join(dealt_out(first), "_v").select("a", "b"))
    return (base.join(found.select(F.col("node").alias(node), F.col("root").alias(label)), node, "left")
            .withColumn(label, F.coalesce(label, node)))
