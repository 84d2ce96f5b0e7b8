"""Computing columns from a text column in Arrow batches, and sampling labelled rows.

Spark cuts Arrow batches by rows and by bytes
(``spark.sql.execution.arrow.maxBytesPerBatch``), so a task holds a bounded
number of texts at a time however long they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ARROW_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
}

ROWS_AT_ONCE = 1_000


def batch_of(new: dict[str, str], columns: Sequence) -> pa.RecordBatch:
    """A record batch with the columns ``new`` (name: Spark type)."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, ARROW_TYPES[t])
              for c, t in zip(columns, new.values(), strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=list(new))


def add_columns(df: DataFrame, new: dict[str, str], compute: Callable[[list], Sequence],
                source: str = "text") -> DataFrame:
    """Add the columns ``new`` (name: Spark type), computed from the column ``source``.

    ``compute`` takes a list of values (``None`` for null) and returns one sequence per
    new column.  Only ``source`` goes to Python and only ``new`` comes back.  All other
    columns stay; one that has the name of a new column is replaced.
    """
    struct = StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in new.items()))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A few rows at a time, so that the results of a whole batch are never held together.
        for values in batches:
            for at in range(0, len(values), ROWS_AT_ONCE):
                yield pa.StructArray.from_arrays(
                    batch_of(new, compute(values.slice(at, ROWS_AT_ONCE).to_pylist())).columns, names=list(new))
            del values
            pa.default_memory_pool().release_unused()

    # Called nondeterministic, so that a filter on a new column doesn't compute it a second time.
    computed = F.arrow_udf(run, struct).asNondeterministic()
    packed = fresh_name(df.columns)
    replaced = {n.lower() for n in new}
    kept = [c for c in df.columns if c.lower() not in replaced]
    return df.withColumn(packed, computed(F.col(source))).select(
        *(F.col(f"`{c}`") for c in kept), *(F.col(f"`{packed}`.`{n}`").alias(n) for n in new))


def fresh_name(taken: Sequence[str], name: str = "_new") -> str:
    """``name``, or a longer name if ``taken`` has it already in any letter case."""
    while name.lower() in {t.lower() for t in taken}:
        name += "_"
    return name


def fold_of(doc_id: str, folds: int) -> Column:
    """The fold of a row: crc32 of its id as text, modulo ``folds`` (-1 for a null id)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(-1))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int,
                    keep: Column, each: bool = False) -> DataFrame:
    """At most ``limit`` labelled documents as (doc_id, text, label), chosen at random but always alike.

    With ``each``, about ``limit`` documents of every label, or all if it has fewer.

    ``labels`` holds ``doc_id`` and the column ``label``; rows for which
    ``keep`` is not true, and null labels, are left out.  The chosen ids are
    bounded by ``limit``, which makes them safe to broadcast, so the texts are
    filtered in the scan and never shuffled.
    """
    known = (labels.where(keep & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).alias("label")))
    if each:
        # A share of the hashes, so that no task sorts all documents of a frequent label.
        shares = known.groupBy("label").agg((F.lit(float(limit)) / F.count("*")).alias("share"))
        drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30)
        chosen = known.join(F.broadcast(shares), "label").where(drawn).select("doc_id", "label")
    else:
        chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
