"""Delivery of a stream's batches to stores outside of the lake."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from recordflow.sinks.journal import Journal

Writer = Callable[[DataFrame, int], None]


class Delivery:
    """Hands each batch to every writer, and records per store which batches it has.

    ``writers`` maps names of stores to functions of ``(rows, batch_id)``.  A batch that
    comes again goes only to the stores that have not finished it.  A stop inside a writer,
    or right after it, sends the batch to that store again, with the same id and rows; the
    writer must then replace what it wrote, for example by the batch id.
    """

    def __init__(self, spark: SparkSession, folder: str, writers: dict[str, Writer]):
        self.writers = writers
        self.journals = {name: Journal(spark, f"{folder}/{name}") for name in writers}

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        for name, write in self.writers.items():
            self.journals[name].once(f"batch-{batch_id}", lambda: write(rows, batch_id))
