"""A journal of finished steps, so that a job that stopped continues where it was."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import SparkSession


class Journal:
    """The finished steps of one run, kept as empty files in a shared folder.

    A step must be safe to repeat, because a run can stop after the step and before its
    entry.  Steps that are entered are not repeated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._hadoop, self._conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
        self.folder = folder

    def _entry(self, step: str):
        path = self._hadoop.Path(f"{self.folder}/{quote(step, safe=' ')}")
        return path.getFileSystem(self._conf), path

    def has(self, step: str) -> bool:
        files, path = self._entry(step)
        return files.exists(path)

    def enter(self, step: str) -> None:
        files, path = self._entry(step)
        files.create(path, True).close()

    def once(self, step: str, action: Callable[[], object]) -> None:
        """Do ``action`` and enter ``step``, unless it is entered already."""
        if not self.has(step):
            action()
            self.enter(step)
