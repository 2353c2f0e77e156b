"""Outputs that are published together: readers see one whole set, never a mix of two.

A new set is written beside the published one and takes its place with a single appended row. A
run that stops before that leaves the published set as it was. Two places are used in turn, so
storage doesn't grow; a set stays readable until the run after the next one begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class OutputSets:
    """The sets of named tables under one folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def _last(self) -> int:
        """Number of the published set; 0 before the first one."""
        try:
            return self.spark.read.parquet(f"{self.path}/published").agg(F.max("number")).first()[0]
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return 0

    def is_published(self) -> bool:
        """Whether there is a set to read."""
        return self._last() > 0

    def _table(self, number: int, name: str) -> str:
        return f"{self.path}/set_{number % 2}/{name}"

    def read(self, name: str) -> DataFrame:
        """A table of the published set."""
        if not (last := self._last()):
            raise LookupError(f"no set has been published under {self.path}")
        return self.spark.read.parquet(self._table(last, name))

    def start(self) -> OutputSet:
        """A new set, to be filled and then published."""
        return OutputSet(self, self._last() + 1)


class OutputSet:
    """A set that readers don't see yet."""

    def __init__(self, sets: OutputSets, number: int) -> None:
        self.sets, self.number = sets, number

    def write(self, name: str, table: DataFrame, folders: list[str] | None = None) -> DataFrame:
        """Store a table of this set, with a folder per value of the columns ``folders``, and return it as read back."""
        path = self.sets._table(self.number, name)
        writer = table.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy(*folders) if folders else writer).parquet(path)
        return self.sets.spark.read.schema(table.schema).parquet(path)

    def publish(self) -> None:
        """Make this the set that readers see."""
        self.sets.spark.createDataFrame([(self.number,)], "number long").coalesce(1).write.mode("append").parquet(f"{self.sets.path}/published")
