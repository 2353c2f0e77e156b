"""Tables that micro-batches keep up to date, in storage that follows the table and not the number of batches.

Each micro-batch adds a partial result of its own. Every few batches all partial results are
merged into a snapshot, and files that no reader needs any more are written over: partial results in
turn, snapshots in the older of two places. A batch that runs again after a failure replaces what it
had written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Conditions that mean a table has no files yet; anything else is a fault of the table itself.
NOTHING_WRITTEN = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, empty if nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_WRITTEN:
            raise
        return spark.createDataFrame([], schema)


def replace_part(df: DataFrame, path: str, name: str, value: int) -> None:
    """Write ``df`` as the part ``name=value`` of a table, replacing what that part held."""
    (df.withColumn(name, F.lit(value)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(name).parquet(path))


class MergedTable:
    """Partial results of micro-batches and their merge.

    ``merge`` combines rows of one shape into rows of the same shape, such as sums or latest values,
    and must not depend on their grouping or order.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame], every: int = 20) -> None:
        self.spark, self.path, self.schema, self.merge, self.every = spark, path, schema, merge, every

    def _snapshots(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/snapshots", f"{self.schema}, upto bigint, place int")

    def _last_snapshot(self) -> int:
        found = self._snapshots().agg(F.max("upto")).first()[0]
        return -1 if found is None else found

    def read(self) -> DataFrame:
        """The table after all batches so far: the last snapshot merged with what came after it."""
        last = self._last_snapshot()
        parts = read_or_empty(self.spark, f"{self.path}/parts", f"{self.schema}, batch bigint, place int")
        return self.merge(parts.where(F.col("batch") > last).drop("batch", "place").unionByName(
            self._snapshots().where(F.col("upto") == last).drop("upto", "place")))

    def add(self, partial: DataFrame, batch_id: int) -> None:
        """Store one batch's partial result; it takes the place of one that a snapshot already holds."""
        replace_part(partial.withColumn("batch", F.lit(batch_id).cast("long")), f"{self.path}/parts", "place", batch_id % (2 * self.every))

    def fold(self, batch_id: int, merge: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Write a snapshot if one is due after this batch; ``merge`` may sum up more than ``read`` does."""
        if batch_id % self.every == self.every - 1 and self._last_snapshot() < batch_id:
            merged = merge(self.read()) if merge else self.read()
            replace_part(merged.withColumn("upto", F.lit(batch_id).cast("long")), f"{self.path}/snapshots", "place", batch_id // self.every % 2)
