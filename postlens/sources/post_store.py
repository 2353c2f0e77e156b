"""A post table keyed by id, kept as an idempotent log of candidate batches.

Each merged batch is written under ``<path>/log/batch=<key>`` with dynamic
partition overwrite, so merging the same batch again (a rerun, or a retried
micro-batch) replaces it instead of adding it twice. The current table is the
latest arrival per id, published after every merge as a whole set, so readers
see the old table or the new one; two places are used in turn, so storage follows
the batches and the table, not the number of merges. A new batch is folded into the
current table (work in proportion to table plus batch, not to the whole log); a
replayed batch key rebuilds it from the log, which keeps replays exact. Merging
batches in any grouping or order gives the same current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from postlens.operators.trends import require_columns
from postlens.sources.output_sets import OutputSets


class PostStore:
    """Upsert target keyed by ``id`` where the latest ``order_col`` wins."""

    def __init__(self, spark: SparkSession, path: str, order_col: str = "arrived_at"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.order_col = order_col
        self.sets = OutputSets(spark, f"{self.path}/current")

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    def append(self, batch: DataFrame, key: str) -> None:
        """Write one candidate batch under its key, replacing an earlier write of the same key."""
        require_columns(batch, "id", self.order_col)
        (batch.withColumn("batch", F.lit(key)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.log_path))

    def log(self) -> DataFrame:
        return self.spark.read.parquet(self.log_path).drop("batch")

    def resolve(self, candidates: DataFrame) -> DataFrame:
        """Latest candidate per id plus ``versions``, the number of candidates of the id.

        Rows that already carry a ``versions`` count (snapshot rows) add it;
        plain candidates count once.
        """
        weight = F.coalesce(F.col("versions"), F.lit(1)) if "versions" in candidates.columns else F.lit(1)
        cols = [c for c in candidates.columns if c not in ("id", "versions")]
        latest = F.max_by(F.struct(*cols), F.col(self.order_col))
        return (candidates.where(F.col("id").isNotNull()).groupBy("id")
                .agg(latest.alias("_v"), F.sum(weight).cast("long").alias("versions"))
                .select("id", *[F.col("_v." + c).alias(c) for c in cols], "versions"))

    def _publish(self, table: DataFrame) -> DataFrame:
        new = self.sets.start()
        stored = new.write("posts", table)
        new.publish()
        return stored

    def has_batch(self, key: str) -> bool:
        """True when a batch with this key is already in the log."""
        try:
            return self.spark.read.parquet(self.log_path).where(F.col("batch") == key).limit(1).count() > 0
        except AnalysisException:
            return False

    def refresh(self) -> DataFrame:
        """Rebuild the current table from the whole log ; return it as read back."""
        return self._publish(self.resolve(self.log()))

    def merge(self, batch: DataFrame, key: str) -> DataFrame:
        """Upsert a batch: log it idempotently, then fold it into the current table."""
        replay = self.has_batch(key)
        self.append(batch, key)
        if replay or not self.has_current():
            return self.refresh()
        logged = self.spark.read.parquet(self.log_path).where(F.col("batch") == key).drop("batch")
        return self._publish(self.resolve(self.current().unionByName(logged, allowMissingColumns=True)))

    def current(self) -> DataFrame:
        """The table after the last merge; it stays readable during the next one."""
        return self.sets.read("posts")

    def has_current(self) -> bool:
        return self.sets.is_published()
