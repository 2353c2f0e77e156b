"""Spike thresholds that know only the past, from sketches that new days are merged into."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import time as tm
from postlens.operators.trends import require_columns
from postlens.session import ensure_checkpoint_dir

# A sketch of this size errs by well under one in a hundred of its ranks.
SKETCH_SIZE = 1500
HISTORY_SCHEMA = "hashtag string, last_volume bigint, buckets bigint, sketch binary, threshold double"


def add_days(volume: DataFrame, history: DataFrame, quantile: float = 0.95) -> tuple[DataFrame, DataFrame]:
    """Thresholds for the days in ``volume`` (hashtag, date, volume of each hour), and the history for days after them.

    ``history`` (HISTORY_SCHEMA, a row per hashtag; empty at first) is all that is needed of earlier days: each hashtag's
    last volume and a sketch of its velocities. Thresholds have hashtag, day, buckets (velocities so far), threshold (their
    estimated ``quantile``) and alerts: the day's velocities above the threshold that the hashtag had before.
    """
    require_columns(volume, "hashtag", "date", "volume")
    ensure_checkpoint_dir(volume.sparkSession)
    # A hashtag's history goes before its new hours and days, as the row without a date.
    hours = volume.select("hashtag", "date", "volume").unionAll(
        history.select("hashtag", F.lit(None).cast("timestamp"), "last_volume"))
    before = F.lag("volume").over(Window.partitionBy("hashtag").orderBy("date"))
    velocity = hours.withColumn("velocity", F.col("volume") - F.coalesce(before, "volume")).where("date is not null").withColumn(
        "day", tm.utc_date("date"))
    days = velocity.groupBy("hashtag", "day").agg(
        F.max_by("volume", "date").alias("last_volume"), F.count(F.lit(1)).alias("buckets"),
        F.kll_sketch_agg_bigint("velocity", F.lit(SKETCH_SIZE)).alias("sketch"), F.lit(None).cast("double").alias("threshold"))

    by_day = Window.partitionBy("hashtag").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = days.unionByName(history.withColumn("day", F.lit(None).cast("date"))).select(
        "hashtag", "day", "last_volume", F.sum("buckets").over(so_far).alias("buckets"),
        F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).over(so_far).alias("sketch"), "threshold")
    # Sketches are random: thresholds are stored once, and alerts follow from those.
    rated = merged.withColumn("threshold", F.coalesce(
        "threshold", F.kll_sketch_get_quantile_bigint("sketch", F.lit(quantile)).cast("double"))).checkpoint()

    known = rated.select("hashtag", "day", F.lag("threshold").over(by_day).alias("known"))
    alerts = velocity.join(known, ["hashtag", "day"]).where(F.col("velocity") > F.col("known")).groupBy("hashtag", "day").agg(
        F.count(F.lit(1)).alias("alerts"))
    thresholds = rated.where("day is not null").join(alerts, ["hashtag", "day"], "left").select(
        "hashtag", "day", "buckets", "threshold", F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"))
    # An order that ranks the row without a day first.
    latest = F.max_by(F.struct("last_volume", "buckets", "sketch", "threshold"), F.coalesce(F.unix_date("day"), F.lit(-(1 << 31))))
    return thresholds, rated.groupBy("hashtag").agg(latest.alias("latest")).select("hashtag", "latest.*")
