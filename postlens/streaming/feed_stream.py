"""Structured Streaming jobs over the landed feed.

The feed is read with ``readStream`` and a declared schema. Appending jobs
(cleaned posts, mention edges) use the Parquet file sink, whose commit log
makes every micro-batch land exactly once across restarts. Jobs that keep a
table up to date use ``foreachBatch``: each micro-batch adds its partial result
to a ``MergedTable``, which does not depend on how the stream was cut into batches
and does not grow with their number. Rows that are emitted once (final hours,
closed days) are written as one part per batch; a batch that runs again after a
failure replaces its part.

Lateness for the hourly volume follows a per-row rule on arrival time: a row
counts when it lands at most two hours after its hour ends; later rows are
counted per hashtag in a side table. An hour is final once the stream has
seen arrivals past that deadline.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions import text as tx
from postlens.functions import time as tm
from postlens.operators import daily
from postlens.operators import graph as gr
from postlens.operators import sentiment as st
from postlens.operators import trends as tr
from postlens.sources.tables import FEED_POSTS_SCHEMA
from postlens.streaming.merged_table import MergedTable, read_or_empty, replace_part

GRACE_HOURS = 2
# Every this many micro-batches the partial results of a table are merged into a snapshot.
COMPACT_EVERY = 20


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed feed as a stream (files picked up oldest first)."""
    reader = spark.readStream.schema(FEED_POSTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _start(df: DataFrame, checkpoint: str, sink: Callable | None = None, out: str | None = None,
           available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").outputMode("append").start(out)


# ------------------------------------------------------------------ appending jobs

def clean_posts_stream(stream: DataFrame, emoji_df: DataFrame) -> DataFrame:
    """id, ingested_at, text and cleaned text of each landed row."""
    return stream.select("id", "ingested_at", "text",
                         tx.clean_text("text", tx.emoji_replacements(emoji_df)).alias("cleaned"))


def start_clean_posts(stream: DataFrame, emoji_df: DataFrame, out: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append cleaned rows to a Parquet table, exactly once across restarts."""
    return _start(clean_posts_stream(stream, emoji_df), checkpoint, out=out, available_now=available_now)


def start_mention_edges(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the mention edges of each landed row to a Parquet table, exactly once."""
    return _start(gr.mention_edges(stream), checkpoint, out=out, available_now=available_now)


# ------------------------------------------------------------------ current post versions

def _version_partial(batch: DataFrame) -> DataFrame:
    cols = [c for c in batch.columns if c != "id"]
    return (batch.groupBy("id")
            .agg(F.max_by(F.struct(*cols), "ingested_at").alias("v"), F.count(F.lit(1)).alias("deliveries"),
                 F.min("ingested_at").alias("first_ingested_at")))


def _merge_versions(parts: DataFrame) -> DataFrame:
    return parts.groupBy("id").agg(
        F.max_by("v", F.col("v.ingested_at")).alias("v"),
        F.sum("deliveries").cast("long").alias("deliveries"),
        F.min("first_ingested_at").alias("first_ingested_at"))


_VERSIONS_SCHEMA = ("id string, v struct<author_id:string,text:string,created_at:string,lang:string,"
                    "public_metrics:struct<retweet_count:bigint,reply_count:bigint,like_count:bigint,"
                    "quote_count:bigint>,source:string,ingested_at:timestamp>, deliveries bigint, "
                    "first_ingested_at timestamp")


def _versions(spark: SparkSession, table: str) -> MergedTable:
    return MergedTable(spark, table, _VERSIONS_SCHEMA, _merge_versions, COMPACT_EVERY)


def start_post_upsert(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the latest version of each id under ``table``."""
    versions = _versions(stream.sparkSession, table)

    def sink(batch: DataFrame, batch_id: int) -> None:
        versions.add(_version_partial(batch), batch_id)
        versions.fold(batch_id)

    return _start(stream, checkpoint, sink=sink, available_now=available_now)


def current_versions(spark: SparkSession, table: str) -> DataFrame:
    """The upserted table: latest version per id, total deliveries and first arrival."""
    cols = [f.name for f in FEED_POSTS_SCHEMA.fields if f.name != "id"]
    return _versions(spark, table).read().select("id", *[F.col("v." + c).alias(c) for c in cols], "deliveries", "first_ingested_at")


# ------------------------------------------------------------------ arrival progress

def advance(spark: SparkSession, path: str, batch: DataFrame, batch_id: int) -> tuple[int | None, int | None]:
    """The last arrival (microseconds since 1970) before this batch and up to it; the latter is recorded.

    The records of two batches are kept, so a batch that runs again finds the same beginning.
    """
    earlier = read_or_empty(spark, path, "batch bigint, seen bigint, place int").where(F.col("batch") < batch_id)
    before = earlier.agg(F.max("seen")).first()[0]
    arrived = batch.agg(F.max(F.unix_micros("ingested_at"))).first()[0]
    now = max((x for x in (before, arrived) if x is not None), default=None)
    replace_part(spark.createDataFrame([(batch_id, now)], "batch bigint, seen bigint"), path, "place", batch_id % 2)
    return before, now


# ------------------------------------------------------------------ hourly hashtag volume

def _tagged_rows(batch: DataFrame) -> DataFrame:
    timed = batch.select("text", "ingested_at", tm.parse_created_at("created_at").alias("created_ts")).where(
        F.col("created_ts").isNotNull())
    exploded = timed.select("ingested_at", "created_ts", F.explode_outer(tx.hashtags("text")).alias("hashtag"))
    deadline = tm.floor_hours("created_ts") + F.make_interval(hours=F.lit(GRACE_HOURS + 1))
    return exploded.select(tr.default_hashtag("hashtag").alias("hashtag"),
                           tm.floor_hours("created_ts").alias("date"),
                           (F.col("ingested_at") <= deadline).alias("on_time"), "ingested_at")


VOLUME_SCHEMA = "hashtag string, date timestamp, volume bigint"
LATE_SCHEMA = "hashtag string, late_rows bigint"


def _volume(spark: SparkSession, table: str) -> MergedTable:
    return MergedTable(spark, f"{table}/volume", VOLUME_SCHEMA, lambda parts: parts.groupBy("hashtag", "date").agg(
        F.sum("volume").cast("long").alias("volume")), COMPACT_EVERY)


def _late(spark: SparkSession, table: str) -> MergedTable:
    return MergedTable(spark, f"{table}/late", LATE_SCHEMA, lambda parts: parts.groupBy("hashtag").agg(
        F.sum("late_rows").cast("long").alias("late_rows")), COMPACT_EVERY)


def _deadline() -> Column:
    """The last moment, in microseconds since 1970, at which a row of the hour ``date`` is on time."""
    return F.unix_micros("date") + (GRACE_HOURS + 1) * tm.MICROS_PER_HOUR


def _start_volume(stream: DataFrame, table: str, checkpoint: str, available_now: bool, emit_final: bool) -> StreamingQuery:
    spark = stream.sparkSession
    volume, late = _volume(spark, table), _late(spark, table)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = _tagged_rows(batch).groupBy("hashtag", "date", "on_time").agg(F.count(F.lit(1)).alias("volume")).persist()
        volume.add(rows.where("on_time").select("hashtag", "date", "volume"), batch_id)
        late.add(rows.where(~F.col("on_time")).groupBy("hashtag").agg(F.sum("volume").alias("late_rows")), batch_id)
        rows.unpersist()
        before, now = advance(spark, f"{table}/progress", batch, batch_id)
        if emit_final and now != before:
            # Rows may still arrive at the deadline itself. Hours whose deadline lies
            # before this batch's last arrival can't change any more: emit them once.
            closing = (_deadline() < now) & (_deadline() >= (0 if before is None else before))
            replace_part(volume.read().where(closing), f"{table}/final", "batch", batch_id)
        volume.fold(batch_id)
        late.fold(batch_id)

    return _start(stream, checkpoint, sink=sink, available_now=available_now)


def start_hashtag_volume(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count on-time hashtag occurrences per hour, late rows per hashtag, and emit hours that are final."""
    return _start_volume(stream, table, checkpoint, available_now, emit_final=True)


def emitted_hours(spark: SparkSession, table: str) -> DataFrame:
    """Hours emitted as final, each exactly once, with their final volume."""
    return read_or_empty(spark, f"{table}/final", f"{VOLUME_SCHEMA}, batch int").drop("batch")


def hourly_volume(spark: SparkSession, table: str, final_only: bool = False) -> DataFrame:
    """hashtag, date, volume merged over batches; optionally only hours that can no longer change."""
    volume = _volume(spark, table).read()
    if final_only:
        seen = read_or_empty(spark, f"{table}/progress", "batch bigint, seen bigint, place int").select(F.max("seen")).scalar()
        volume = volume.where(_deadline() < seen)
    return volume


def late_rows(spark: SparkSession, table: str) -> DataFrame:
    """Rows set aside as too late, per hashtag."""
    return _late(spark, table).read()


# ------------------------------------------------------------------ trend table

def start_trend_metrics(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep every hashtag's hourly volume, from which ``current_trend`` derives the trend table."""
    return _start_volume(stream, table, checkpoint, available_now, emit_final=False)


def current_trend(spark: SparkSession, table: str, threshold: float = 0.95) -> DataFrame:
    """The trend table of all on-time rows so far.

    Any new hour can change the spikes of a hashtag's whole history, so they are worked out when they are read.
    """
    trend = tr.hashtag_spikes(tr.hashtag_velocity(hourly_volume(spark, table)), threshold)
    return trend.select("hashtag", "date", "volume", "velocity", "spike")


# ------------------------------------------------------------------ daily rankings

def start_daily_snapshots(stream: DataFrame, table: str, checkpoint: str, n: int = 10, available_now: bool = True) -> StreamingQuery:
    """Emit each day's ``n`` fastest rising hashtags once, as soon as a row lands after the day's end.

    Counts per hashtag and hour are kept. Once a day is closed, those known by then are
    summed up, so the history holds one row per hashtag and hour.
    """
    spark = stream.sparkSession
    counts = MergedTable(spark, f"{table}/counts", daily.COUNTS_SCHEMA, daily.sum_counts, COMPACT_EVERY)
    day_of = lambda micros: micros // (24 * tm.MICROS_PER_HOUR)

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts.add(daily.known_counts(batch), batch_id)
        before, now = advance(spark, f"{table}/progress", batch, batch_id)
        known = counts.read()
        first = known.agg(F.min("known_day")).first()[0] if before is None else day_of(before)
        if first is not None and now is not None and first < day_of(now):
            replace_part(daily.daily_top(known, first, day_of(now) - 1, n), f"{table}/days", "batch", batch_id)
        if before is None:
            counts.fold(batch_id)
        else:
            # Days closed before this batch are never ranked again, even if it runs once more.
            closed = F.lit(day_of(before) - 1).cast("int")
            counts.fold(batch_id, lambda rows: daily.sum_counts(rows.withColumn("known_day", F.greatest("known_day", closed))))

    return _start(stream, checkpoint, sink=sink, available_now=available_now)


def daily_snapshots(spark: SparkSession, table: str) -> DataFrame:
    """day, rank, hashtag, total_volume and peak_velocity of every closed day."""
    schema = "day date, rank int, hashtag string, total_volume bigint, peak_velocity bigint, batch int"
    return read_or_empty(spark, f"{table}/days", schema).select(*daily.SNAPSHOT_COLUMNS)


# ------------------------------------------------------------------ hourly sentiment

def _latest_totals(parts: DataFrame) -> DataFrame:
    totals = F.struct("posts", "score_sum", "scored", "as_of")
    return parts.groupBy("hour", "sentiment_label").agg(F.max_by(totals, "as_of").alias("t")).select("hour", "sentiment_label", "t.*")


def _sentiment(spark: SparkSession, table: str) -> MergedTable:
    schema = "hour timestamp, sentiment_label string, posts bigint, score_sum double, scored bigint, as_of bigint"
    return MergedTable(spark, table, schema, _latest_totals, COMPACT_EVERY)


def start_sentiment_by_hour(stream: DataFrame, emoji_df: DataFrame, lexicon_df: DataFrame, shifters_df: DataFrame,
                            table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running rows and score sums per creation hour and label, kept in Spark's state store.

    Scoring is a stateless projection of each landed row; the aggregation
    keeps one state row per (hour, label), so late rows update their old
    hour. In update mode each micro-batch hands over the new totals of the
    keys it changed, and the latest totals of each key are kept.
    """
    replacements = tx.emoji_replacements(emoji_df)
    dicts = st.Dictionaries(lexicon_df, shifters_df)
    timed = stream.select("text", tm.parse_created_at("created_at").alias("created_ts")).where(
        F.col("created_ts").isNotNull())
    cleaned = timed.withColumn("cleaned", tx.clean_text("text", replacements))
    scored = st.add_score(cleaned, dicts).withColumn("sentiment_label", st.sentiment_label("sentiment_score"))
    totals = scored.groupBy(tm.floor_hours("created_ts").alias("hour"), "sentiment_label").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("sentiment_score").alias("score_sum"),
        F.count("sentiment_score").alias("scored"))

    kept = _sentiment(stream.sparkSession, table)

    def sink(batch: DataFrame, batch_id: int) -> None:
        kept.add(batch.withColumn("as_of", F.lit(batch_id).cast("long")), batch_id)
        kept.fold(batch_id)

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.foreachBatch(sink).start()


def sentiment_by_hour(spark: SparkSession, table: str) -> DataFrame:
    """hour, sentiment_label, posts and mean score: each key's latest running totals."""
    return _sentiment(spark, table).read().select(
        "hour", "sentiment_label", F.col("posts").cast("long").alias("posts"), (F.col("score_sum") / F.col("scored")).alias("mean_score"))
