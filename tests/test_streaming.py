"""Streaming jobs: batch boundaries and restarts do not change the final tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from postlens.operators import posts as po
from postlens.operators import trends as tr
from postlens.plans import feed, graph, streams, text, trends
from postlens.sources import tables
from postlens.streaming import feed_stream as fs
from postlens.streaming.merged_table import MergedTable
from tests.oracle import differences


@pytest.fixture(scope="module")
def landed(spark, sf0001, tmp_path_factory):
    """The small feed cut into four files by arrival time, as a landing folder would hold it."""
    folder = str(tmp_path_factory.mktemp("landing"))
    feed = tables.feed_posts(spark, sf0001)
    cuts = feed.select(F.percentile_approx("ingested_at", [0.25, 0.5, 0.75])).first()[0]
    bounds = [None, *cuts, None]
    parts = []
    for i in range(4):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("ingested_at") > F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (F.col("ingested_at") <= F.lit(bounds[i + 1]))
        path = os.path.join(folder, f"part{i}")
        feed.where(cond).coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def _land(parts, upto, target):
    for i, p in enumerate(parts[:upto]):
        name = f"feed_{i}.parquet"
        dst = os.path.join(target, name)
        if not os.path.exists(dst):
            src = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
            with open(os.path.join(p, src), "rb") as fin, open(dst, "wb") as fout:
                fout.write(fin.read())
            # Landing order is arrival order: later files get later modification times.
            stamp = 1_700_000_000 + 60 * i
            os.utime(dst, (stamp, stamp))


@pytest.mark.parametrize("compact_every", [20, 1])
def test_upsert_survives_restart_and_batching(spark, sf0001, landed, scratch, monkeypatch, compact_every):
    monkeypatch.setattr(fs, "COMPACT_EVERY", compact_every)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    _land(landed, 2, inbox)
    fs.run_to_end(fs.start_post_upsert(fs.feed_stream(spark, inbox, 1), table, ck))
    _land(landed, 4, inbox)
    fs.run_to_end(fs.start_post_upsert(fs.feed_stream(spark, inbox, 1), table, ck))
    streamed = fs.current_versions(spark, table).toPandas()
    batch = po.latest_versions(tables.feed_posts(spark, sf0001)).toPandas()
    assert differences(streamed, batch) is None


def test_appending_jobs_equal_batch_results(spark, sf0001, landed, scratch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    _land(landed, 4, inbox)
    emoji = tables.emoji_names(spark, sf0001)
    fs.run_to_end(fs.start_clean_posts(fs.feed_stream(spark, inbox, 1), emoji, f"{scratch}/clean", f"{scratch}/ck1"))
    fs.run_to_end(fs.start_mention_edges(fs.feed_stream(spark, inbox, 1), f"{scratch}/edges", f"{scratch}/ck2"))
    # A second run over the same progress adds nothing.
    fs.run_to_end(fs.start_clean_posts(fs.feed_stream(spark, inbox, 1), emoji, f"{scratch}/clean", f"{scratch}/ck1"))
    clean = spark.read.parquet(f"{scratch}/clean").toPandas()
    assert differences(clean, text.clean_posts(spark, sf0001).toPandas()) is None
    edges = spark.read.parquet(f"{scratch}/edges").toPandas()
    assert differences(edges, graph.mention_edges(spark, sf0001).toPandas()) is None


def test_hourly_volume_and_trend_are_batching_free(spark, sf0001, landed, scratch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    _land(landed, 4, inbox)
    fs.run_to_end(fs.start_trend_metrics(fs.feed_stream(spark, inbox, 1), f"{scratch}/t4", f"{scratch}/ck4"))
    one = streams.stream_trend_metrics(spark, sf0001, run_dir=f"{scratch}/one")
    four = fs.current_trend(spark, f"{scratch}/t4")
    assert differences(four.toPandas(), one.toPandas()) is None
    vol = fs.hourly_volume(spark, f"{scratch}/t4")
    assert differences(vol.toPandas(), four.select("hashtag", "date", "volume").toPandas()) is None
    late = fs.late_rows(spark, f"{scratch}/t4").agg(F.sum("late_rows")).first()[0] or 0
    every = trends.hashtag_volume(spark, sf0001).agg(F.sum("volume")).first()[0]
    assert vol.agg(F.sum("volume")).first()[0] + late == every
    final = fs.hourly_volume(spark, f"{scratch}/t4", final_only=True)
    assert 0 < final.count() <= vol.count()


def test_sentiment_by_hour_counts_every_timed_row(spark, sf0001, landed, scratch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    _land(landed, 4, inbox)
    fs.run_to_end(fs.start_sentiment_by_hour(
        fs.feed_stream(spark, inbox, 1), tables.emoji_names(spark, sf0001), tables.sentiment_words(spark, sf0001),
        tables.valence_shifters(spark, sf0001), f"{scratch}/s", f"{scratch}/cks"))
    by_hour = fs.sentiment_by_hour(spark, f"{scratch}/s")
    assert by_hour.agg(F.sum("posts")).first()[0] == trends.valid_time(spark, sf0001).count()
    single = streams.stream_sentiment_by_hour(spark, sf0001, run_dir=f"{scratch}/single")
    assert differences(by_hour.toPandas(), single.toPandas(), tol=1e-9) is None


def test_final_hours_are_emitted_once(spark, sf0001, landed, scratch):
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    _land(landed, 4, inbox)
    fs.run_to_end(fs.start_hashtag_volume(fs.feed_stream(spark, inbox, 1), f"{scratch}/v", f"{scratch}/ckv"))
    emitted = fs.emitted_hours(spark, f"{scratch}/v")
    assert emitted.count() == emitted.select("hashtag", "date").distinct().count() > 0
    final = fs.hourly_volume(spark, f"{scratch}/v", final_only=True)
    assert differences(emitted.toPandas(), final.toPandas()) is None


def test_rows_at_the_deadline_count(spark, sf0001, scratch):
    # Two made-up rows of one hour land exactly two hours after it ended, in separate batches.
    feed = spark.read.parquet(f"{sf0001}/feed_posts.parquet")
    inbox = os.path.join(scratch, "inbox")
    for i, landed_at in enumerate(["2024-03-05 13:00:00", "2024-03-05 13:00:00", "2024-03-05 13:00:01"]):
        row = feed.limit(1).withColumns({
            "id": F.lit(str(i)), "text": F.lit("#tide"), "created_at": F.lit("2024-03-05T10:15:23Z"), "ingested_at": F.lit(landed_at).cast("timestamp")})
        row.coalesce(1).write.mode("append").parquet(inbox)
        fs.run_to_end(fs.start_hashtag_volume(fs.feed_stream(spark, inbox, 1), f"{scratch}/v", f"{scratch}/ckv"))
    assert [r.volume for r in fs.emitted_hours(spark, f"{scratch}/v").collect()] == [2]


def test_compacted_volume_log_gives_the_same_tables(spark, sf0001, landed, scratch, monkeypatch):
    monkeypatch.setattr(fs, "COMPACT_EVERY", 2)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    _land(landed, 4, inbox)
    fs.run_to_end(fs.start_trend_metrics(fs.feed_stream(spark, inbox, 1), f"{scratch}/t", f"{scratch}/ck"))
    assert os.path.isdir(f"{scratch}/t/volume/snapshots")
    one = streams.stream_trend_metrics(spark, sf0001, run_dir=f"{scratch}/one")
    assert differences(fs.current_trend(spark, f"{scratch}/t").toPandas(), one.toPandas()) is None
    vol = fs.hourly_volume(spark, f"{scratch}/t").toPandas()
    assert differences(vol, fs.hourly_volume(spark, f"{scratch}/one/table").toPandas()) is None


@pytest.mark.parametrize("compact_every", [20, 1])
def test_closed_days_are_ranked_once(spark, sf0001, landed, scratch, monkeypatch, compact_every):
    monkeypatch.setattr(fs, "COMPACT_EVERY", compact_every)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    start = lambda: fs.run_to_end(fs.start_daily_snapshots(fs.feed_stream(spark, inbox, 1), f"{scratch}/d", f"{scratch}/ck"))
    _land(landed, 2, inbox)
    start()
    early = fs.daily_snapshots(spark, f"{scratch}/d").collect()
    _land(landed, 4, inbox)
    start()
    found = fs.daily_snapshots(spark, f"{scratch}/d").collect()
    assert early and set(early) < set(found) and len(set(found)) == len(found)
    one = streams.stream_daily_trending_snapshots(spark, sf0001, run_dir=f"{scratch}/one").collect()
    assert sorted(found) == sorted(one)
    batch = feed.daily_trending_snapshots(spark, sf0001, out_dir=f"{scratch}/batch").collect()
    days = {r.day for r in found} & {r.day for r in batch}
    assert sorted(r for r in found if r.day in days) == sorted(r for r in batch if r.day in days) != []
    # The day of the last arrival is still open; the one before is closed.
    posts = tables.feed_posts(spark, sf0001)
    last = posts.agg(F.to_date(F.max("ingested_at")) - F.expr("interval 1 day")).first()[0]
    assert max(r.day for r in found) == last
    known = posts.where((trends.tm.parse_created_at("created_at") < F.lit(last) + F.expr("interval 1 day")) & (
        F.col("ingested_at") < F.lit(last) + F.expr("interval 1 day")))
    top = tr.top_trending(tr.hashtag_summary(tr.trend_metrics(known))).collect()
    assert [(r.rank, r.hashtag, r.total_volume, r.peak_velocity) for r in top] == sorted(tuple(r)[1:] for r in found if r.day == last)


def test_storage_follows_the_table_not_the_batches(spark, scratch):
    total = lambda parts: parts.groupBy("key").agg(F.sum("n").cast("long").alias("n"))
    batch = lambda i: spark.createDataFrame([(i % 3, 1), (9, i)], "key long, n long")
    files = lambda: sum(len(names) for _, _, names in os.walk(scratch))
    sizes = []
    for i in range(12):
        # Every batch is stored by a new object, and some run twice, as after a restart.
        for _ in range(1 + i % 2):
            table = MergedTable(spark, f"{scratch}/table", "key long, n long", total, every=2)
            table.add(batch(i).coalesce(1), i)
            table.fold(i)
        assert {r.key: r.n for r in table.read().collect()} == {
            9: sum(range(i + 1)), **{k: len(range(k, i + 1, 3)) for k in range(3) if k <= i}}
        sizes.append(files())
    assert max(sizes[6:]) <= max(sizes[:6])
