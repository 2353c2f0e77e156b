"""Trend operators on hand-built hour series, and trend laws on the feed."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from postlens.operators import trends as tr
from postlens.plans import trends as plans

BASE = dt.datetime(2024, 1, 1)

# hashtag, hours and volumes; expected velocities, Hot hours, total, peak
SERIES = {
    "rising": ([0, 1, 2, 5], [1, 3, 2, 6], [0, 2, -1, 4], {5}, 12, 4),
    "falling": ([0, 1, 2], [5, 3, 1], [0, -2, -2], {0}, 9, 0),
    "flat": ([0, 1], [2, 2], [0, 0], set(), 4, 0),
    "single": ([3], [50], [0], set(), 50, 0),
}


@pytest.fixture(scope="module")
def tagged(spark):
    rows = []
    for tag, (hours, volumes, *_rest) in SERIES.items():
        for h, v in zip(hours, volumes):
            rows += [(tag, BASE + dt.timedelta(hours=h, minutes=m % 60)) for m in range(v)]
    return spark.createDataFrame(rows, "hashtag string, created_ts timestamp")


def test_velocity_and_spikes(spark, tagged):
    out = tr.trend_metrics_from_tagged(tagged).collect()
    for tag, (hours, volumes, velocities, hot, _t, _p) in SERIES.items():
        mine = sorted((r for r in out if r.hashtag == tag), key=lambda r: r.date)
        assert [r.volume for r in mine] == volumes
        assert [r.velocity for r in mine] == velocities
        assert {int((r.date - BASE).total_seconds() // 3600) for r in mine if r.spike == "Hot"} == hot


def test_summary_and_ranking(spark, tagged):
    summary = tr.hashtag_summary(tr.trend_metrics_from_tagged(tagged))
    got = {r.hashtag: (r.total_volume, r.peak_velocity) for r in summary.collect()}
    assert got == {t: (s[4], s[5]) for t, s in SERIES.items()}
    top = tr.top_trending(summary, 3).collect()
    assert [(r.hashtag, r.rank) for r in top] == [("rising", 1), ("falling", 2), ("flat", 3)]


def test_untagged_posts_count_as_no_hashtag(spark):
    posts = spark.createDataFrame([("#A #a x", "2024-01-01 10:00:00"), (None, "2024-01-01 10:30:00"),
                                   ("plain", "2024-01-01 11:00:00"), ("#b", "junk")], "text string, created_at string")
    vol = {(r.hashtag, r.date.hour): r.volume for r in tr.hashtag_volume(tr.tagged_times(posts)).collect()}
    assert vol == {("a", 10): 2, ("no_hashtag", 10): 1, ("no_hashtag", 11): 1}


def test_trend_laws_on_feed(spark, sf001):
    trend = plans.trend_metrics(spark, sf001).cache()
    kept = plans.default_hashtag(spark, sf001).join(
        plans.valid_time(spark, sf001).select("id", "ingested_at").distinct(), ["id", "ingested_at"])
    assert trend.agg(F.sum("volume")).first()[0] == kept.count()
    per_tag = trend.groupBy("hashtag").agg(
        F.sum("velocity").alias("s"), F.min_by("volume", "date").alias("first"), F.max_by("volume", "date").alias("last"))
    assert per_tag.where(F.col("s") != F.col("last") - F.col("first")).count() == 0
    assert trend.where(~F.col("spike").isin("Hot", "Normal")).count() == 0


def test_other_units_floor_within_the_day(spark, sf001):
    five = plans.trend_metrics(spark, sf001, unit="5 hours")
    assert five.where(F.hour("date") % 5 != 0).count() == 0
    week = plans.trend_metrics(spark, sf001, unit="week")
    assert week.where(F.dayofweek("date") != 1).count() == 0


def test_lookback_window(spark, sf001):
    rows = plans.lookback(spark, sf001)
    latest = plans.valid_time(spark, sf001).agg(F.max("created_ts")).first()[0]
    span = rows.agg(F.min("created_ts"), F.max("created_ts")).first()
    assert span[1] == latest and (latest - span[0]) < dt.timedelta(hours=24)
    with pytest.raises(ValueError):
        plans.lookback(spark, sf001, hours=200)


def test_data_root_has_scales(data_root):
    assert all(os.path.isdir(os.path.join(data_root, s)) for s in ("sf0.001", "sf0.01", "sf0.1"))
