"""Jobs stay exact when one author, hashtag and handle hold a third of all rows."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.oracle import TABLES


@pytest.fixture(scope="module")
def skewed(spark, sf001, tmp_path_factory):
    """A copy of the sf0.01 tables whose feed gives a third of its rows one hot author, tag and handle."""
    folder = str(tmp_path_factory.mktemp("skewed"))
    for t in TABLES:
        if t != "feed_posts":
            shutil.copyfile(os.path.join(sf001, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    feed = spark.read.parquet(os.path.join(sf001, "feed_posts.parquet"))
    hot = F.xxhash64("id") % 3 == 0
    skewed_feed = feed.select(
        "id",
        F.when(hot, F.lit("999")).otherwise(F.col("author_id")).alias("author_id"),
        F.when(hot, F.concat(F.lit("#HotTag @HotHandle "), F.coalesce("text", F.lit("")))).otherwise(F.col("text"))
        .alias("text"),
        "created_at", "lang", "public_metrics", "source", "ingested_at")
    out = os.path.join(folder, "feed_posts_dir")
    skewed_feed.coalesce(1).write.parquet(out)
    part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
    shutil.copyfile(os.path.join(out, part), os.path.join(folder, "feed_posts.parquet"))
    return folder


def test_hot_author_really_is_hot(spark, skewed):
    feed = spark.read.parquet(os.path.join(skewed, "feed_posts.parquet"))
    share = feed.where(F.col("author_id") == "999").count() / feed.count()
    assert 0.25 < share < 0.42
