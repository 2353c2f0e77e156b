"""Properties: cleaning is idempotent and results do not depend on partitioning."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st_

from postlens.functions import text as tx
from postlens.plans import graph, sentiment, trends
from tests.oracle import differences

ALPHABET = st_.sampled_from(list("aZé日 \t\n　#@_.,!'😂☹️0123456789/:wh") + ["http://", "www.", "#Tag", "@Ann"])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st_.lists(st_.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=20))
def test_cleaning_twice_changes_nothing(spark, texts):
    emoji = spark.createDataFrame([("😂", "tears of joy"), ("☹️", "frowny face")], "emoji string, name string")
    reps = tx.emoji_replacements(emoji)
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(tx.clean_text("text", reps).alias("c")).select(
        "c", tx.clean_text("c", reps).alias("c2")).collect()
    for r in rows:
        assert r.c == r.c2
        assert r.c == r.c.strip() and "  " not in r.c and r.c == r.c.lower()


def test_results_do_not_depend_on_partitioning(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    jobs = (trends.trend_metrics, sentiment.score_sentiment, graph.mention_influence, trends.top_trending)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append([fn(spark, base).toPandas() for fn in jobs])
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
    for a, b in zip(*results):
        assert differences(a, b) is None
