"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from postlens.plans import graph, sentiment, text, trends
from postlens.functions import text as tx
from postlens.sources import tables


def test_approx_top_words_bounds(spark, sf001):
    exact = {r.word: r.freq for r in text.word_frequency(spark, sf001).collect()}
    total = sum(exact.values())
    f100 = sorted(exact.values(), reverse=True)[99]
    est = {r.word: r.est_freq for r in text.approx_top_words(spark, sf001).collect()}
    assert len(est) <= 100
    assert all(abs(est[w] - exact[w]) <= 0.001 * total for w in est)
    assert all(w in est for w, f in exact.items() if f >= f100 + 0.002 * total)
    assert not [w for w in est if exact[w] < f100 - 0.002 * total]


def test_distinct_estimates_within_six_percent(spark, sf001):
    feed = tables.feed_posts(spark, sf001)
    authors = (feed.where("author_id is not null").select("author_id", F.explode(tx.hashtags("text")).alias("hashtag"))
               .groupBy("hashtag").agg(F.countDistinct("author_id").alias("exact")))
    joined = graph.approx_hashtag_authors(spark, sf001).join(authors, "hashtag", "full").toPandas()
    assert joined.isna().sum().sum() == 0
    assert ((joined.est_authors - joined.exact).abs() <= 0.06 * joined.exact).all()
    reach = graph.mention_influence(spark, sf001).where("mentions_received > 0").select(
        F.col("name").alias("handle"), "mentioners")
    j2 = graph.approx_mention_reach(spark, sf001).join(reach, "handle", "full").toPandas()
    assert j2.isna().sum().sum() == 0
    assert ((j2.est_mentioners - j2.mentioners).abs() <= 0.06 * j2.mentioners).all()


def test_approx_spikes_agree_outside_the_band(spark, sf001):
    exact = trends.hashtag_spikes(spark, sf001).toPandas()
    approx = trends.approx_spike_detection(spark, sf001).toPandas()
    m = exact.merge(approx, on=["hashtag", "date", "volume", "velocity"], suffixes=("_e", "_a"))
    assert len(m) == len(exact) == len(approx)
    for _, g in m.groupby("hashtag"):
        v = sorted(g.velocity)
        n = len(v)
        lo = v[max(1, min(n, math.floor(0.94 * n))) - 1]
        hi = v[max(1, min(n, math.ceil(0.96 * n))) - 1]
        outside = g[(g.velocity < lo) | (g.velocity > hi)]
        assert (outside.spike_e == outside.spike_a).all()


def test_sampled_shares(spark, sf001):
    exact = sentiment.sentiment_distribution(spark, sf001).toPandas()
    exact["share"] = exact.posts / exact.posts.sum()
    est = sentiment.sampled_sentiment_distribution(spark, sf001).toPandas()
    m = int(est.sample_rows.iloc[0])
    assert m > 0 and (est.sample_rows == m).all()
    both = exact.merge(est, on="sentiment_label", how="left")
    for _, r in both.iterrows():
        if pd.isna(r.est_share):
            assert r.share <= 4 / math.sqrt(m)
        else:
            assert abs(r.est_share - r.share) <= 2 / math.sqrt(m)
