"""Hashtag pairs, the authors behind spikes, and agreement of the sentiment methods."""

from __future__ import annotations

from collections import Counter

import pytest

from postlens.operators import sentiment as st
from postlens.operators import trends as tr
from postlens.plans import feed, sentiment


def test_hashtag_pairs_ignore_case_order_and_repeats(spark):
    posts = spark.createDataFrame([("#AI #ai #Spark",), ("#spark #ai",), ("#ai",), ("none",), (None,), ("",)], "text string")
    rows = tr.hashtag_pairs(posts).collect()
    assert [(r.tag_a, r.tag_b, r.posts) for r in rows] == [("ai", "spark", 2)]
    assert rows[0].jaccard == pytest.approx(2 / 3)


def test_spike_authors(spark):
    rows = [("a", "#x", "2024-01-01T00:10:00Z")] + [
        (author, "#x", "2024-01-01T01:10:00Z") for author in ("b", "c", "c", "b", None)]
    posts = spark.createDataFrame(rows, "author_id string, text string, created_at string")
    (row,) = tr.spike_attribution(posts).collect()
    assert (row.volume, row.velocity, row.authors, row.top_author, row.top_share) == (5, 4, 2, "b", 0.4)
    unknown = posts.selectExpr("cast(null as string) as author_id", "text", "created_at")
    (row,) = tr.spike_attribution(unknown).collect()
    assert (row.authors, row.top_author, row.top_share) == (0, None, 0.0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_method_agreement_counts_the_methods_own_labels(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    current = {(r.id, r.ingested_at) for r in feed.current_posts(spark, base, "text").select("id", "ingested_at").collect()}
    scores = {}
    for job in (sentiment.sentiment_valence, sentiment.sentiment_polarity, sentiment.sentiment_lexicon):
        for r in job(spark, base).collect():
            scores.setdefault((r.id, r.ingested_at), []).append(round(r.sentiment_score, 9))
    label = lambda s: st.NEGATIVE if s < -0.1 else st.NEUTRAL if s < 0.1 else st.POSITIVE
    expected = Counter(tuple(map(label, scores[key])) for key in current)
    actual = {tuple(r)[:3]: r.posts for r in feed.sentiment_method_agreement(spark, base).collect()}
    assert actual == expected
