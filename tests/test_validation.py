"""Jobs reject bad parameters before reading any data."""

from __future__ import annotations

import pytest

from postlens.plans import feed, ingest, sentiment, trends


def test_invalid_inputs_fail_before_reading(spark):
    missing = "/nonexistent/folder"
    with pytest.raises(ValueError):
        feed.hashtag_fetch_report(spark, missing, tag="not valid!")
    with pytest.raises(ValueError):
        ingest.sentiment_export(spark, missing, method="emotions")
    with pytest.raises(ValueError):
        sentiment.score_sentiment(spark, missing, method="emotions")
    with pytest.raises(ValueError):
        trends.lookback(spark, missing, hours=0)


def test_valid_tag_forms(spark, sf001):
    with_hash = feed.hashtag_fetch_report(spark, sf001, tag="#Breaking").collect()
    without = feed.hashtag_fetch_report(spark, sf001, tag="breaking").collect()
    assert with_hash == without and 0 < len(with_hash) <= 100
