"""Spike keywords, lexicon suggestions and search coverage against plain recounts of collected rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.operators import sentiment as st
from postlens.plans import feed, ingest, insights, trends
from postlens.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def current(spark, base):
    """Current posts with time, hashtags, cleaned text and label."""
    posts = feed.current_posts(spark, base, "text", "created_at", "lang")
    scored = st.score_posts(posts, tables.emoji_names(spark, base), tables.sentiment_words(spark, base), tables.valence_shifters(spark, base))
    return scored.select("id", "lang", "cleaned", trends.tm.parse_created_at("created_at").alias("at"), tx.hashtags("text").alias("tags"),
                         st.sentiment_label(F.round("sentiment_score", 9)).alias("label")).collect()


def test_keywords_set_hot_hours_apart(spark, base):
    stops = {r.word for r in tables.stopword_lists(spark, base).collect()}
    posts = defaultdict(list)
    for r in current(spark, base):
        if r["at"]:
            hour = r["at"].replace(minute=0, second=0, microsecond=0)
            for tag in set(r.tags or []) or {"no_hashtag"}:
                posts[tag].append((hour, set(r.cleaned.split()) - stops))
    expected = {}
    for r in trends.hashtag_spikes(spark, base).where("spike = 'Hot'").collect():
        own, scores = posts[r.hashtag], []
        inside = [words for hour, words in own if hour == r.date]
        having = Counter(w for _, words in own for w in words)
        for word, n in Counter(w for words in inside for w in words).items():
            cells = {(1, 1): n, (1, 0): len(inside) - n, (0, 1): having[word] - n}
            cells[0, 0] = len(own) - sum(cells.values())
            e = {(i, j): (cells[i, 0] + cells[i, 1]) * (cells[0, j] + cells[1, j]) / len(own) for i, j in cells}
            score = round(2 * sum(o * math.log(o / e[c]) for c, o in cells.items() if o), 3)
            if score > 0 and n > e[1, 1]:
                scores.append((-score, word, n))
        for rank, (score, word, n) in enumerate(sorted(scores)[:5], 1):
            expected[r.hashtag, r.date, rank] = (word, n, pytest.approx(-score, abs=0.0011))
    found = {(r.hashtag, r.date, r.rank): (r.word, r.posts, r.score) for r in insights.spike_keywords(spark, base).collect()}
    assert found == expected and found


def test_suggestions_lean_as_their_posts_do(spark, base):
    listed = {r.word for read in (tables.sentiment_words, tables.valence_shifters, tables.stopword_lists) for r in read(spark, base).collect()}
    totals, counts = Counter(), defaultdict(Counter)
    for r in current(spark, base):
        totals[r.label] += 1
        for word in set(r.cleaned.split()) - listed:
            counts[word][r.label] += 1
    lean = lambda c: math.log((c["Positive"] + 1) / (totals["Positive"] + 1)) - math.log((c["Negative"] + 1) / (totals["Negative"] + 1))
    expected = {w: (c["Positive"], c["Negative"], pytest.approx(lean(c), abs=0.00051)) for w, c in counts.items() if c["Positive"] + c["Negative"]}
    assert {r.word: (r.positive, r.negative, r.lean) for r in insights.lexicon_suggestions(spark, base).collect()} == expected


def test_coverage_counts_due_and_found_posts(spark, base):
    fetches, caught = defaultdict(list), defaultdict(set)
    tag_of = {}
    for r in ingest.search_fetch_log(spark, base).collect():
        if r.is_valid:
            tag_of[r.page_id] = r.tag.removeprefix("#").lower()
            fetches[tag_of[r.page_id]] += [r.fetched_at] * (r.outcome in ("ok", "empty"))
    for r in ingest.response_scan(spark, base).select("page_id", "id").collect():
        if r.page_id in tag_of:
            caught[tag_of[r.page_id]].add(r.id)
    posts = [r for r in current(spark, base) if r.lang == "en" and r["at"]]
    expected = {}
    for tag, times in fetches.items():
        due = {r.id for r in posts if tag in (r.tags or []) and any(t - timedelta(days=7) < r["at"] <= t for t in times)}
        expected[tag] = (len(times), len(due), len(due & caught[tag]), len(due - caught[tag]))
    assert {r.tag: tuple(r)[1:] for r in insights.search_coverage(spark, base).collect()} == expected
    assert any(due for _, due, _, _ in expected.values())
