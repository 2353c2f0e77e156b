"""The dashboard's rebuild from all sources, and the choice of a topic count."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postlens.operators import topics as tp
from postlens.operators import trends as tr
from postlens.plans import dashboard, ingest, text, topics


def test_dashboard_shows_all_sources_and_is_published_whole(spark, sf0001, scratch, monkeypatch):
    panels = dashboard.dashboard_refresh(spark, sf0001, f"{scratch}/dash").collect()
    by_panel = defaultdict(dict)
    for r in panels:
        by_panel[r.panel][r.name] = r.value
    merged = ingest.post_upsert_merge(spark, sf0001).select("id", "text", "created_at").collect()
    assert sum(by_panel["sentiment"].values()) == len({r.id for r in merged})

    sets = dashboard.dashboard_sets(spark, sf0001, f"{scratch}/dash")
    words = Counter(w for r in sets.read("posts").select("cleaned").collect() for w in r.cleaned.split())
    expected = sorted((w for w in words if words[w] >= 3), key=lambda w: (-words[w], w))[:100]
    assert by_panel["words"] == {w: words[w] for w in expected}
    trend = tr.trend_metrics(spark.createDataFrame(merged)).groupBy("hashtag").agg(F.max("velocity").alias("v")).collect()
    assert by_panel["trends"] == {r.hashtag: r.v for r in sorted(trend, key=lambda r: (-r.v, r.hashtag))[:10]}
    assert {r.topic for r in sets.read("topic_top_terms").collect()} == {1, 2, 3, 4, 5}
    assert sets.read("mention_graph").count() > 0 and sets.read("hourly_activity").count() > 0

    # A run that stops half-way leaves the published set as it was; the next whole run replaces it.
    before = sorted(map(tuple, sets.read("trend_metrics").collect()))
    monkeypatch.setattr(dashboard, "topic_weights", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        dashboard.dashboard_refresh(spark, sf0001, f"{scratch}/dash")
    assert sorted(map(tuple, sets.read("trend_metrics").collect())) == before
    assert sorted(map(tuple, sets.read("panels").collect())) == sorted(map(tuple, panels))


def test_sets_are_replaced_in_turn(spark, scratch):
    sets = dashboard.OutputSets(spark, f"{scratch}/sets")
    with pytest.raises(LookupError):
        sets.read("t")
    for i in range(4):
        new = sets.start()
        new.write("t", spark.range(i))
        if i:
            assert sets.read("t").count() == i - 1
        new.publish()
        assert sets.read("t").count() == i


def test_coherence_follows_from_the_returned_terms(spark, sf0001):
    rows = topics.topic_count_comparison(spark, sf0001, (3, 5)).collect()
    assert sorted((r.k, r.topic) for r in rows) == [(k, t) for k in (3, 5) for t in range(1, k + 1)]
    docs = defaultdict(set)
    for r in text.doc_term_counts(spark, sf0001).collect():
        docs[r.word].add(r.id)
    means = {}
    for r in rows:
        terms = r.top_terms
        assert len(set(terms)) == 10
        plain = sum(math.log((len(docs[a] & docs[b]) + 1) / len(docs[a])) for i, a in enumerate(terms) for b in terms[i + 1 :])
        assert r.coherence == pytest.approx(plain)
        means.setdefault(r.k, []).append(plain)
    means = {k: sum(x) / len(x) for k, x in means.items()}
    assert all(r.mean_coherence == pytest.approx(means[r.k]) for r in rows)
    assert {r.k for r in rows if r.best} == {max(means, key=means.get)}


def test_weights_are_those_of_the_model(spark, sf0001):
    fitted = topics.fitted_topics(spark, sf0001, 3)
    weights = tp.topic_term_weights(fitted.model, fitted.vocab)
    words = {r["index"]: r.word for r in fitted.vocab.collect()}
    found = {(r.topic, r.term): r.beta for r in weights.collect()}
    assert len(found) == 3 * len(words)
    for r in fitted.model.describeTopics(20).collect():
        for index, beta in zip(r.termIndices, r.termWeights):
            assert found[r.topic + 1, words[index]] == pytest.approx(beta)
