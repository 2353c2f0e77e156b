"""Stored indexes, spike thresholds and communities against plain versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.operators import graph as gr
from postlens.operators import trends as tr
from postlens.operators.association import word_collocations
from postlens.plans import feed, indexes, sentiment, trends
from postlens.sources import tables


def test_a_search_reads_one_folder_of_the_index(spark, sf0001, scratch):
    indexes.hashtag_index(spark, sf0001, scratch)
    for tag in ("#Breaking", "breaking", "nothing_has_this_tag"):
        found = indexes.search_index(spark, sf0001, tag, out_dir=scratch)
        assert sorted(found.collect()) == sorted(feed.hashtag_search(spark, sf0001, tag).select(*found.columns).collect())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shelf" in plan and "EqualTo(hashtag" in plan


def test_any_page_is_read_from_its_range(spark, sf0001, scratch):
    pages = sorted(indexes.report_page_index(spark, sf0001, out_dir=scratch).collect())
    report = sentiment.post_table(spark, sf0001)
    assert [r.page for r in pages] == list(range(len(pages))) and sum(r["rows"] for r in pages) == report.count()
    for page in (0, 3, len(pages) // 2, len(pages) - 1):
        found = sorted(indexes.stored_page(spark, sf0001, page, out_dir=scratch).collect())
        assert found == sorted(sentiment.page_report(report, page=page).collect())
        assert (found[0].sentiment_score, found[0].id, found[0].ingested_at) == tuple(pages[page])[2:]
    assert indexes.stored_page(spark, sf0001, len(pages), out_dir=scratch).count() == 0


def check_thresholds(rows, velocity):
    """Thresholds lie within one in a hundred of the ranks so far; alerts follow from the one before."""
    known, past = {}, defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.hashtag, r.day)):
        new = velocity[r.hashtag].pop(r.day)
        assert r.alerts == sum(v > known.get(r.hashtag, math.inf) for v in new)
        past[r.hashtag] += new
        own, n = sorted(past[r.hashtag]), len(past[r.hashtag])
        assert r.buckets == n
        assert own[max(math.floor(0.94 * n), 1) - 1] <= r.threshold <= own[min(math.ceil(0.96 * n), n) - 1]
        known[r.hashtag] = r.threshold
    assert not any(velocity.values())


def test_thresholds_know_only_the_past(spark, sf0001, scratch):
    posts = tables.feed_posts(spark, sf0001).select("text", "created_at")
    velocity = defaultdict(lambda: defaultdict(list))
    for r in tr.hashtag_velocity(tr.hashtag_volume(tr.tagged_times(posts))).select("*", F.to_date("date").alias("day")).collect():
        velocity[r.hashtag][r.day].append(r.velocity)
    copy = lambda: {tag: dict(days) for tag, days in velocity.items()}
    check_thresholds(trends.spike_thresholds(spark, sf0001, f"{scratch}/all").collect(), copy())

    # The same days in three parts: each reads its own posts and what was kept of the earlier ones.
    day = F.to_date(trends.tm.parse_created_at("created_at"))
    parts = [posts.where(day < "2024-03-10"), posts.where((day >= "2024-03-10") & (day < "2024-03-11")), posts.where(day >= "2024-03-11")]
    empty = spark.createDataFrame([], trends.thresholds.HISTORY_SCHEMA)
    found = trends.add_spike_days(trends.OutputSets(spark, f"{scratch}/parts"), parts[0], empty).collect()
    for part in parts[1:]:
        found += trends.next_spike_thresholds(part, f"{scratch}/parts").collect()
    check_thresholds(found, copy())


def test_communities_follow_the_ties(spark):
    # Two circles joined by one mention, a pair, and an account that only mentions itself.
    edges = [(f"{c}{i}", f"{c}{j}") for c in "ab" for i in range(5) for j in range(5) if i != j] + [("a0", "b0"), ("x", "y"), ("z", "z")]
    edges += [("b1", "b2")] * 3
    ties = defaultdict(Counter)
    for a, b in edges:
        if a != b:
            ties[a][b] += 1
            ties[b][a] += 1
    labels = {x: x for x in ties}
    for _ in range(20):
        heard = {x: Counter({labels[x]: max(ties[x].values())}) for x in ties}
        for x in ties:
            for other, n in ties[x].items():
                heard[x][labels[other]] += n
        labels = {x: min(heard[x], key=lambda label: (-heard[x][label], label)) for x in ties}
    members = Counter(labels.values())
    rows = gr.mention_communities(spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {tuple(r) for r in rows} == {(x, label, members[label]) for x, label in labels.items()}
    assert {labels[f"a{i}"] for i in range(5)}.isdisjoint({labels[f"b{i}"] for i in range(5)})


def test_frequent_but_unrelated_words_rank_low(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["the", "is", "of", "a"], 12)) for _ in range(60)] + ["of new york the", "a new york is"] * 5 + [None, "", "alone"]
    rows = {(r.first_word, r.second_word): r for r in word_collocations(spark.createDataFrame([(t,) for t in texts], "cleaned string")).collect()}
    pairs = Counter(pair for t in texts if t for pair in zip(t.split(), t.split()[1:]))
    assert {pair: r.pairs for pair, r in rows.items()} == pairs
    n = pairs.total()
    for (a, b), r in rows.items():
        cells = Counter()
        for (first, second), count in pairs.items():
            cells[first == a, second == b] += count
        expected = {(x, y): (cells[x, True] + cells[x, False]) * (cells[True, y] + cells[False, y]) / n for x, y in cells}
        score = 2 * sum(o * math.log(o / expected[cell]) for cell, o in cells.items() if o)
        assert r.score == pytest.approx(score if pairs[a, b] >= expected[True, True] else -score, abs=0.00051)
    assert pairs["the", "is"] > pairs["new", "york"] and rows["new", "york"].score > 5 * abs(rows["the", "is"].score)


@pytest.mark.parametrize("name", ["account", "community"])
def test_empty_network_has_no_communities(spark, name):
    assert gr.mention_communities(spark.createDataFrame([], "src string, dst string")).select(name).collect() == []
