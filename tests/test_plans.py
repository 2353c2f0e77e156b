"""Physical-plan properties that matter at scale."""

from __future__ import annotations

from postlens.plans import sentiment, text, trends


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_runs_without_python_workers(spark, sf001):
    p = plan(sentiment.score_sentiment(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    # Scoring itself adds no shuffle; a single-split input may only be spread round-robin.
    assert "hashpartitioning" not in p and "rangepartitioning" not in p


def test_top_trending_is_a_top_k_over_two_exchanges(spark, sf001):
    df = trends.top_trending(spark, sf001)
    p = plan(df)
    assert "TakeOrderedAndProject" in p
    assert p.count("Exchange hashpartitioning") == 2
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<text:string,created_at:string>" in formatted


def test_stop_words_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(text.remove_stopwords(spark, sf001))


def test_term_counts_exchange_posts_not_words(spark, sf001):
    p = plan(text.doc_term_counts(spark, sf001))
    exchanges = [line for line in p.splitlines() if "Exchange hashpartitioning(id" in line]
    assert len(exchanges) == 1 and "word" not in exchanges[0] and "RoundRobin" not in p


def test_report_filter_scores_each_row_once(spark, sf001):
    p = plan(sentiment.table_filter(spark, sf001))
    assert p.count("aggregate(") <= 2


def test_search_scans_only_the_columns_it_returns(spark, sf001):
    from postlens.plans import feed
    df = feed.hashtag_search(spark, sf001)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    schemas = [line for line in formatted.splitlines() if "ReadSchema" in line]
    assert schemas and all("public_metrics" not in s and "source" not in s for s in schemas)
    assert any("EqualTo(lang,en)" in line for line in formatted.splitlines() if "PushedFilters" in line)
