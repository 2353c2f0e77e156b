"""Cases at the edges of cleaning, ingest, export and topic jobs."""

import glob

import pytest
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.operators import approx
from postlens.plans import analysis, sentiment, topics
from postlens.sources import export
from postlens.sources.search_responses import fetch_log, response_posts


def test_thousands_of_emoji_in_one_pass(spark):
    table = [(chr(0x1F300 + i), f"face {i}") for i in range(2500)] + [("👍🏽", "thumb tone"), ("👍", "thumb")]
    names = tx.emoji_replacements(spark.createDataFrame(table, "emoji string, name string").dropDuplicates(["emoji"]))
    got = spark.createDataFrame([("a👍🏽b👍 \\E$1",), ("",)], "t string").select(tx.emoji_to_words("t", names)).collect()
    assert got[0][0].startswith("a thumb_tone b ") and got[0][0].endswith("  \\E$1") and got[1][0] == ""


def test_lower_case_and_tags_by_character(spark):
    row = spark.range(1).select(tx.lowercase(F.lit("ΟΔΟΣ İa")), tx.valid_hashtag(F.lit("abc\n")), tx.valid_hashtag(F.lit("#abc"))).first()
    assert tuple(row) == ("οδοσ ia", False, True)


def test_one_mistyped_count_costs_no_post(spark):
    bodies = ['{"data":[{"id":"1","public_metrics":{"like_count":"many","reply_count":1.5,"quote_count":3}}]} ', '{"data":[{"id":"2"}]} junk',
              "{'data':[{'id':'3'}]}", '[{"data":[]}]', '{"meta":{}}']
    pages = spark.createDataFrame([(i, "#t lang:en", None, 200, 50, b) for i, b in enumerate(bodies)],
                                  "page_id long, query string, fetched_at timestamp, http_status int, rate_limit_remaining int, body string")
    assert [r.outcome for r in fetch_log(pages).orderBy("page_id").collect()] == ["ok", "unreadable", "unreadable", "unreadable", "empty"]
    posts = response_posts(pages).collect()
    assert [(r.id, r.public_metrics_like_count, r.public_metrics_quote_count) for r in posts] == [("1", None, 3)]


def test_white_space_at_field_edges_is_quoted(spark, scratch):
    export.write_csv(spark.createDataFrame([(1, "  edges  ", None)], "id int, text string, lang string"), f"{scratch}/out")
    assert any('"  edges  "' in open(f).read() for f in glob.glob(f"{scratch}/out/*.csv"))
    assert tuple(export.read_csv(spark, f"{scratch}/out", ["id", "text", "lang"]).first()) == ("1", "  edges  ", None)


def test_sketches_count_small_groups(spark):
    pairs = spark.range(525).select(F.when(F.col("id") < 100, "a").otherwise("b").alias("k"), F.col("id").cast("string").alias("v"))
    got = {r.k: r.n for r in approx.distinct_estimate(pairs.unionAll(pairs), "k", "v", "n").collect()}
    assert got["a"] == pytest.approx(100, rel=0.01) and got["b"] == pytest.approx(425, rel=0.01)


def test_topic_model_follows_its_input(spark, sf0001, scratch):
    for table in ("stopword_lists", "emoji_names"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{scratch}/{table}.parquet")
    feed = spark.read.parquet(f"{sf0001}/feed_posts.parquet")
    for words in ("river stone river", "engine wheel wheel valve"):
        feed.limit(6).withColumn("text", F.lit(words)).write.mode("overwrite").parquet(f"{scratch}/feed_posts.parquet")
        weights = topics.topic_term_weights(spark, scratch).collect()
        assert {r.term for r in weights} == set(words.split()) and len(weights) == 5 * len(set(words.split()))
    assert topics.post_topic_mix(spark, scratch).count() == feed.limit(6).select("id").distinct().count()
    assert topics.topic_model(spark, scratch).count() == 5


@pytest.mark.parametrize("analyze", [analysis.analyze_uploads, analysis.analyze_search_posts])
def test_loaded_posts_are_analyzed(spark, sf0001, scratch, analyze):
    rows = {r.output: r.rows for r in analyze(spark, sf0001, scratch).collect()}
    assert set(rows) == set(analysis.OUTPUTS) and all(rows.values()) and rows["topic_term_weights"] % 5 == 0


def test_report_filters_by_column(spark, sf0001):
    found = sentiment.report_column_filters(spark, sf0001).collect()
    everything = sentiment.post_table(spark, sf0001).count()
    assert 0 < len(found) < everything and all("@" in r.text and "train" in r.cleaned for r in found)
    assert sentiment.report_column_filters(spark, sf0001, None, None, created=None).count() == everything
