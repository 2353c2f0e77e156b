"""Scores of the three methods on small dictionaries, and scoring a table."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from postlens.operators import sentiment as st

LEXICON = [("good", "0.70"), ("great", "0.80"), ("happy", "0.75"), ("excellent", "1.00"), ("nice", "0.60"),
           ("joy", "0.80"), ("bad", "-0.70"), ("awful", "-1.00"), ("sad", "-0.50"), ("terrible", "-1.00"),
           ("angry", "-0.60"), ("tears", "-0.40")]
SHIFTERS = [("not", "negator", None), ("no", "negator", None), ("never", "negator", None),
            ("very", "amplifier", "1.30"), ("barely", "de-amplifier", "0.50"), ("but", "adversative", None)]

# cleaned text, valence, polarity, lexicon
CASES = [
    ("good", 0.7000, 0.7000, 0.7000),
    ("not good", -0.4950, -0.3500, 0.7000),
    ("very good", 0.8910, 0.9100, 0.7000),
    ("not very good", -0.0808, -0.2692, 0.7000),
    ("barely good", 0.0990, 0.3500, 0.7000),
    ("very excellent", 1.2728, 1.0000, 1.0000),
    ("good good", 0.9899, 0.7000, 0.7000),
    ("good but bad", -0.2021, 0.0000, 0.0000),
    ("don t feel good", 0.3500, 0.7000, 0.7000),
    ("face with tears of joy", 0.1789, 0.2000, 0.4000),
    ("ordinary", 0.0, 0.0, 0.0),
    ("", 0.0, 0.0, 0.0),
]


@pytest.fixture(scope="module")
def dicts(spark):
    lex = spark.createDataFrame(LEXICON, "word string, polarity string").selectExpr(
        "word", "cast(polarity as decimal(4,2)) as polarity")
    shi = spark.createDataFrame(SHIFTERS, "word string, kind string, intensity string").selectExpr(
        "word", "kind", "cast(intensity as decimal(4,2)) as intensity")
    return lex, shi


@pytest.mark.parametrize("method,col", [("valence", 1), ("polarity", 2), ("lexicon", 3)])
def test_method_scores(spark, dicts, method, col):
    lex, shi = dicts
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, cleaned string")
    got = {r.i: r.sentiment_score for r in st.add_score(df, st.Dictionaries(lex, shi), method).collect()}
    for i, case in enumerate(CASES):
        assert math.isclose(got[i], case[col], abs_tol=5e-5), (method, case[0], got[i])


def test_unknown_method_fails_before_reading(spark, dicts):
    lex, shi = dicts
    with pytest.raises(ValueError):
        st.score_posts(spark.createDataFrame([("x",)], "text string"), None, lex, shi, method="vader")


def test_score_posts_keeps_every_row(spark, dicts):
    lex, shi = dicts
    emoji = spark.createDataFrame([("😂", "tears of joy")], "emoji string, name string")
    rows = [("a", "So good!"), ("a", "So good!"), ("b", None), ("c", ""), ("d", "not good 😂"), ("e", "   ")]
    df = spark.createDataFrame(rows, "id string, text string")
    out = st.score_posts(df, emoji, lex, shi).orderBy("id").collect()
    assert len(out) == len(rows)
    by_id = {}
    for r in out:
        by_id.setdefault(r.id, []).append(r)
    assert by_id["b"][0].cleaned == "" and by_id["b"][0].sentiment_score == 0.0
    assert by_id["b"][0].sentiment_label == "Neutral"
    assert by_id["d"][0].cleaned == "not good tears of joy"
    assert all(r.sentiment_label in ("Negative", "Neutral", "Positive") for r in out)


def test_lexicon_join_is_broadcast(spark, dicts):
    lex, _ = dicts
    tokens = spark.createDataFrame([("1", 0, "good"), ("1", 1, "day")], "id string, pos int, word string")
    joined = st.lexicon_join(tokens, lex)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert {(r.word, None if r.polarity is None else float(r.polarity)) for r in joined.collect()} == {
        ("good", 0.7), ("day", None)}


@pytest.mark.parametrize("method", ["valence", "polarity", "lexicon"])
def test_join_path_gives_the_same_scores(spark, sf001, method):
    from postlens.plans import text as text_plans
    from postlens.sources import tables
    cleaned = text_plans.clean_posts(spark, sf001)
    lex, shi = tables.sentiment_words(spark, sf001), tables.valence_shifters(spark, sf001)
    inline = st.add_score(cleaned, st.Dictionaries(lex, shi), method).select("id", "ingested_at", "sentiment_score")
    joined = st.add_score_by_join(cleaned, lex, shi, method).select("id", "ingested_at", "sentiment_score")
    diff = inline.alias("a").join(joined.alias("b"), ["id", "ingested_at"]).where(
        F.abs(F.col("a.sentiment_score") - F.col("b.sentiment_score")) > 1e-12)
    assert inline.count() == joined.count() and diff.count() == 0


def test_large_dictionaries_switch_to_the_join_path(spark, monkeypatch):
    lex = spark.createDataFrame([(f"w{i}", "0.10") for i in range(30)] + [("good", "0.70")],
                                "word string, polarity string").selectExpr("word", "cast(polarity as decimal(4,2)) polarity")
    monkeypatch.setattr(st, "MAX_LEXICON_ENTRIES", 10)
    assert not st.dictionaries_inline(lex, None)
    df = spark.createDataFrame([("good w1 w1",), ("",)], "cleaned string")
    got = sorted(r.sentiment_score for r in st.add_score_auto(df, lex, None, "lexicon").collect())
    assert got == [0.0, pytest.approx(0.8)]


@pytest.mark.parametrize("method", ["valence", "polarity", "lexicon"])
def test_fifty_thousand_opinion_words(spark, dicts, method):
    lex, shi = dicts
    many = lex.unionByName(spark.range(50_000).selectExpr("concat('w', id) word", "cast(0.10 as decimal(4,2)) polarity"))
    df = spark.createDataFrame([("not good w1 w49999 x",), ("w7 very w8",), ("",)], "cleaned string")
    scores = lambda scored: {r.cleaned: pytest.approx(r.sentiment_score) for r in scored.collect()}
    inline = st.add_score(df, st.Dictionaries(many, shi), method)
    assert scores(inline) == {r.cleaned: r.sentiment_score for r in st.add_score_by_join(df, many, shi, method).collect()}
    assert "from_json" not in inline._jdf.queryExecution().optimizedPlan().toString()
