"""Golden cases for the column expressions: cleaning, extraction, times, labels and display."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.functions import time as tm
from postlens.operators import sentiment as st

EMOJI = [("😂", "face with tears of joy"), ("😥", "sad but relieved face"), ("☹️", "frowny face")]

CLEANING = [
    ("Loving #DataScience with @Bob! https://t.co/x", "loving datascience with"),
    ("so good😂", "so good face with tears of joy"),
    ("ship it 🚀", "ship it"),
    ("😥", "sad but relieved face"),
    ("I don't like it", "i don t like it"),
    ("#big_data", "big data"),
    ("#a#b", "ab"),
    ("#AI #ai", "ai ai"),
    ("mail bob@example.com", "mail bob com"),
    ("awww.so cute", "a cute"),
    ("HTTP://X.COM/#Frag ok", "ok"),
    ("Café #Niño 日本語", "café niño 日本語"),
    ("3.5 stars, 10/10", "3 5 stars 10 10"),
    ("!!!", ""),
    ("  x　y\t z\n ", "x y z"),
    ("☹️ sad", "frowny face sad"),
    ("☹ sad", "sad"),
    ("", ""),
    (None, ""),
]


@pytest.fixture(scope="module")
def emoji_df(spark):
    return spark.createDataFrame(EMOJI, "emoji string, name string")


def test_cleaning_golden_cases(spark, emoji_df):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEANING)], "i int, text string")
    out = df.select("i", tx.clean_text("text", tx.emoji_replacements(emoji_df)).alias("c")).collect()
    got = {r.i: r.c for r in out}
    for i, (_, expected) in enumerate(CLEANING):
        assert got[i] == expected, (CLEANING[i][0], got[i])


def test_cleaning_is_idempotent(spark, emoji_df):
    reps = tx.emoji_replacements(emoji_df)
    df = spark.createDataFrame([(t,) for t, _ in CLEANING], "text string")
    once = df.select(tx.clean_text("text", reps).alias("c"))
    twice = once.select("c", tx.clean_text("c", reps).alias("c2"))
    assert all(r.c == r.c2 for r in twice.collect())


def test_each_step_feeds_the_next(spark, emoji_df):
    chain = tx.cleaning_chain("text", tx.emoji_replacements(emoji_df))
    assert [name for name, _ in chain] == list(tx.CLEANING_STEPS)
    df = spark.createDataFrame([("Hi 😂 @Ann www.x.io #Tag!",)], "text string")
    row = df.select(*[c.alias(n) for n, c in chain]).first()
    assert row.emoji_to_words == "Hi  face_with_tears_of_joy  @Ann www.x.io #Tag!"
    assert row.lowercase == "hi  face_with_tears_of_joy  @ann www.x.io #tag!"
    assert row.strip_urls == "hi  face_with_tears_of_joy  @ann   #tag!"
    assert row.strip_mentions == "hi  face_with_tears_of_joy      #tag!"
    assert row.unwrap_hashtags == "hi  face_with_tears_of_joy      tag!"
    assert row.squish_whitespace == "hi face with tears of joy tag"


@pytest.mark.parametrize("text,tags,handles", [
    ("Loving #DataScience with @Bob!", ["datascience"], ["@Bob"]),
    ("#a#b", ["a", "b"], []),
    ("#AI #ai", ["ai", "ai"], []),
    ("HTTP://X.COM/#Frag ok", ["frag"], []),
    ("Café #Niño #Café", ["niño", "café"], []),
    ("mail bob@example.com", [], ["@example"]),
    ("RT @HelpDesk: ping @helpdesk", [], ["@HelpDesk", "@helpdesk"]),
    ("# alone @ alone", [], []),
])
def test_hashtags_and_mentions(spark, text, tags, handles):
    row = spark.createDataFrame([(text,)], "t string").select(
        tx.hashtags("t").alias("h"), tx.mentions("t").alias("m")).first()
    assert row.h == tags and row.m == handles


UTC = dt.timezone.utc


@pytest.mark.parametrize("raw,expected", [
    ("2024-01-01T10:15:00.000Z", dt.datetime(2024, 1, 1, 10, 15)),
    ("2024-01-01T12:15:00+02:00", dt.datetime(2024, 1, 1, 10, 15)),
    ("2024-01-01T08:45:00-01:30", dt.datetime(2024, 1, 1, 10, 15)),
    ("2024/01/01 10:15:00", dt.datetime(2024, 1, 1, 10, 15)),
    ("20240101101500", dt.datetime(2024, 1, 1, 10, 15)),
    (" 2024-01-01 10:15:00 ", dt.datetime(2024, 1, 1, 10, 15)),
    ("2024-01-01T10:15:00.123456Z", dt.datetime(2024, 1, 1, 10, 15, 0, 123456)),
    ("2024-01-01T10:15:00.1234567Z", dt.datetime(2024, 1, 1, 10, 15, 0, 123456)),
    ("2024-01-01", None), ("10:15:00", None), ("junk", None), ("0000-00-00 00:00:00", None),
    ("2024-02-30 10:00:00", None), ("2024-01-01 25:00:00", None), ("", None), (None, None),
])
def test_parse_created_at(spark, raw, expected):
    row = spark.createDataFrame([(raw,)], "s string").select(
        F.unix_micros(tm.parse_created_at("s")).alias("m")).first()
    if expected is None:
        assert row.m is None
    else:
        assert row.m == int(expected.replace(tzinfo=UTC).timestamp() * 1_000_000)


def test_time_buckets(spark):
    df = spark.createDataFrame([("2024-01-10 07:30:00",), ("2024-01-10 23:10:00",), ("2024-01-07 00:00:00",)], "s string")
    ts = tm.parse_created_at("s")
    rows = df.select(F.unix_micros(tm.time_bucket(ts, "1 hour")).alias("h"),
                     F.unix_micros(tm.time_bucket(ts, "5 hours")).alias("h5"),
                     F.unix_micros(tm.time_bucket(ts, "week")).alias("w")).collect()

    def micros(*a):
        return int(dt.datetime(*a, tzinfo=UTC).timestamp() * 1_000_000)

    assert [tuple(r) for r in rows] == [
        (micros(2024, 1, 10, 7), micros(2024, 1, 10, 5), micros(2024, 1, 7)),
        (micros(2024, 1, 10, 23), micros(2024, 1, 10, 20), micros(2024, 1, 7)),
        (micros(2024, 1, 7), micros(2024, 1, 7), micros(2024, 1, 7)),
    ]
    with pytest.raises(ValueError):
        tm.time_bucket(ts, "3 days")


@pytest.mark.parametrize("tag,ok", [
    ("dataScience", True), ("#a_1", True), ("123", True), ("a" * 50, True),
    (None, False), ("", False), ("#", False), ("##a", False), ("a b", False), ("café", False), ("a" * 51, False),
])
def test_valid_hashtag(spark, tag, ok):
    assert spark.createDataFrame([(tag,)], "t string").select(tx.valid_hashtag("t")).first()[0] is ok


def test_labels_rounding_and_truncation(spark):
    scores = [-0.1001, -0.1, 0.0, 0.0999, 0.1, None, float("nan")]
    df = spark.createDataFrame([(s,) for s in scores], "s double")
    labels = [r[0] for r in df.select(st.sentiment_label("s")).collect()]
    assert labels == ["Negative", "Neutral", "Neutral", "Neutral", "Positive", None, None]
    rounded = spark.createDataFrame([(0.0125,), (0.0135,), (None,), (-0.49497,)], "s double").select(
        st.round_score("s")).collect()
    assert [r[0] for r in rounded[:3]] == [0.012, 0.014, None] and math.isclose(rounded[3][0], -0.495)
    long_text = "x" * 71
    out = spark.createDataFrame([(long_text,), ("y" * 70,), (None,)], "t string").select(
        tx.truncate_text("t")).collect()
    assert out[0][0] == "x" * 67 + "..." and out[1][0] == "y" * 70 and out[2][0] is None


def test_emoji_are_found_without_splitting_texts(spark):
    # Splitting would compile the pattern for every text. The first sign of a listed emoji may also stand alone.
    reps = tx.emoji_replacements(spark.createDataFrame([("☠️", "skull"), ("👍", "up"), ("👍🏽", "up tan")], "emoji string, name string"))
    df = spark.createDataFrame([("a☠b\n☠️👍🏽👍c",), ("",), ("plain",), (None,)], "text string")
    named = df.select(tx.emoji_to_words("text", reps).alias("x"))
    assert [r.x for r in named.collect()] == ["a☠b\n skull  up_tan  up c", "", "plain", None]
    assert "split(" not in named._jdf.queryExecution().executedPlan().toString()


def test_neighbouring_emoji_share_a_range(spark):
    # Each range is tried on every character of a text. Letters between two listed ones stay outside.
    assert tx._ranges(set("az😀😂😥☹")) == r"\x{61}-\x{61}\x{7a}-\x{7a}\x{2639}-\x{2639}\x{1f600}-\x{1f625}"
    row = spark.createDataFrame([("a😁b😀😂mz😥☹c",)], "t string")
    names = [(x, f"<{i}>") for i, x in enumerate("az😀😂😥")]
    assert row.select(tx.emoji_to_words("t", names)).first()[0] == "<0>😁b<2><3>m<1><4>☹c"
