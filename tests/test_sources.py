"""Uploaded CSV parsing, stored search responses and the CSV export round trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postlens.plans import ingest
from postlens.sources import csv_files, export, search_responses
from postlens.sources.post_store import PostStore

# Made-up upload files for the test: BOM, CRLF, quoting, NA, stray and missing fields.
FILE_A = ('\ufeffid,text,author_id,created_at\r\n'
          '1874877744853025042,"hello, world",7,2024-03-01T16:14:47Z\r\n'
          '2,"line one\nline ""two""",8,2024/03/01 10:00:00\r\n'
          '3,NA,NA,\r\n'
          '4,  padded  ,9,2024-03-01 10:00:00,extra,fields\r\n'
          '5,short\r\n'
          '6,,10,20240301100000\r\n')
FILE_B = 'text,created_at,author_id,id,place\nplain #Tag,2024-03-02 11:00:00,11,7,home\n'
FILE_C = 'id,body,author_id\n8,no text column here,12\n'


def uploads(spark):
    return spark.createDataFrame(
        [(1, "a.csv", dt.datetime(2024, 3, 5), FILE_A), (2, "b.csv", dt.datetime(2024, 3, 6), FILE_B),
         (3, "c.csv", dt.datetime(2024, 3, 7), FILE_C)],
        "upload_id long, file_name string, uploaded_at timestamp, content string")


def test_csv_scan_records(spark):
    rows = {(r.upload_id, r.record_no): r for r in csv_files.csv_scan(uploads(spark)).collect()}
    assert set(rows) == {(1, 1), (1, 2), (1, 3), (1, 6), (2, 1), (3, 1)}
    assert rows[(1, 1)].id == "1874877744853025042" and rows[(1, 1)].text == "hello, world"
    assert rows[(1, 2)].text == 'line one\nline "two"'
    assert rows[(1, 3)].text is None and rows[(1, 3)].author_id is None and rows[(1, 3)].created_at is None
    assert rows[(1, 6)].text is None
    assert rows[(2, 1)].id == "7" and rows[(2, 1)].text == "plain #Tag" and rows[(2, 1)].lang is None
    assert rows[(3, 1)].text is None


def test_upload_ingest_quarantines_and_rejects(spark):
    posts, quarantine, rejected = ingest.upload_records(uploads(spark), spark.createDataFrame([], "emoji string, name string"))
    assert sorted((r.upload_id, r.record_no) for r in posts.collect()) == [(1, 1), (1, 2), (2, 1)]
    assert sorted((r.upload_id, r.record_no) for r in quarantine.collect()) == [(1, 4), (1, 5)]
    assert {(r.upload_id, r.reason) for r in rejected.collect()} == {(3, "no text column")}
    assert {r.cleaned for r in posts.collect()} == {"hello world", "line one line two", "plain tag"}


def pages(spark):
    bodies = [
        (1, 200, '{"data":[{"id":"1","text":"Good day #Spark @ann \\u00e9","author_id":"7",'
                 '"created_at":"2024-01-01T10:15:00.000Z","public_metrics":{"retweet_count":1,"reply_count":0,'
                 '"like_count":3,"quote_count":0}},{"id":"2","text":"x","author_id":"8","lang":"fr"}]}', 50),
        (2, 200, '{"meta":{"result_count":0}}', 9),
        (3, 429, '{"title":"Too Many Requests","status":429}', 0),
        (4, 200, '{"data":[{"id":"1"', None),
        (5, 503, None, None),
        (6, 503, '<html>busy</html>', 12),
    ]
    return spark.createDataFrame(
        [(p, f"#Tag{p} lang:en", dt.datetime(2024, 1, 2), s, q, b) for p, s, b, q in bodies],
        "page_id long, query string, fetched_at timestamp, http_status int, rate_limit_remaining int, body string")


def test_response_rows(spark):
    rows = search_responses.response_posts(pages(spark)).orderBy("page_id", "pos").collect()
    assert [(r.page_id, r.pos, r.id) for r in rows] == [(1, 0, "1"), (1, 1, "2")]
    assert rows[0].text == "Good day #Spark @ann é" and rows[0].lang == "en" and rows[0].public_metrics_like_count == 3
    assert rows[1].lang == "fr" and rows[1].created_at is None and rows[1].public_metrics_like_count is None


def test_fetch_log_outcomes(spark):
    log = {r.page_id: r for r in search_responses.fetch_log(pages(spark)).collect()}
    assert {p: (r.outcome, r.posts, r.low_quota) for p, r in log.items()} == {
        1: ("ok", 2, False), 2: ("empty", 0, True), 3: ("rate_limited", 0, True), 4: ("unreadable", 0, False),
        5: ("error", 0, False), 6: ("error", 0, False)}
    assert log[1].tag == "#Tag1" and log[1].is_valid


def test_csv_export_round_trip(spark, scratch):
    # Made-up rows with the characters a CSV writer must protect.
    rows = [("1", 'a, "quoted"\nline', "  edges  ", dt.datetime(2024, 3, 1, 0, 2, 9, 740593)),
            ("2", "", None, dt.datetime(2024, 3, 1, 1, 0, 0)),
            ("3", "emoji 😂 and tab\t", "x", None)]
    df = spark.createDataFrame(rows, "id string, text string, other string, ingested_at timestamp")
    export.write_csv(df, f"{scratch}/out")
    back = {r.id: r for r in export.read_csv(spark, f"{scratch}/out", export.exported_names(df)).collect()}
    assert back["1"].text == 'a, "quoted"\nline' and back["1"].other == "  edges  "
    assert back["1"].ingested_at == "2024-03-01T00:02:09.740593Z"
    assert back["2"].text == "" and back["2"].other is None
    assert back["3"].text == "emoji 😂 and tab\t" and back["3"].ingested_at is None


def test_post_store_is_idempotent_and_order_free(spark, scratch):
    cols = "id string, text string, arrived_at timestamp"
    t = dt.datetime(2024, 1, 1)
    b1 = spark.createDataFrame([("a", "old", t), ("b", "only", t)], cols)
    b2 = spark.createDataFrame([("a", "new", t + dt.timedelta(hours=1))], cols)
    one = PostStore(spark, f"{scratch}/one")
    one.merge(b2, "second")
    folded = {r.id: (r.text, r.versions) for r in one.merge(b1, "first").collect()}
    one.merge(b1, "first")
    got = {r.id: (r.text, r.versions) for r in one.current().collect()}
    assert got == folded == {"a": ("new", 2), "b": ("only", 1)}
    other = PostStore(spark, f"{scratch}/other")
    other.merge(b1.unionByName(b2), "all")
    assert {r.id: (r.text, r.versions) for r in other.current().collect()} == got


def test_merged_post_table_counts_every_candidate(spark, sf0001, scratch):
    merged = ingest.post_upsert_merge(spark, sf0001, out_dir=f"{scratch}/merged")
    again = ingest.post_upsert_merge(spark, sf0001, out_dir=f"{scratch}/merged")
    assert merged.count() == again.count() == merged.select("id").distinct().count()
    total = merged.agg(F.sum("versions")).first()[0]
    assert total == again.agg(F.sum("versions")).first()[0]


def test_exported_files_stay_small(spark, scratch, monkeypatch):
    monkeypatch.setattr(export, "MAX_FILE_ROWS", 10)
    rows = spark.range(0, 95, 1, 1).select(F.col("id").cast("string").alias("id"), F.lit("two\nlines").alias("text"))
    export.write_csv(rows, f"{scratch}/csv")
    back = export.read_csv(spark, f"{scratch}/csv", ["id", "text"])
    assert len(back.inputFiles()) == 10
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
