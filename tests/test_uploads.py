"""The upload path's trend ranking against a plain-Python recomputation from the same files."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

import duckdb

from postlens.plans import ingest
from postlens.sources import csv_files

TAG = re.compile(r"#([^\W]+)")
TIME = re.compile(r"\s*(\d{4})\D*(\d{2})\D*(\d{2})\D*(\d{2})\D*(\d{2})\D*(\d{2})(?:\.(\d+))?(Z|[+-]\d{2}:\d{2})?\s*")


def parse_time(raw):
    m = TIME.fullmatch(raw or "")
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")[:6]))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def parse_csv_text(content):
    """Header and numbered data records, read by Python's own CSV reader."""
    csv.field_size_limit(10_000_000)
    rows = [r for r in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline="")) if r]
    return [x.strip() for x in rows[0]] if rows else [], list(enumerate(rows[1:], 1))


def brute_force_records(files):
    """(upload_id, record_no, id, text, author_id, created_at, lang) of all well-formed records."""
    out = []
    for upload_id, content in files:
        header, records = parse_csv_text(content)
        for number, fields in records:
            if len(fields) == len(header):
                row = {k: v.strip() for k, v in zip(header, fields)}
                out.append((upload_id, number, *(None if row.get(c) in (None, "", "NA") else row[c] for c in csv_files.POST_COLUMNS)))
    return sorted(out, key=str)


def test_records_match_pythons_reader(spark, sf001):
    files = duckdb.sql(f"SELECT upload_id, content FROM '{sf001}/csv_uploads.parquet'").fetchall()
    # Made-up files with unusual quoting, line ends and lengths.
    files += [(-1, 'id,text\r\n1,"a ""b"", c\nd"\r\n\r\n2, x"y \r\n3,"open, \n'), (-2, "text,id\n" + "long " * 60_000 + ",1\n"),
              (-3, 'id,text\n1,"' + '""' * 50_000 + '"\n2,,\n3,\n'), (-4, ""), (-5, "text"), (-6, 'id,"text"\n1,"a"b\n,\n')]
    got = csv_files.csv_scan(spark.createDataFrame(files, "upload_id long, content string"))
    assert sorted(map(tuple, got.collect()), key=str) == brute_force_records(files)
    assert "Pandas" not in got._jdf.queryExecution().executedPlan().toString()


def test_rejected_files_name_their_reason(spark, tmp_path):
    # Made-up uploads: a header alone, no text column, a null file, and a usable one.
    files = [(1, "a.csv", "id,text\n"), (2, "b.csv", "id,body\n1,x\n"), (3, "c.csv", None), (4, "d.csv", "id,text\n1,x\n1,x,y\n")]
    spark.createDataFrame(files, "upload_id long, file_name string, content string").write.parquet(f"{tmp_path}/in/csv_uploads.parquet")
    spark.createDataFrame([], "emoji string, name string").write.parquet(f"{tmp_path}/in/emoji_names.parquet")
    posts = ingest.csv_upload_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert [(r.upload_id, r.record_no, r.text, r.cleaned) for r in posts.collect()] == [(4, 1, "x", "x")]
    reasons = {r.upload_id: r.reason for r in spark.read.parquet(f"{tmp_path}/out/rejected").collect()}
    assert reasons == {1: "no usable record", 2: "no text column", 3: "no text column"}
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()] == [(4, 2, 3, 2)]


def brute_force_top(files, n=10):
    vol = {}
    for content in files:
        header, records = parse_csv_text(content)
        if "text" not in header:
            continue
        cols = {c: i for i, c in enumerate(header)}
        for _, fields in records:
            if len(fields) != len(header):
                continue
            text = fields[cols["text"]].strip()
            if text in ("", "NA"):
                continue
            created = fields[cols["created_at"]].strip() if "created_at" in cols else None
            ts = parse_time(None if created in ("", "NA") else created)
            if ts is None:
                continue
            hour = ts.replace(minute=0, second=0, microsecond=0)
            tags = [t.lower() for t in TAG.findall(text)] or ["no_hashtag"]
            for tag in tags:
                vol[(tag, hour)] = vol.get((tag, hour), 0) + 1
    summary = {}
    for (tag, hour) in sorted(vol):
        prev = summary.get(tag)
        v = vol[(tag, hour)]
        if prev is None:
            summary[tag] = [v, 0, v]
        else:
            prev[0] += v
            prev[1] = max(prev[1], v - prev[2])
            prev[2] = v
    ranked = sorted(summary.items(), key=lambda kv: (-kv[1][1], kv[0]))[:n]
    return [(tag, s[0], s[1], i + 1) for i, (tag, s) in enumerate(ranked)]


def test_upload_trend_report_matches_plain_python(spark, sf001):
    files = [r[0] for r in duckdb.sql(f"SELECT content FROM '{sf001}/csv_uploads.parquet'").fetchall()]
    expected = brute_force_top(files)
    got = [tuple(r) for r in ingest.upload_trend_report(spark, sf001).orderBy("rank").collect()]
    assert got == expected
