"""Ingest jobs: uploaded CSV files, stored search pages, CSV export and the merged post table.

Jobs that write take an output folder; by default they use a folder for their
input under the shared work folder (``spark.checkpoint.dir``), so a rerun on
the same input replaces what the previous run wrote.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import sentiment as st
from postlens.operators import tokens as tk
from postlens.operators import trends as tr
from postlens.session import output_dir
from postlens.sources import csv_files, export, search_responses, tables
from postlens.sources.post_store import PostStore
from postlens.sources.tables import METRIC_FIELDS


# ---------------------------------------------------------------- uploads

def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed records of every uploaded CSV file as post rows."""
    return csv_files.csv_scan(tables.csv_uploads(spark, base_dir))


def upload_records(uploads: DataFrame, emoji_df: DataFrame,
                   records: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(posts, quarantine, rejected files) of an upload batch.

    posts: well-formed records of files with a text column whose text is not
    null, with cleaned text. quarantine: records whose field count differs
    from the header's. rejected: files without a text column or without any
    usable record. ``records`` are the parsed uploads, where they are stored already.
    """
    records = csv_files.parse_uploads(uploads) if records is None else records
    posts = records.where(F.col("well_formed") & F.col("has_text") & F.col("text").isNotNull())
    posts = tk.clean_posts(posts.select("upload_id", "record_no", *csv_files.POST_COLUMNS), emoji_df)
    posts = posts.select("upload_id", "record_no", "id", "text", "author_id", "created_at", "lang", "cleaned")
    quarantine = records.where(~F.col("well_formed")).select("upload_id", "record_no", "field_count", "header_fields")
    usable = posts.select("upload_id").distinct()
    has_text = F.array_contains(csv_files.header("content"), "text")
    reason = F.when(has_text, F.lit("no usable record")).otherwise(F.lit("no text column"))
    rejected = uploads.select("upload_id", "file_name", reason.alias("reason")).join(usable, "upload_id", "left_anti")
    return posts, quarantine, rejected


def csv_upload_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load uploads into a cleaned post table, listing rejected files and quarantined records.

    Parses each file once, into ``records``, and writes ``posts``, ``quarantine`` and
    ``rejected`` from there under the output folder (replacing the previous load).
    Returns the posts as read back.
    """
    target = out_dir or output_dir(spark, "csv_upload_ingest", base_dir)
    uploads = tables.csv_uploads(spark, base_dir)
    csv_files.parse_uploads(uploads).write.mode("overwrite").parquet(f"{target}/records")
    posts, quarantine, rejected = upload_records(uploads, tables.emoji_names(spark, base_dir),
                                                 spark.read.parquet(f"{target}/records"))
    posts.write.mode("overwrite").parquet(f"{target}/posts")
    quarantine.write.mode("overwrite").parquet(f"{target}/quarantine")
    rejected.write.mode("overwrite").parquet(f"{target}/rejected")
    return spark.read.parquet(f"{target}/posts")


def upload_trend_report(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The n fastest-rising hashtags among posts loaded from uploaded CSV files."""
    posts, _, _ = upload_records(tables.csv_uploads(spark, base_dir), tables.emoji_names(spark, base_dir))
    return tr.top_trending(tr.hashtag_summary(tr.trend_metrics(posts)), n)


# ---------------------------------------------------------------- search pages

def valid_hashtag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested tag of each stored page and whether it is a valid hashtag."""
    pages = tables.search_pages(spark, base_dir)
    return pages.select("page_id", search_responses.requested_tag("query").alias("tag"),
                        search_responses.search_tag_validity("query").alias("is_valid"))


def search_fetch_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit row per stored page: tag, validity, outcome, posts and low-quota flag."""
    return search_responses.fetch_log(tables.search_pages(spark, base_dir))


def response_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """One post row per element of each readable 200 page."""
    return search_responses.response_posts(tables.search_pages(spark, base_dir))


def search_page_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load stored pages into a cleaned post table with quarantine, error and quota logs.

    Writes ``posts``, ``quarantine`` (unreadable 200 bodies), ``errors``
    (non-200 pages) and ``low_quota`` (pages with fewer than 10 requests left)
    under the output folder and returns the posts as read back.
    """
    target = out_dir or output_dir(spark, "search_page_ingest", base_dir)
    pages = tables.search_pages(spark, base_dir)
    posts = search_responses.response_posts(pages, keep=("fetched_at",))
    posts = tk.clean_posts(posts, tables.emoji_names(spark, base_dir))
    log = search_responses.fetch_log(pages)
    posts.write.mode("overwrite").parquet(f"{target}/posts")
    log.where(F.col("outcome") == "unreadable").select("page_id", "fetched_at").write.mode("overwrite").parquet(
        f"{target}/quarantine")
    log.where(F.col("http_status") != 200).select("page_id", "fetched_at", "http_status", "outcome").write.mode(
        "overwrite").parquet(f"{target}/errors")
    log.where(F.col("low_quota")).select("page_id", "fetched_at", "tag").write.mode("overwrite").parquet(
        f"{target}/low_quota")
    return spark.read.parquet(f"{target}/posts")


# ---------------------------------------------------------------- export

FEED_EXPORT_COLUMNS = ["id", "author_id", "text", "created_at", "lang", "source",
                       *[f"public_metrics_{f}" for f in METRIC_FIELDS], "ingested_at"]


def csv_sink(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the landed feed as a CSV folder and return it read back (all strings)."""
    target = out_dir or output_dir(spark, "csv_sink", base_dir)
    feed = tables.feed_posts(spark, base_dir).select("id", "author_id", "text", "created_at", "lang", "source",
                                                     "public_metrics", "ingested_at")
    export.write_csv(feed, target)
    return export.read_csv(spark, target, FEED_EXPORT_COLUMNS)


def sentiment_export(spark: SparkSession, base_dir: str, method: str = st.DEFAULT_METHOD,
                     out_parent: str | None = None, run_date: date | None = None) -> DataFrame:
    """Score every landed post and export all columns plus scores to a dated CSV folder.

    The method is checked before any data is read. Returns id, text, cleaned,
    score and label as read back from the folder.
    """
    st.check_method(method)
    parent = out_parent or output_dir(spark, "sentiment_export", base_dir)
    target = export.dated_folder(parent, f"sentiment_{method}", run_date)
    feed = tables.feed_posts(spark, base_dir)
    scored = st.score_posts(feed, tables.emoji_names(spark, base_dir), tables.sentiment_words(spark, base_dir),
                            tables.valence_shifters(spark, base_dir), method)
    export.write_csv(scored, target)
    back = export.read_csv(spark, target, export.exported_names(scored))
    return back.select("id", "text", "cleaned", F.col("sentiment_score").cast("double").alias("sentiment_score"),
                       "sentiment_label")


# ---------------------------------------------------------------- merged post table

MERGED_COLUMNS = ["id", "author_id", "text", "created_at", "lang", "retweet_count", "reply_count",
                  "like_count", "quote_count", "origin", "arrived_at"]


def feed_candidates(feed: DataFrame) -> DataFrame:
    """Feed rows as merge candidates (arrival = ingested_at)."""
    return feed.select("id", "author_id", "text", "created_at", "lang",
                       *[F.col(f"public_metrics.{f}").cast("long").alias(f) for f in METRIC_FIELDS],
                       F.lit("feed").alias("origin"), F.col("ingested_at").alias("arrived_at"))


def search_candidates(pages: DataFrame) -> DataFrame:
    """Search-response rows as merge candidates (arrival = the page's fetched_at)."""
    rows = search_responses.response_posts(pages, keep=("fetched_at",))
    return rows.select("id", "author_id", "text", "created_at", "lang",
                       *[F.col(f"public_metrics_{f}").cast("long").alias(f) for f in METRIC_FIELDS],
                       F.lit("search").alias("origin"), F.col("fetched_at").alias("arrived_at"))


def upload_candidates(uploads: DataFrame, emoji_df: DataFrame) -> DataFrame:
    """Uploaded records with an id as merge candidates (arrival = the file's uploaded_at)."""
    posts, _, _ = upload_records(uploads, emoji_df)
    times = uploads.select("upload_id", "uploaded_at")
    return (posts.where(F.col("id").isNotNull()).join(times, "upload_id")
            .select("id", "author_id", "text", "created_at", "lang",
                    *[F.lit(None).cast("long").alias(f) for f in METRIC_FIELDS],
                    F.lit("upload").alias("origin"), F.col("uploaded_at").alias("arrived_at")))


def post_upsert_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert feed, search and upload candidates into one post table keyed by id.

    Each source is one idempotent batch of the store's log (keyed by source
    and input), so rerunning replaces batches rather than adding them twice.
    """
    target = out_dir or output_dir(spark, "post_upsert_merge", base_dir)
    store = PostStore(spark, target)
    source_key = hashlib.sha1(base_dir.encode("utf-8")).hexdigest()[:12]
    store.append(feed_candidates(tables.feed_posts(spark, base_dir)), f"feed-{source_key}")
    store.append(search_candidates(tables.search_pages(spark, base_dir)), f"search-{source_key}")
    store.append(upload_candidates(tables.csv_uploads(spark, base_dir), tables.emoji_names(spark, base_dir)),
                 f"upload-{source_key}")
    return store.refresh().select(*MERGED_COLUMNS, "versions")

