"""Stored orders of the feed, so that a search or a page reads only its own part."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.functions import time as tm
from postlens.operators.posts import normalize_tag
from postlens.plans.feed import current_posts
from postlens.plans.sentiment import post_table
from postlens.session import output_dir
from postlens.sources.output_sets import OutputSets

SHELVES = 64
INDEX_COLUMNS = ["hashtag", "rank", "id", "author_id", "text", "created_at", "created_ts", "lang"]


def _shelf(hashtag: Column) -> Column:
    return (F.crc32(hashtag.cast("binary")) % SHELVES).cast("int")


def _index_sets(spark: SparkSession, base_dir: str, out_dir: str | None) -> OutputSets:
    return OutputSets(spark, out_dir or output_dir(spark, "hashtag_index", base_dir))


def hashtag_index(spark: SparkSession, base_dir: str, out_dir: str | None = None, lang: str = "en") -> DataFrame:
    """Store all current posts of a language by hashtag, newest first, and return them as read back.

    Posts are ranked per hashtag and day, and each day is offset by the posts of later ones, so that no task sorts all
    posts of a frequent hashtag. Files are sorted by hashtag and rank and lie in one folder per group of hashtags.
    """
    posts = current_posts(spark, base_dir, "author_id", "text", "created_at", "lang").where(F.col("lang") == lang)
    tagged = posts.select("id", "author_id", "text", "created_at", tm.parse_created_at("created_at").alias("created_ts"), "lang",
                          F.explode(F.array_distinct(tx.hashtags("text"))).alias("hashtag"))
    # Posts without a usable time come last.
    dated = tagged.withColumn("day", F.coalesce(F.unix_date(tm.utc_date("created_ts")), F.lit(-(1 << 31))))
    newest = Window.partitionBy("hashtag", "day").orderBy(F.desc("created_ts"), F.asc("id"))
    later = Window.partitionBy("hashtag").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = dated.groupBy("hashtag", "day").agg(F.count(F.lit(1)).alias("posts")).select(
        "hashtag", "day", F.coalesce(F.sum("posts").over(later), F.lit(0)).alias("offset"))
    ranked = dated.withColumn("in_day", F.row_number().over(newest)).join(offsets, ["hashtag", "day"]).withColumn(
        "rank", (F.col("in_day") + F.col("offset")).cast("int")).withColumn("shelf", _shelf(F.col("hashtag")))
    order = ["shelf", "hashtag", "rank"]
    new = _index_sets(spark, base_dir, out_dir).start()
    index = new.write("posts", ranked.select("shelf", *INDEX_COLUMNS).repartitionByRange(*order).sortWithinPartitions(*order), ["shelf"])
    new.publish()
    return index.select(*INDEX_COLUMNS)


def search_index(spark: SparkSession, base_dir: str, tag: str, n: int = 100, out_dir: str | None = None) -> DataFrame:
    """The newest ``n`` posts with a hashtag, from the stored index: only that hashtag's folder is read."""
    hashtag = F.lit(normalize_tag(tag))
    return _index_sets(spark, base_dir, out_dir).read("posts").where(
        (F.col("shelf") == _shelf(hashtag)) & (F.col("hashtag") == hashtag) & (F.col("rank") <= n)).select(
        "id", "author_id", "text", "created_at", "created_ts", "lang", "rank")


def _report_sets(spark: SparkSession, base_dir: str, out_dir: str | None) -> OutputSets:
    return OutputSets(spark, out_dir or output_dir(spark, "report_pages", base_dir))


def report_page_index(spark: SparkSession, base_dir: str, sort_col: str = "sentiment_score", descending: bool = True,
                      page_size: int = 10, out_dir: str | None = None) -> DataFrame:
    """Store the sorted post report and return where each page begins.

    The report is sorted in ranges, one folder each. A small table holds each range's first row number, which
    turns a row's place in its range into its place in the whole report.
    """
    key = F.col(sort_col).desc_nulls_last() if descending else F.col(sort_col).asc_nulls_last()
    order = [key, F.asc("id"), F.asc("ingested_at")]
    # The low 33 bits number the rows of a task.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    new = _report_sets(spark, base_dir, out_dir).start()
    report = new.write("report", post_table(spark, base_dir).repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", place).withColumn("range", F.spark_partition_id()), ["range"])
    sizes = report.groupBy("range").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = new.write("ranges", sizes.withColumn("first_row", F.coalesce(F.sum("rows").over(before), F.lit(0))))
    new.publish()
    total = ranges.agg(F.sum("rows")).first()[0] or 0
    # One row per range of the sorted report.
    row = F.col("first_row") + F.col("place")
    return report.join(F.broadcast(ranges.select("range", "first_row")), "range").where(row % page_size == 0).select(
        F.floor(row / page_size).alias("page"), F.least(F.lit(page_size), F.lit(total) - row).cast("int").alias("rows"),
        F.col(sort_col).alias("first_score"), F.col("id").alias("first_id"), F.col("ingested_at").alias("first_ingested_at"))


def stored_page(spark: SparkSession, base_dir: str, page: int, page_size: int = 10, out_dir: str | None = None) -> DataFrame:
    """Any page (from 0) of the stored report, with row_no (from 1): only the ranges that it lies in are read."""
    sets = _report_sets(spark, base_dir, out_dir)
    first, end = page * page_size, (page + 1) * page_size
    ranges = sets.read("ranges").where((F.col("first_row") < end) & (F.col("first_row") + F.col("rows") > first)).collect()
    report = sets.read("report")
    wanted = F.lit(False)
    number = F.lit(None).cast("long")
    for r in ranges:
        own = F.col("range") == r.range
        wanted = wanted | own & F.col("place").between(first - r.first_row, end - 1 - r.first_row)
        number = F.when(own, F.col("place") + r.first_row + 1).otherwise(number)
    return report.where(wanted).select(number.alias("row_no"), *[c for c in report.columns if c not in ("place", "range")])
