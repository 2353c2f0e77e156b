"""Stored responses of the recent-post search: parsing, outcomes and post rows.

Whether a body is a JSON object at all (not cut off, not an HTML error page) is judged
apart from its fields' types. Only the ``data`` array is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions import text as tx
from postlens.sources.tables import METRIC_FIELDS

LOW_QUOTA = 10
SEARCH_LANG_SUFFIX = " lang:en"
DEFAULT_LANG = "en"

# Counts are read as text, so one mistyped count becomes null and costs no post.
RESPONSE_SCHEMA = T.StructType([T.StructField("data", T.ArrayType(T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("public_metrics", T.StructType([T.StructField(f, T.StringType()) for f in METRIC_FIELDS])),
])))])

USERS_SCHEMA = "includes struct<users: array<struct<id: string, username: string>>>"


def is_json_object(body: Column) -> Column:
    """Whether a body is exactly one JSON object: as an array's content it must be the only element."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    only = F.try_variant_get(wrapped, "$[1]", "variant").isNull() & F.rtrim(body).endswith("}")
    return F.coalesce(only & F.schema_of_variant(F.try_variant_get(wrapped, "$[0]", "variant")).startswith("OBJECT"), F.lit(False))


def with_parsed(pages: DataFrame) -> DataFrame:
    """Adds ``_resp`` (parsed body) and ``readable`` (body is a JSON object)."""
    body = F.regexp_replace("body", r"\s+\z", "")
    return pages.withColumn("_resp", F.from_json("body", RESPONSE_SCHEMA)).withColumn("readable", is_json_object(body))


def requested_tag(query: Column | str = "query") -> Column:
    """The search tag: the query without ' lang:en' at its very end."""
    q = F.col(query) if isinstance(query, str) else query
    return F.regexp_replace(q, SEARCH_LANG_SUFFIX + r"\z", "")


def search_tag_validity(query: Column | str = "query") -> Column:
    """True when the requested tag passes the hashtag rule."""
    return tx.valid_hashtag(requested_tag(query))


def fetch_log(pages: DataFrame) -> DataFrame:
    """One audit row per stored page: tag, validity, outcome, post count and low-quota flag."""
    parsed = with_parsed(pages)
    n_data = F.coalesce(F.size(F.col("_resp.data")), F.lit(0))
    has_data = F.col("_resp.data").isNotNull() & (n_data > 0)
    outcome = (F.when(F.col("http_status") == 429, F.lit("rate_limited"))
               .when(F.col("http_status") != 200, F.lit("error"))
               .when(~F.col("readable"), F.lit("unreadable"))
               .when(~has_data, F.lit("empty"))
               .otherwise(F.lit("ok")))
    return parsed.select(
        "page_id", "fetched_at", requested_tag("query").alias("tag"), search_tag_validity("query").alias("is_valid"),
        "http_status", outcome.alias("outcome"),
        F.when(outcome == "ok", n_data).otherwise(F.lit(0)).cast("long").alias("posts"),
        F.coalesce(F.col("rate_limit_remaining") < LOW_QUOTA, F.lit(False)).alias("low_quota"))


def response_posts(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One post row per element of ``data`` of readable 200 pages, metrics flattened."""
    ok = with_parsed(pages.where(F.col("http_status") == 200)).where(F.col("readable"))
    exploded = ok.select("page_id", *keep, F.posexplode(F.col("_resp.data")).alias("pos", "e"))
    return exploded.select(
        "page_id", F.col("pos").cast("int").alias("pos"),
        F.col("e.id").alias("id"), F.col("e.text").alias("text"), F.col("e.author_id").alias("author_id"),
        F.col("e.created_at").alias("created_at"),
        F.coalesce(F.col("e.lang"), F.lit(DEFAULT_LANG)).alias("lang"),
        *[F.col(f"e.public_metrics.{f}").try_cast("long").alias(f"public_metrics_{f}") for f in METRIC_FIELDS],
        *keep)


def response_users(pages: DataFrame) -> DataFrame:
    """id, username and fetched_at of each user record in readable 200 pages that has both names."""
    ok = with_parsed(pages.where(F.col("http_status") == 200)).where(F.col("readable"))
    users = ok.select("fetched_at", F.inline(F.from_json("body", USERS_SCHEMA)["includes"]["users"]))
    return users.where(F.col("id").isNotNull() & F.col("username").isNotNull())
