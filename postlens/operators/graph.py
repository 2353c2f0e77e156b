"""Mention network operators: edges, vertices, weighted multigraph and influence.

Edges come from a narrow ``posexplode`` of each post's mentions. Everything
else aggregates the (src, dst) pairs first, so a handle mentioned by a large
share of all posts is reduced by map-side partial counts before any exchange,
and the per-vertex step works on pair counts rather than raw edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.operators.approx import distinct_estimate
from postlens.operators.trends import require_columns
from postlens.session import ensure_checkpoint_dir


def mention_edges(posts: DataFrame, text_col: str = "text", author_col: str = "author_id",
                  keep: tuple[str, ...] = ("id", "ingested_at")) -> DataFrame:
    """One edge per mention occurrence: src (author id), dst (@handle as written), keys, pos."""
    require_columns(posts, text_col, author_col, *keep)
    authored = posts.where(F.col(author_col).isNotNull())
    return authored.select(
        F.col(author_col).alias("src"), *keep,
        F.posexplode(tx.mentions(text_col)).alias("pos", "dst"),
    ).select("src", "dst", *keep, F.col("pos").cast("int").alias("pos"))


def mention_pairs(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs with their edge count as ``weight``."""
    require_columns(edges, "src", "dst")
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def _roles(pairs: DataFrame) -> DataFrame:
    """Each pair as two vertex rows: the source's outgoing and the target's incoming counts."""
    return pairs.select(F.explode(F.array(
        F.struct(F.col("src").alias("name"), F.lit(True).alias("is_src"), F.col("weight").alias("made"),
                 F.lit(0).cast("long").alias("received"), F.lit(0).cast("long").alias("pair_in")),
        F.struct(F.col("dst").alias("name"), F.lit(False).alias("is_src"), F.lit(0).cast("long").alias("made"),
                 F.col("weight").alias("received"), F.lit(1).cast("long").alias("pair_in")),
    )).alias("r")).select("r.*")


def mention_vertices(edges: DataFrame) -> DataFrame:
    """Every distinct edge endpoint; ``is_author`` when it occurs as a source."""
    require_columns(edges, "src", "dst")
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("name"), F.lit(True).alias("is_author")),
        F.struct(F.col("dst").alias("name"), F.lit(False).alias("is_author")),
    )).alias("v")).select("v.*")
    return ends.groupBy("name").agg(F.max("is_author").alias("is_author"))


def mention_influence(pairs: DataFrame) -> DataFrame:
    """Per vertex: mentions received, distinct mentioners and mentions made (zeros, never null)."""
    require_columns(pairs, "src", "dst", "weight")
    return _roles(pairs).groupBy("name").agg(
        F.sum("received").cast("long").alias("mentions_received"),
        F.sum("pair_in").cast("long").alias("mentioners"),
        F.sum("made").cast("long").alias("mentions_made"))


def mention_sentiment(scored_edges: DataFrame) -> DataFrame:
    """Per mentioned handle: edges, distinct mentioners, mean score and Negative share.

    Aggregates (dst, src) first, then dst, so distinct mentioners need no
    separate distinct aggregation.
    """
    require_columns(scored_edges, "src", "dst", "sentiment_score", "sentiment_label")
    per_pair = scored_edges.groupBy("dst", "src").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("sentiment_score").alias("n_scored"),
        F.sum("sentiment_score").alias("score_sum"),
        F.sum(F.when(F.col("sentiment_label") == "Negative", 1).otherwise(0)).alias("negative"))
    per_dst = per_pair.groupBy("dst").agg(
        F.sum("n").cast("long").alias("mentions"),
        F.count(F.lit(1)).cast("long").alias("mentioners"),
        (F.sum("score_sum") / F.sum("n_scored")).alias("mean_score"),
        (F.sum("negative") / F.sum("n")).alias("negative_share"))
    return per_dst.select(F.col("dst").alias("handle"), "mentions", "mentioners", "mean_score", "negative_share")


def approx_mention_reach(edges: DataFrame) -> DataFrame:
    """Estimated distinct mentioners per handle (sketch for large audiences, exact for small)."""
    require_columns(edges, "src", "dst")
    est = distinct_estimate(edges, "dst", "src", "est_mentioners")
    return est.withColumnRenamed("dst", "handle")


def account_edges(edges: DataFrame, users: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Mention edges between account ids: ``dst`` handles replaced by the id of the user who bears the name.

    ``users`` has id, username and fetched_at. Case doesn't matter. A name that several ids have
    borne belongs to the one fetched last, then to the greatest id. Mentions of unknown names drop out,
    or keep the lower-case handle.
    """
    require_columns(edges, "src", "dst")
    require_columns(users, "id", "username", "fetched_at")
    owners = users.groupBy(F.concat(F.lit("@"), F.lower("username")).alias("handle")).agg(F.max(F.struct("fetched_at", "id"))["id"].alias("owner"))
    named = edges.select("src", F.lower("dst").alias("handle")).join(owners, "handle", "left" if keep_unknown else "inner")
    return named.select("src", F.coalesce("owner", "handle").alias("dst"))


def page_rank(pairs: DataFrame, damping: float = 0.85, tolerance: float = 1e-6, max_steps: int = 200) -> DataFrame:
    """PageRank of every vertex of a weighted graph: name and rank; ranks sum to 1.

    ``pairs`` has src, dst and weight, each pair once. What vertices without outgoing edges hold is
    shared out to all. Steps repeat until no rank changes by more than ``tolerance`` of itself. Each step
    is one join and one aggregation, its result is checkpointed, and only two sums reach the driver.
    """
    require_columns(pairs, "src", "dst", "weight")
    ensure_checkpoint_dir(pairs.sparkSession)
    made = pairs.groupBy("src").agg(F.sum("weight").alias("made"))
    links = pairs.join(made, "src").select("src", "dst", (F.col("weight") / F.col("made")).alias("share")).checkpoint()
    names = links.select(F.explode(F.array("src", "dst")).alias("name")).distinct()
    # At first all vertices are equal: nothing has flowed yet.
    state = names.select("name", F.lit(0.0).alias("flow"), F.lit(None).cast("double").alias("before")).checkpoint()
    n = state.count()
    for _ in range(max_steps):
        flowed = state.agg(F.sum("flow")).first()[0] or 0.0
        rank = F.lit((1 - damping * flowed) / max(n, 1)) + damping * F.col("flow")
        ranks = state.select("name", rank.alias("rank"), "before")
        change = ranks.agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))).first()[0]
        if n == 0 or change is not None and change <= tolerance:
            return ranks.select("name", "rank")
        flows = links.join(ranks.select(F.col("name").alias("src"), "rank"), "src").select(
            F.col("dst").alias("name"), (F.col("rank") * F.col("share")).alias("flow"), F.lit(None).cast("double").alias("before"))
        kept = ranks.select("name", F.lit(0.0).alias("flow"), F.col("rank").alias("before"))
        state = flows.unionAll(kept).groupBy("name").agg(F.sum("flow").alias("flow"), F.max("before").alias("before")).checkpoint()
    raise RuntimeError(f"ranks did not settle in {max_steps} steps")


def account_influence(edges: DataFrame) -> DataFrame:
    """account_id, mentioners (distinct accounts with an edge to it) and influence (its PageRank) from account edges."""
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = mention_pairs(edges).checkpoint()
    mentioners = pairs.groupBy(F.col("dst").alias("name")).agg(F.count(F.lit(1)).alias("mentioners"))
    return page_rank(pairs).join(mentioners, "name", "left").select(
        F.col("name").alias("account_id"), F.coalesce("mentioners", F.lit(0)).cast("long").alias("mentioners"),
        F.col("rank").alias("influence"))


def mention_communities(edges: DataFrame, rounds: int = 20) -> DataFrame:
    """account, community and members: groups of accounts that mainly mention each other.

    Labels spread over ties, the number of mentions between two accounts in either direction. Each account starts
    with itself as label. In each round all take the label of greatest weight among their ties, where an account's own label
    also counts its strongest tie; equal weights go to the least label. Work per round follows the ties, and a
    much-mentioned account's ties are summed up by label before they meet.
    """
    require_columns(edges, "src", "dst")
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.where(F.col("src") != F.col("dst")).groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.count(F.lit(1)).alias("weight"))
    ties = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("account"), F.col("b").alias("other"), "weight"),
                                         F.struct(F.col("b").alias("account"), F.col("a").alias("other"), "weight")))).checkpoint()
    labels = ties.groupBy("account").agg(F.max("weight").alias("weight")).withColumn("community", F.col("account")).checkpoint()
    strongest = labels.select("account", F.col("weight").alias("strongest"))
    for _ in range(rounds):
        heard = ties.join(labels.select(F.col("account").alias("other"), "community"), "other").select("account", "weight", "community")
        sums = heard.unionByName(labels).groupBy("account", "community").agg(F.sum("weight").alias("weight"))
        best = F.min(F.struct((-F.col("weight")).alias("least"), "community"))["community"]
        labels = sums.groupBy("account").agg(best.alias("community")).join(strongest, "account").select(
            "account", F.col("strongest").alias("weight"), "community").checkpoint()
    members = labels.groupBy("community").agg(F.count(F.lit(1)).alias("members"))
    return labels.join(members, "community").select("account", "community", "members")
