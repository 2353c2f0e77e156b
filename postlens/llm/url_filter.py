"""Judging URLs by rules and, where none fits, by templates of each host's paths.

A path's variable segments become wildcards. Level by level, branches of a host's
tree are merged unless the labelled pages below them differ clearly. A template is
rejected if, smoothed, most of its labelled pages are blocked. The labels are the
verdicts of the rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import materialize

# Rules as (verdict, host and path prefix): each holds for the host and its subdomains, the longest wins.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
# Templates tell apart at least so many path segments, and as many as the rules do.
DEPTH = 3
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first :// up to a slash, ? or #, in lower case; empty without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def best_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest fitting rule as a struct of rule and verdict, else null."""
    known = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"),
                 F.lit("." + rule[: rule.index("/")]).alias("host"), F.lit(rule[rule.index("/") :]).alias("path"))
        for verdict, rule in sorted(rules, key=lambda x: -len(x[1]))])
    dotted = F.concat(F.lit("."), host)
    return F.get(F.filter(known, lambda r: F.endswith(dotted, r["host"]) & F.startswith(path, r["path"])), F.lit(0))


def segments(path: Column, depth: int) -> Column:
    """The path's first segments, with numbers, ids and long names as wildcards, and * for any deeper ones."""
    general = lambda s: (
        F.when(s.rlike(r"\A\d+(\.\w+)?\z"), "{number}").when(s.rlike(r"\d") | (F.length(s) > 24), "{id}")
        .when(s.rlike("-.*-"), "{name}").otherwise(s))
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    tail = F.when(F.size(parts) > depth, F.array(F.lit("*"))).otherwise(F.array().cast("array<string>"))
    return F.concat(F.transform(F.slice(parts, 1, depth), general), tail)


def template_verdicts(labelled: DataFrame, depth: int = DEPTH, contrast: float = 2.6, prior: float = 0.1,
                      prior_weight: float = 4.0) -> DataFrame:
    """host, segments and template_verdict for every (host, segments) with n, known and bad counts.

    ``contrast`` is the two-sample z-score from which a branch stays apart from its siblings;
    ``prior`` and ``prior_weight`` are the assumed share of bad pages and how many pages it weighs.
    """
    tree = labelled.withColumn("template", F.array().cast("array<string>"))
    for level in range(depth):
        branch = ["host", "template", F.get("segments", F.lit(level)).alias("segment")]
        own = tree.groupBy(*branch).agg(F.sum("known").alias("own_known"), F.sum("bad").alias("own_bad"))
        total = own.groupBy("host", "template").agg(F.sum("own_known").alias("all_known"), F.sum("own_bad").alias("all_bad"))
        others, share = F.col("all_known") - F.col("own_known"), F.try_divide("all_bad", "all_known")
        gap = F.abs(F.try_divide("own_bad", "own_known") - F.try_divide(F.col("all_bad") - F.col("own_bad"), others))
        error = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1), F.col("own_known")) + F.try_divide(F.lit(1), others)))
        apart = own.where(F.col("segment").isNotNull() & (F.col("own_known") > 0)).join(total, ["host", "template"]).where(
            (others > 0) & (share > 0) & (share < 1)).where(gap > contrast * error).select(
                "host", "template", "segment", F.lit(True).alias("apart"))
        at = F.get("segments", F.lit(level))
        tree = tree.withColumn("segment", at).join(apart, ["host", "template", "segment"], "left").withColumn(
            "template", F.when(at.isNull(), F.col("template")).otherwise(
                F.concat("template", F.array(F.when(F.col("apart"), at).otherwise(F.lit("*")))))).drop("segment", "apart")
        tree = materialize(tree.select("host", "segments", "n", "known", "bad", "template"), "url_templates")
    pure = tree.groupBy("host", "template").agg(
        ((F.sum("bad") + prior * prior_weight) / (F.sum("known") + prior_weight)).alias("bad_share"))
    return tree.join(pure, ["host", "template"]).select(
        "host", "segments", F.when(F.col("bad_share") >= 0.5, "block").otherwise("allow").alias("template_verdict"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, salts: int = 16) -> DataFrame:
    """page_id, host, path, rule (null if none fits) and verdict of every page.

    Null urls and those without :// have an empty host and path. Hosts without labelled pages are
    allowed. A host with a large part of all pages is spread over ``salts`` join keys.
    """
    depth = max([DEPTH, *(len([s for s in rule.split("/")[1:] if s]) for _, rule in rules)])
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parsed.withColumn("best", best_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "segments", segments(F.col("path"), depth))
    counts = judged.groupBy("host", "segments").agg(
        F.count("*").alias("n"), F.count("best").alias("known"), F.count_if(F.col("best.verdict") == "block").alias("bad"))
    verdicts = template_verdicts(materialize(counts, "url_templates"), depth).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = judged.withColumn("salt", F.pmod(F.xxhash64("page_id", "path"), F.lit(salts)).cast("int"))
    return salted.join(verdicts, ["host", "segments", "salt"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", "template_verdict").alias("verdict"))
