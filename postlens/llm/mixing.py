"""Mixing sources to target weights by systematic sampling.

Each source gets a share of the mix by weight, up to a limit of repeats. Every
document of a source expects the same number of copies; running through the
source's documents, longest first, a copy is emitted each time the running sum
of expected copies plus one random offset crosses a whole number. Neighbours in
length thus share their copies, which keeps a source's taken words within about
one long document of its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.storage import free_name, materialize

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_repeats: float) -> DataFrame:
    """source, source_size, docs and target of each source (one row per source).

    Sources in code-point order, null last, take ``weights`` in turn and share ``share`` times
    all sizes; a target stops at ``max_repeats`` times its source's size and the rest is shared
    again by weight. The level at which the rest fits is found from running sums, sources in
    the order in which they reach their limit.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (order % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    wanted = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (wanted - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = per_source.withColumn("weight", weight).withColumn("level", F.when(level <= limit / F.col("weight"), level))
    # The first source that the level doesn't lift to its limit sets the level of all.
    common = F.first("level", ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.when(common.isNull(), limit).otherwise(F.least(limit, common * F.col("weight")))
    return levels.select("source", "source_size", "docs", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                max_repeats: int = 2, seed: int = 5, keys: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, source, size, source_size, target and copies (how often the mix takes the document).

    Size is the number of words, 0 for null text. The same rows give the same copies whatever
    their order or partitioning; rows repeated in full are interchangeable. Documents without
    words and null ids are kept, with copies like any other of their source; an empty table
    gives no rows. ``keys`` are columns that tell apart rows with the same id; they are returned too.
    """
    size = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"), *keys)
    sizes = materialize(rows, "mixing")
    longest_first = [F.col("source").asc_nulls_first(), F.desc("size"), F.xxhash64("doc_id", F.lit(seed)), F.col("doc_id"), *map(F.col, keys)]
    tasks = max(1, -(-sizes.count() // 100_000), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = materialize(
        sizes.repartitionByRange(tasks, *longest_first).withColumn("part", F.spark_partition_id()), "mixing")

    # Rank within the source: rows of earlier parts, then the place in the own part.
    in_part = Window.partitionBy("part", "source").orderBy(*longest_first[1:])
    counts = ranged.groupBy("part", "source").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "source", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    placed = ranged.withColumn("place", F.row_number().over(in_part)).alias("r").join(
        starts.join(source_targets(sizes, weights, share, max_repeats).alias("t"),
                    starts["source"].eqNullSafe(F.col("t.source"))).select(
                        "part", starts["source"], "start", "source_size", "target").alias("s"),
        (F.col("r.part") == F.col("s.part")) & F.col("r.source").eqNullSafe(F.col("s.source")))

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64("r.source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = lambda place: F.floor(place * rate + offset)
    rank = F.col("start") + F.col("place")
    return placed.select("doc_id", F.col("r.source").alias("source"), "size", "source_size", "target",
                         (crossed(rank) - crossed(rank - 1)).alias("copies"), *keys)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it was taken.

    Each row is taken by itself, also if it has no id or shares it with others.
    """
    text, row, times, turn = (free_name(docs, name) for name in ("mix_text", "mix_row", "mix_copies", "mix_turn"))
    stored = materialize(docs.withColumn(text, F.xxhash64("text")).withColumn(row, F.monotonically_increasing_id()), "mixing")
    copies = mix_sources(stored, **options, keys=(text, row)).where(F.col("copies") > 0)
    turns = F.explode(F.sequence(F.lit(1), F.col(times).cast("int")))
    return stored.join(copies.select(row, F.col("copies").alias(times)), row).withColumn(turn, turns).select(*docs.columns)
