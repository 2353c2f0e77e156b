"""Rankings as they were known at the end of each day.

A post counts from the day on which it was both created and landed. Occurrences are counted
per hashtag, hour and that day, so the work follows hashtag hours, not posts.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush, heappushpop
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions import text as tx
from postlens.functions import time as tm
from postlens.operators.trends import default_hashtag, require_columns

COUNTS_SCHEMA = "hashtag string, hour bigint, known_day int, n bigint"
SNAPSHOT_COLUMNS = ["day", "rank", "hashtag", "total_volume", "peak_velocity"]


def known_counts(feed: DataFrame) -> DataFrame:
    """Occurrences (n) per hashtag, hour of creation (since 1970) and day from which they are known."""
    require_columns(feed, "text", "created_at", "ingested_at")
    timed = feed.select("text", "ingested_at", tm.parse_created_at("created_at").alias("created_ts")).where(
        F.col("created_ts").isNotNull() & F.col("ingested_at").isNotNull())
    tagged = timed.select("created_ts", "ingested_at", F.explode_outer(tx.hashtags("text")).alias("hashtag"))
    return tagged.groupBy(
        default_hashtag("hashtag").alias("hashtag"), F.floor(F.unix_seconds("created_ts") / 3600).alias("hour"),
        F.unix_date(F.greatest(tm.utc_date("created_ts"), tm.utc_date("ingested_at"))).alias("known_day")).agg(F.count(F.lit(1)).alias("n"))


def sum_counts(counts: DataFrame) -> DataFrame:
    """Counts of the same hashtag, hour and day added up."""
    return counts.groupBy("hashtag", "hour", "known_day").agg(F.sum("n").cast("long").alias("n"))


def trend_changes(counts: Iterable[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """One hashtag's day, total volume and peak velocity whenever counts (day, hour, n; by day) became known.

    A new count changes the velocity of its own hour and of the next observed one. The peak
    is the top of a heap whose outdated entries are skipped.
    """
    hours, volume, velocity, peaks, total = [], {}, {}, [], 0
    for day, new in groupby(counts, itemgetter(0)):
        touched = []
        for _, hour, n in new:
            if hour not in volume:
                insort(hours, hour)
            volume[hour] = volume.get(hour, 0) + n
            total += n
            touched.append(hour)
        for hour in touched:
            at = bisect_left(hours, hour)
            for i in range(at, min(at + 2, len(hours))):
                velocity[hours[i]] = volume[hours[i]] - volume[hours[i - 1]] if i else 0
                heappush(peaks, (-velocity[hours[i]], hours[i]))
        while -peaks[0][0] != velocity[peaks[0][1]]:
            heappop(peaks)
        yield day, total, -peaks[0][0]


def daily_top(counts: DataFrame, first_day: int, last_day: int, n: int = 10) -> DataFrame:
    """The ``n`` hashtags rising fastest at the end of each day (since 1970) from ``first_day`` to ``last_day``.

    ``counts`` are as ``known_counts`` gives them, each hashtag, hour and day once. Tasks stream through their hashtags and
    return only their own best ``n`` of each day; one of the best of all is among them.
    """
    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch[["hashtag", "known_day", "hour", "n"]].itertuples(index=False, name=None))
        size = last_day - first_day + 1
        # Each day's best so far, and the peak that another hashtag must exceed: on ties the first one stays.
        tops: list[list] = [[] for _ in range(size)]
        floors = np.full(size, np.iinfo("i8").min)
        for order, (hashtag, own) in enumerate(groupby(rows, itemgetter(0))):
            changes = list(trend_changes(row[1:] for row in own))
            for (day, total, peak), (until, _, _) in zip(changes, [*changes[1:], (last_day + 1, 0, 0)]):
                start = max(day - first_day, 0)
                for at in start + np.flatnonzero(peak > floors[start : max(until - first_day, start)]):
                    entry = (peak, -order, hashtag, total)
                    if len(tops[at]) < n:
                        heappush(tops[at], entry)
                    else:
                        heappushpop(tops[at], entry)
                    if len(tops[at]) == n:
                        floors[at] = tops[at][0][0]
        found = [(first_day + at, hashtag, total, peak) for at, top in enumerate(tops) for peak, _, hashtag, total in top]
        yield pd.DataFrame(found, columns=["day", "hashtag", "total_volume", "peak_velocity"])

    known = counts.where(F.col("known_day") <= last_day).repartition("hashtag").sortWithinPartitions("hashtag", "known_day")
    tops = known.mapInPandas(best, "day int, hashtag string, total_volume long, peak_velocity long")
    order = Window.partitionBy("day").orderBy(F.col("peak_velocity").desc(), F.col("hashtag").asc())
    return tops.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n).withColumn(
        "day", F.date_from_unix_date("day")).select(*SNAPSHOT_COLUMNS)
