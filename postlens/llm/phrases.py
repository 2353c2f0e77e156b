"""Phrases whose words belong together, mined by dynamic itemset counting.

The corpus is scanned shard by shard, round and round, and phrases of all lengths are
counted in the same scans. A phrase joins once both phrases that it extends, its words but
the last and its words but the first, have been seen often enough, and leaves after one full
cycle. These scans read hashed words and only find which phrases are frequent, with counters and
bitmaps of fixed size that may let others pass. A last scan of the texts counts those exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.storage import materialize
from postlens.session import new_run_dir

STEP = np.uint64(0x9E3779B97F4A7C15)
# Each length has about a counter per word of the corpus, in slices, but never more than 1024 slices.
# A bitmap with a bit per counter then takes 8 MB at most, and a task holds up to four.
SLICE, MOST_SLICES = 1 << 16, 1 << 10
COUNTERS = "size int, slice int, places binary, counts binary"
BLOCK_WORDS = 250_000
# Bounds on what a task counts at once: words in a row, and distinct words.
WORDS_HELD, VOCABULARY_HELD = 4_000_000, 500_000

# A-Z become lower case; what ends a piece becomes a byte that UTF-8 never uses.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_TABLE = bytes.maketrans(bytes(range(65, 91)) + _ENDS, bytes(range(97, 123)) + b"\xff" * len(_ENDS))


def tokens(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text in order, with a byte 255 where a piece ends."""
    return (text or b"").translate(_TABLE).replace(b"\xff", b" \xff ").split()


class WordHashes(dict):
    """Word to a hash that is never 0, which stands for the end of a piece; emptied when full."""

    def __init__(self, language: str) -> None:
        self.seed = zlib.crc32(language.encode())
        self[b"\xff"] = 0

    def __missing__(self, word: bytes) -> int:
        if len(self) > VOCABULARY_HELD:
            self.clear()
            self[b"\xff"] = 0
        self[word] = value = zlib.crc32(word, self.seed) | 1 << 31
        return value


def phrase_keys(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit key for the ``size`` words from each place on."""
    keys = hashes
    for n in range(1, size):
        keys = keys[:-1] * STEP + hashes[n:]
    return keys


def frequent_starts(hashes: np.ndarray, filters: list[np.ndarray]) -> list[np.ndarray]:
    """For each length from 1: where a phrase starts that its bitmap, and those of all phrases in it, let pass."""
    out, starts = [], hashes != 0
    for n, bits in enumerate(filters, 1):
        if n > 1:
            starts = starts[:-1] & starts[1:]
        at = np.flatnonzero(starts)
        place = phrase_keys(hashes, n)[at] & np.uint64(8 * len(bits) - 1)
        starts = np.zeros(len(starts), bool)
        starts[at] = bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1
        out.append(starts)
    return out


def open_starts(hashes: np.ndarray, filters: list[np.ndarray], size: int) -> np.ndarray:
    """Where a phrase of ``size`` words starts whose two next shorter phrases are frequent."""
    if size == 1:
        return hashes != 0
    shorter = frequent_starts(hashes, filters[: size - 1])[-1]
    return shorter[:-1] & shorter[1:]


def _hashed_blocks(texts: DataFrame, shards: int) -> DataFrame:
    """The corpus as blocks of word hashes, dealt out to ``shards`` folders."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_language: dict[str, WordHashes] = {}
        shard, parts, held = TaskContext.get().partitionId(), [], 0
        give = lambda: pd.DataFrame({"shard": [shard % shards], "n_words": [held], "hashes": [np.concatenate(parts).astype("<u4").tobytes()]})
        for batch in batches:
            for language, text in zip(batch["lang"], batch["text"]):
                if language not in by_language:
                    if len(by_language) >= 32:
                        by_language.clear()
                    by_language[language] = WordHashes(language)
                found = tokens(text)
                parts += [np.fromiter(map(by_language[language].__getitem__, found), np.uint32, len(found)), np.zeros(1, np.uint32)]
                held += len(found)
                if held >= BLOCK_WORDS:
                    yield give()
                    shard, parts, held = shard + 1, [], 0
        if parts:
            yield give()

    path = new_run_dir(texts.sparkSession, "phrase_shards")
    texts.mapInPandas(pack, "shard int, n_words long, hashes binary").write.partitionBy("shard").parquet(path)
    return texts.sparkSession.read.schema("n_words long, hashes binary, shard int").parquet(path)


def _sliced(size: int, keys: np.ndarray, least: int, slices: int) -> pd.DataFrame:
    """How often each counter is met, one row per slice of the counters."""
    places, n = np.unique((keys & np.uint64(slices * SLICE - 1)).astype(np.uint32), return_counts=True)
    kind = np.min_scalar_type(least)
    edges = np.searchsorted(places, np.arange(slices + 1) * SLICE)
    filled = np.flatnonzero(np.diff(edges))
    return pd.DataFrame({
        "size": size, "slice": filled, "places": [(places[edges[i] : edges[i + 1]] % SLICE).astype(np.uint16).tobytes() for i in filled],
        "counts": [np.minimum(n[edges[i] : edges[i + 1]], least).astype(kind).tobytes() for i in filled]}).astype({"places": object, "counts": object})


def _summed(rows: DataFrame, least: int) -> DataFrame:
    """All counters of each slice, added up to ``least``, and which of them reached it.

    A task streams through its sorted rows and holds one slice of counters, however many rows there are.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kind, own, counters = np.min_scalar_type(least), None, np.zeros(SLICE, np.uint32)
        give = lambda: pd.DataFrame({"size": [own[0]], "slice": [own[1]], "places": [b""], "counts": [counters.astype(kind).tobytes()],
                                     "bits": [np.packbits(counters >= least, bitorder="little").tobytes()]})
        for batch in batches:
            for size, part, places, counts in batch[["size", "slice", "places", "counts"]].itertuples(index=False):
                if own != (size, part):
                    if own is not None:
                        yield give()
                    own, counters = (size, part), np.zeros(SLICE, np.uint32)
                # Rows of earlier sums hold all counters and name no places.
                counters[np.frombuffer(places, np.uint16) if places else slice(None)] += np.frombuffer(counts, kind)
                np.minimum(counters, least, out=counters)
        if own is not None:
            yield give()

    return rows.repartition("size", "slice").sortWithinPartitions("size", "slice").mapInPandas(add, f"{COUNTERS}, bits binary")


def frequent_filters(texts: DataFrame, longest: int, least: int, shards: int) -> list[np.ndarray]:
    """A bitmap per length that lets every phrase pass that occurs ``least`` times in ``texts`` (lang, text).

    Phrases are counted by hash in a fixed number of counters, which are never too low.
    """
    session = texts.sparkSession
    blocks = _hashed_blocks(texts, shards)
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 1
    slices = min(MOST_SLICES, 1 << (-(-n_words // SLICE) - 1).bit_length())
    filters = [np.zeros(slices * SLICE // 8, np.uint8) for _ in range(longest)]
    history: list[list[np.ndarray]] = []
    counters = None
    for step in range(longest * shards):
        history.append([bits.copy() for bits in filters[: longest - 1]])
        # Words are complete after one cycle, and each longer phrase at most one cycle after those in it.
        sizes = [n for n in range(1, longest + 1) if n - 1 <= step < n * shards]
        shared = session.sparkContext.broadcast((history[step], history[step - shards] if step >= shards else None))

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            now, done = shared.value
            held: dict[int, list[np.ndarray]] = {size: [] for size in sizes}
            for batch in batches:
                for block in batch["hashes"]:
                    hashes = np.frombuffer(block, "<u4").astype(np.uint64)
                    for size in sizes:
                        starts = open_starts(hashes, now, size)
                        if done is not None:
                            # What was open a full cycle ago has met every shard.
                            starts &= ~open_starts(hashes, done, size)
                        held[size].append(phrase_keys(hashes, size)[starts])
                        if sum(map(len, held[size])) > WORDS_HELD:
                            yield _sliced(size, np.concatenate(held[size]), least, slices)
                            held[size] = []
            for size, keys in held.items():
                if keys:
                    yield _sliced(size, np.concatenate(keys), least, slices)

        found = blocks.where(F.col("shard") == step % shards).mapInPandas(count, COUNTERS)
        if counters is not None:
            found = found.unionAll(counters.where(F.col("size").isin(sizes)).drop("bits"))
        counters = materialize(_summed(found, least), "phrase_counters")
        for row in counters.select("size", "slice", "bits").toLocalIterator():
            filters[row.size - 1][row.slice * SLICE // 8 : (row.slice + 1) * SLICE // 8] = np.frombuffer(row.bits, np.uint8)
        # The counters are stored: nothing reads these bitmaps again.
        shared.destroy()
    return filters


def phrase_counts(texts: DataFrame, filters: list[np.ndarray], least: int) -> DataFrame:
    """lang, size, phrase and n of phrases that occur ``least`` times, and all words of each lang as size 0."""
    shared = texts.sparkSession.sparkContext.broadcast(filters)
    bits = 63 // len(filters)

    def rows(language: str, size: int, phrases: list[str], n: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"lang": [language] * len(phrases), "size": size, "phrase": phrases, "n": n}).astype({"lang": object, "phrase": object})

    def count_language(language: str, vocabulary: dict[bytes, int], parts: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        words, seen = list(vocabulary), WordHashes(language)
        places = np.concatenate(parts)
        hashes = np.fromiter(map(seen.__getitem__, words), np.uint64, len(words))[places]
        yield rows(language, 0, [""], np.count_nonzero(places))
        for size, starts in enumerate(frequent_starts(hashes, shared.value), 1):
            at = np.flatnonzero(starts)
            keys = places[at]
            for n in range(1, size):
                keys = keys << bits | places[at + n]
            keys, n = np.unique(keys, return_counts=True)
            columns = [keys >> bits * (size - 1 - i) & (1 << bits) - 1 for i in range(size)]
            phrases = [b" ".join(words[i] for i in row).decode() for row in zip(*map(np.ndarray.tolist, columns))]
            yield rows(language, size, phrases, n)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, tuple[dict, list]] = {}
        room, n_words = min(VOCABULARY_HELD, 1 << bits), 0
        for batch in batches:
            for language, text in zip(batch["lang"], batch["text"]):
                found = tokens(text)
                vocabulary, parts = held.setdefault(language, ({b"\xff": 0}, []))
                for word in set(found).difference(vocabulary):
                    vocabulary[word] = len(vocabulary)
                parts += [np.fromiter(map(vocabulary.__getitem__, found), np.int64, len(found)), np.zeros(1, np.int64)]
                n_words += len(found)
                if n_words > WORDS_HELD or sum(len(x) for x, _ in held.values()) > room // 2:
                    for language, (vocabulary, parts) in held.items():
                        yield from count_language(language, vocabulary, parts)
                    held, n_words = {}, 0
        for language, (vocabulary, parts) in held.items():
            yield from count_language(language, vocabulary, parts)

    return texts.mapInPandas(count, "lang string, size int, phrase string, n long").groupBy("lang", "size", "phrase").agg(
        F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def rank_phrases(counts: DataFrame, keep: int, inside_percent: int) -> DataFrame:
    """The ``keep`` best phrases of each lang, from ``phrase_counts``."""
    words = F.split("phrase", " ", -1)
    candidates = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    cut = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = candidates.select("*", cut).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    parts = counts.where("size > 0")
    joined = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]).join(
        parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    # Decimals of 38 digits hold these products exactly.
    score = F.expr("(1000000 * cast(a as decimal(38,0)) * cast(a as decimal(38,0))) div (cast(l as decimal(38,0)) * cast(r as decimal(38,0)))")
    scored = joined.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # Every shorter phrase of two words or more inside a candidate, with the highest count around it.
    start, length = F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)), F.explode(F.sequence(F.lit(2), F.col("size") - 1))
    around = candidates.where("size > 2").select("*", length.alias("length")).select("*", start.alias("start")).groupBy(
        "lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("around"))
    own = scored.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("around") * 100 < F.col("a") * inside_percent, F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), F.asc("phrase"))
    best = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    totals = counts.where("size = 0").select("lang", "n")
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, keep: int = 2000, inside_percent: int = 50,
                 shards: int = 3) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of the phrases whose words belong together most.

    ``docs`` has lang (null: ``und``) and text (null: empty); each lang is mined by itself. Words are parted by
    spaces and tabs, A-Z count as lower case, and no phrase crosses a punctuation mark or line end. Candidates
    have 2 to ``longest`` words and occur a >= ``least`` times. Cut in two, they score 1,000,000 * a * a / (l * r),
    where l and r are how often the two parts occur; the cut with the lowest score counts, the first one on ties.
    Candidates inside a longer one that occurs ``inside_percent`` as often or more are left out. The best ``keep``
    are returned, by score, a and phrase. n counts a lang's words. Repeated rows count each time; an empty
    table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.col("text").cast("string").cast("binary").alias("text"))
    filters = frequent_filters(texts, longest, least, shards)
    return rank_phrases(materialize(phrase_counts(texts, filters, least), "phrase_counts"), keep, inside_percent)
