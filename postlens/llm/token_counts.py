"""Token counts of whole texts under a byte-level vocabulary.

A huge text is cut into chunks that overlap, which tasks encode apart. Two neighbours
are joined at a place in their overlap where both begin a word: the vocabulary's split
pattern never looks back, so from there on both read alike. Where an unbroken string
leaves no such place, the text is encoded again with wider overlaps.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from postlens.llm.storage import materialize
from postlens.llm.tokens import CHUNK, WHOLE

# Characters at a chunk's end that may be read otherwise in the whole text: more than any special string has.
GUARD = 64


def default_vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordCounts(dict):
    """Word to its number of tokens, filled on demand and emptied when full."""

    def __init__(self, vocabulary_file: str, room: int = 1_000_000) -> None:
        # Spark already runs a task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.room = Tokenizer.from_file(vocabulary_file), room

    def encode(self, text: str) -> Encoding:
        return self.tokenizer.encode(text, add_special_tokens=False)

    def __missing__(self, word: str) -> int:
        if len(self) >= self.room:
            self.clear()
        n = len(self.encode(word))
        if len(word) <= 64:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of a text; one that can't be cut into words for certain is encoded whole."""
        return len(self.encode(text)) if WHOLE.search(text) else sum(map(self.__getitem__, CHUNK.findall(text)))


@lru_cache(maxsize=2)
def word_counts(vocabulary_file: str) -> WordCounts:
    """One cache per Python worker and vocabulary."""
    return WordCounts(vocabulary_file)


def word_starts(encoding: Encoding, low: int, high: int) -> list[tuple[int, int]]:
    """Where words begin from ``low`` up to ``high`` (in characters), each with the number of tokens before it."""
    words, offsets = encoding.word_ids, encoding.offsets
    return [(offsets[i][0], i) for i in range(len(words))
            if low <= offsets[i][0] < high and (i == 0 or words[i] != words[i - 1])]


def _count_chunked(texts: DataFrame, vocabulary_file: str, chunk: int, overlap: int) -> DataFrame:
    """text_row and n_tokens of those ``texts`` (text_row, text) whose neighbouring chunks all meet."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text in zip(batch["text_row"], batch["text"]):
                parts = max(1, len(text) // chunk)
                for part in range(parts):
                    start, is_last = part * chunk, part == parts - 1
                    yield pd.DataFrame({"text_row": [row], "part": [part], "is_last": [is_last],
                                        "text": [text[start:] if is_last else text[start : start + chunk + overlap + GUARD]]})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_counts(vocabulary_file)
        for batch in batches:
            marks = []
            for row, part, is_last, text in batch[["text_row", "part", "is_last", "text"]].itertuples(index=False):
                encoding = encoder.encode(text)
                if part:
                    marks += [(row, part, at, -n) for at, n in word_starts(encoding, 0, overlap)]
                if is_last:
                    # Both sides of the text's end: all tokens before it, none after.
                    marks += [(row, part + 1, 0, len(encoding)), (row, part + 1, 0, 0)]
                else:
                    marks += [(row, part + 1, at - chunk, n) for at, n in word_starts(encoding, chunk, chunk + overlap)]
            yield pd.DataFrame(marks, columns=["text_row", "seam", "at", "tokens"])

    chunks = texts.select("text_row", "text").mapInPandas(cut, "text_row long, part int, is_last boolean, text string")
    marks = chunks.repartition("text_row", "part").mapInPandas(encode, "text_row long, seam int, at long, tokens long")
    common = marks.groupBy("text_row", "seam", "at").agg(F.count("*").alias("sides"), F.sum("tokens").alias("tokens")).where("sides = 2")
    joined = common.groupBy("text_row", "seam").agg(F.min_by("tokens", "at").alias("tokens")).groupBy("text_row").agg(
        F.count("*").alias("seams"), F.sum("tokens").alias("n_tokens"))
    parts = texts.select("text_row", F.greatest(F.lit(1), F.floor(F.length("text") / chunk)).alias("seams"))
    return joined.join(parts, ["text_row", "seams"]).select("text_row", "n_tokens")


def count_tokens(docs: DataFrame, limit: int = 512, vocabulary_file: str | None = None,
                 chunk: int = 32_768, overlap: int = 256) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every row of ``docs`` (doc_id, text).

    Counts are those of the vocabulary's own library for the whole text, special strings in it
    included. Null texts count as empty; repeated and null ids are counted row by row; an empty table
    stays empty. Texts of more than ``chunk`` characters are encoded in chunks of that size.
    """
    vocabulary_file = vocabulary_file or default_vocabulary_file()
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    is_long = F.length("text") > chunk
    count = F.pandas_udf(lambda texts: pd.Series([word_counts(vocabulary_file).count(text) for text in texts], dtype="int64"), "long")
    counted = [rows.where(~is_long).select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), count("text").alias("n_tokens"))]

    left = materialize(rows.where(is_long).withColumn("text_row", F.monotonically_increasing_id()), "long_texts")
    remaining = left.count()
    while remaining:
        found = materialize(_count_chunked(left, vocabulary_file, chunk, overlap), "long_text_counts")
        counted.append(left.join(found, "text_row").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens"))
        remaining -= found.count()
        if remaining:
            left = materialize(left.join(found, "text_row", "left_anti"), "long_texts")
            overlap, chunk = 16 * overlap, max(chunk, 64 * overlap)

    out = counted[0]
    for more in counted[1:]:
        out = out.unionAll(more)
    return out.withColumn("over_limit", F.col("n_tokens") > limit)
