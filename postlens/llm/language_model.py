"""Scoring texts by the likelihood of a subword lattice, beside a plain word model.

The pieces come from an existing subword vocabulary; their probabilities are learned
from the distinct words of the training texts. A word's probability sums over all its
splits into pieces, by a forward recursion in log space. A word met in training is
also a piece of its own, with its discounted frequency; what the discount frees is
left to spelled words. Each distinct word of the corpus is counted and scored once.
Words that make up a noticeable share of the corpus are looked up in every task; all
others are joined.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import materialize

START = "▁"
STEP = np.uint64(0x9E3779B97F4A7C15)
# A word with at least this share of all tokens is common: there can't be more than 1 / share.
COMMON_SHARE = 1e-6
WORDS_HELD = 600_000


def default_pieces_file() -> str:
    """The subword vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def words_of(text: str | None) -> list[bytes]:
    """White-space separated words of a text, A-Z in lower case."""
    return (text or "").encode().lower().split()


class Lattice:
    """All splits of words into pieces, for many words of equal length at a time."""

    def __init__(self, vocabulary: list[str], byte_places: list[int], logs: np.ndarray) -> None:
        """``logs`` has a natural log probability per piece; a character without a piece is spelled in bytes."""
        keys = np.array([self._key(self._codes([x]))[0, 0] if x else 0 for x in vocabulary], np.uint64)
        self.order = np.argsort(keys)
        self.keys, self.logs, self.byte_places = keys[self.order], logs, byte_places
        # Most substrings aren't pieces: the first bits of their keys already tell.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[keys >> np.uint64(44)] = True
        self.longest = max(map(len, vocabulary))

    @staticmethod
    def _codes(texts: list[str]) -> np.ndarray:
        return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").reshape(len(texts), -1).astype(np.uint64)

    @staticmethod
    def _key(codes: np.ndarray) -> np.ndarray:
        """Key of each row's whole string, as ``_arcs`` builds it character by character."""
        key = np.zeros((len(codes), 1), np.uint64)
        for at in range(codes.shape[1]):
            key = (key + codes[:, at : at + 1] + np.uint64(1)) * STEP
            key ^= key >> np.uint64(32)
        return key

    def _arcs(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For each length: the piece (-1: none) at every start, and its log probability."""
        codes = self._codes(texts)
        key, places, scores = np.zeros_like(codes), [], []
        for length in range(1, min(self.longest, codes.shape[1]) + 1):
            key = (key[:, : codes.shape[1] - length + 1] + codes[:, length - 1 :] + np.uint64(1)) * STEP
            key ^= key >> np.uint64(32)
            near = np.nonzero(self.maybe[key >> np.uint64(44)])
            at = np.minimum(np.searchsorted(self.keys, key[near]), len(self.keys) - 1)
            place, score = np.full(key.shape, -1), np.full(key.shape, -np.inf)
            place[near] = np.where(self.keys[at] == key[near], self.order[at], -1)
            score[near] = np.where(place[near] >= 0, self.logs[place[near]], -np.inf)
            places.append(place)
            scores.append(score)
        for row, at in np.argwhere(places[0] < 0):
            scores[0][row, at] = sum(self.logs[self.byte_places[b]] for b in texts[row][at].encode())
        return places, scores

    @staticmethod
    def _log_sum(logs: list[np.ndarray]) -> np.ndarray:
        """Log of the sum of probabilities given by their logs; the first ones are never all zero."""
        top = np.max(logs, axis=0)
        return np.log(np.exp(logs - top).sum(axis=0)) + top

    def _equal(self, texts: list[str], counts: np.ndarray | None) -> np.ndarray:
        places, scores = self._arcs(texts)
        size = len(texts[0])
        ahead = np.full((len(texts), size + 1), -np.inf)
        ahead[:, 0] = 0
        for end in range(1, size + 1):
            ahead[:, end] = self._log_sum([ahead[:, end - k] + scores[k - 1][:, end - k] for k in range(1, min(end, len(scores)) + 1)])
        if counts is not None:
            back = np.full_like(ahead, -np.inf)
            back[:, size] = 0
            for start in range(size - 1, -1, -1):
                back[:, start] = self._log_sum(
                    [back[:, start + k] + scores[k - 1][:, start] for k in range(1, min(size - start, len(scores)) + 1)])
            for k, (place, score) in enumerate(zip(places, scores), 1):
                row, at = np.nonzero(place >= 0)
                share = np.exp(ahead[row, at] + score[row, at] + back[row, at + k] - ahead[row, size])
                counts += np.bincount(place[row, at], share, len(counts))
        return ahead[:, size]

    def run(self, words: list[bytes], counts: np.ndarray | None = None) -> np.ndarray:
        """Natural log probability of each word; adds the expected uses of each piece to ``counts``."""
        texts = [START + word.decode() for word in words]
        sizes, out = np.array([len(x) for x in texts]), np.zeros(len(texts))
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            for part in np.array_split(own, -(-len(own) * int(size) // 40_000)):
                out[part] = self._equal([texts[i] for i in part], counts) if len(part) else 0
        return out


def word_counts(docs: DataFrame) -> DataFrame:
    """word (binary), total and trained: its count in all and in training texts, over ``docs`` (text, held_out)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, trained = Counter(), Counter()
        give = lambda: pd.DataFrame({"word": [*held, *trained], "n": [*held.values(), *trained.values()],
                                     "trained": [*[0] * len(held), *trained.values()]})
        for batch in batches:
            for text, held_out in zip(batch["text"], batch["held_out"]):
                (held if held_out else trained).update(words_of(text))
                if len(held) + len(trained) > WORDS_HELD:
                    yield give()
                    held.clear()
                    trained.clear()
        yield give()

    return docs.select("text", "held_out").mapInPandas(count, "word binary, n long, trained long").groupBy("word").agg(
        F.sum("n").alias("total"), F.sum("trained").alias("trained"))


def train_pieces(words: DataFrame, pieces_file: str, passes: int = 2) -> tuple[list[str], list[int], np.ndarray]:
    """The vocabulary's pieces, the places of its 256 bytes, and every piece's natural log probability.

    ``words`` has distinct training words. Pieces are first counted in the vocabulary's own split of
    every word, then ``passes`` times by their expected uses over all splits. A count per piece
    is all that reaches the driver.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
    size = model.get_piece_size()
    special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
    vocabulary = ["" if special(i) else model.id_to_piece(i) for i in range(size)]
    bytes_at = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]

    def learn(logs: np.ndarray | None) -> np.ndarray:
        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = np.zeros(size)
            splitter = sentencepiece.SentencePieceProcessor(model_file=pieces_file) if logs is None else None
            lattice = None if logs is None else Lattice(vocabulary, bytes_at, logs)
            for batch in batches:
                if lattice is None:
                    for ids in splitter.encode([w.decode() for w in batch["word"]], num_threads=1):
                        for i in ids:
                            sums[i] += 1
                else:
                    lattice.run(list(batch["word"]), sums)
            yield pd.DataFrame({"piece": np.flatnonzero(sums), "n": sums[sums > 0]})

        sums = np.full(size, 0.01)
        for row in words.mapInPandas(expect, "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect():
            sums[row.piece] += row.n
        return np.log(sums / sums.sum())

    logs = learn(None)
    for _ in range(passes):
        logs = learn(logs)
    return vocabulary, bytes_at, logs


def score_texts(docs: DataFrame, pieces_file: str | None = None) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every document.

    ``docs`` has doc_id, text and held_out; nothing is learned from held-out texts. Tokens are a
    text's words and one end. The base score is that of a word model with one added count for each
    known token and one for all unknown ones; the score is the lattice's. Null texts count as empty;
    rows that repeat an id are scored one by one. Without training texts both models are uniform.
    """
    pieces_file = pieces_file or default_pieces_file()
    counts = materialize(word_counts(docs), "word_counts")
    trained = F.col("trained")
    sums = counts.agg(F.sum("total").alias("total"), F.sum(trained).alias("trained"), F.count_if(trained > 0).alias("known"),
                      F.count_if(trained == 1).alias("once"), F.count_if(trained == 2).alias("twice")).first()
    ends = docs.where(~F.col("held_out")).count()
    train_tokens, distinct = (sums.trained or 0) + ends, (sums.known or 0) + (ends > 0)
    room = math.log10(train_tokens + distinct + 1)
    # Absolute discounting: each known word gives up part of one count to words that are spelled.
    discount = (sums.once + 0.5) / (sums.once + 2 * sums.twice + 1)
    everything = train_tokens + 1
    spelled_log = math.log((discount * (sums.known or 0) + 0.5) / everything)
    vocabulary, bytes_at, logs = train_pieces(counts.where(trained > 0).select("word"), pieces_file)

    def score_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(vocabulary, bytes_at, logs)
        for batch in batches:
            times = batch["trained"].to_numpy(float)
            whole = np.log(np.maximum(times - discount, 1e-300) / everything)
            yield pd.DataFrame({
                "word": batch["word"], "total": batch["total"], "known": times > 0, "base": np.log10(times + 1),
                "lattice": np.logaddexp(whole, spelled_log + lattice.run(list(batch["word"]))) / math.log(10)})

    words = materialize(counts.mapInPandas(score_words, "word binary, total long, known boolean, base double, lattice double"), "word_scores")
    is_common = F.col("total") >= max(1.0, COMMON_SHARE * (sums.total or 0))
    common = words.where(is_common).select("word", "known", "base", "lattice").toPandas()
    places = {bytes(word): i for i, word in enumerate(common["word"])}
    values = np.vstack([common[["known", "base", "lattice"]].to_numpy(float), np.zeros((1, 3))])
    session = docs.sparkSession
    shared = session.sparkContext.broadcast((places, values))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, values = shared.value
        for batch in batches:
            rows, rare = [], []
            for text in batch["text"]:
                found = words_of(text)
                at = np.fromiter(map(places.get, found, repeat(-1)), np.int64, len(found))
                rows.append((len(found) + 1, *np.take(values, at, axis=0).sum(axis=0)))
                rare.append([found[i] for i in np.flatnonzero(at < 0)])
            out = pd.DataFrame(rows, columns=["n_tokens", "known", "base", "lattice"])
            yield out.assign(doc_id=batch["doc_id"].to_numpy(), held_out=batch["held_out"].to_numpy(), row=batch["row"].to_numpy(), rare=rare)

    numbered = docs.select(F.col("doc_id").cast("long"), "text", "held_out", F.monotonically_increasing_id().alias("row"))
    looked_up = materialize(numbered.mapInPandas(
        look_up, "n_tokens long, known double, base double, lattice double, doc_id long, held_out boolean, row long, rare array<binary>"), "text_scores")
    rest = looked_up.select("row", F.explode("rare").alias("word")).join(words.where(~is_common).hint("shuffle_hash"), "word").groupBy("row").agg(
        F.count_if("known").alias("more_known"), F.sum("base").alias("more_base"), F.sum("lattice").alias("more_lattice"))
    more = lambda name: F.col(name) + F.coalesce(F.col(f"more_{name}"), F.lit(0))
    return looked_up.drop("rare").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (more("known") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (more("base") + math.log10(ends + 1) - F.col("n_tokens") * room).alias("base_score"),
        (more("lattice") + math.log10((ends + 0.5) / everything)).alias("score"))
