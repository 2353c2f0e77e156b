"""Packing tokenized documents into training sequences of a fixed capacity.

Documents are packed best fit decreasing: longest first, each into the open
sequence with the least room that still holds it. A segment tree over remaining
capacities finds that sequence in logarithmic time. Pieces are packed in large
random groups, so every group sees the corpus' mix of lengths and wastes at most
about one sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import free_name, materialize
from postlens.llm.tokens import chunk_ids, default_ranks_file

END_ID = 2


class OpenBins:
    """Bins by remaining capacity; each tree node counts the open bins below it."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(self.leaves)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def add(self, room: int, bin_id: int) -> None:
        self.bins[room].append(bin_id)
        self._count(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, bin) of the fullest bin with at least ``need`` left."""
        node = need + self.leaves
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return room, self.bins[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length; no length may exceed ``capacity``."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins, used = OpenBins(capacity), 0
    for i in np.argsort(-lengths, kind="stable"):
        need = int(lengths[i])
        room, chosen = open_bins.take_tightest(need) or (capacity, used)
        used += chosen == used
        bins[i], offsets[i] = chosen, capacity - room
        if room > need:
            open_bins.add(room - need, chosen)
    return bins, offsets


def token_pieces(docs: DataFrame, capacity: int = 1024, ranks_file: str | None = None,
                 with_ids: bool = False) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 (and ids) of each document's pieces.

    A document is its text's ids (null: none) and an end id. One longer than ``capacity``
    is cut so that all pieces but the first are full. A repeated or null doc_id gives its
    own pieces for each row.
    """
    ranks_file = ranks_file or default_ranks_file()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache, end = chunk_ids(ranks_file), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = (cache.encode(text) if text else b"") + end
                total = len(ids) // 4
                edges = [0, *range(total % capacity or min(capacity, total), total + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(edges, edges[1:])):
                    own = ids[4 * start : 4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(own), own))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
            out["doc_id"] = out["doc_id"].astype("Int64")
            yield out if with_ids else out.drop(columns="ids")

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: int = 1024, group_rows: int = 50_000) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each piece lies, without gaps or overlaps.

    ``pieces`` has a length column of 1 to ``capacity``; its other columns are kept.
    Equal lengths and repeated rows are packed like any other; an empty table stays empty.
    """
    shuffled = free_name(pieces, "shuffled")
    stored = materialize(pieces.withColumn(shuffled, F.rand(11)), "packing")
    groups = max(1, -(-stored.count() // group_rows))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit_decreasing(rows["length"].to_numpy(), capacity)
        return rows.drop(columns=shuffled).assign(sequence_id=(key[0] << 32) + bins, offset=offsets)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    group = F.least(F.floor(F.col(shuffled) * groups), F.lit(groups - 1)).cast("long")
    return stored.groupBy(group.alias("packing_group")).applyInPandas(pack, f"{schema}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """sequence_id and ids (array) of each training sequence, from packed pieces that carry ids."""
    def join(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ids = b"".join(rows.sort_values("offset")["ids"])
        return pd.DataFrame({"sequence_id": [key[0]], "ids": [np.frombuffer(ids, "<u4").astype("i4")]})

    return packed.select("sequence_id", "offset", "ids").groupBy("sequence_id").applyInPandas(
        join, "sequence_id long, ids array<int>")
