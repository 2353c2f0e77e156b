"""Byte-level BPE token ids of whole texts, from a public vocabulary file.

Words repeat far more often than they are new, so each task keeps the ids of the
chunks it has met. A text is cut only where the vocabulary's own split pattern
always cuts; texts for which that is uncertain are encoded in one piece.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from functools import lru_cache

import tiktoken

# The vocabulary's published split pattern and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}

# A word before a full stop, comma or white space, or anything else unbroken, or white space.
CHUNK = re.compile(r" ?[^\W\d_]++(?=[., \n])| ?[^ \t-\r]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+")
# White space beyond ASCII may join a run across a chunk's edge.
WHOLE = re.compile("[\x1c-\x1f\x85\xa0  -     　]|<\\|endoftext\\|>")


class ChunkIds(dict):
    """Chunk to ids (little-endian unsigned 32-bit), filled on demand and emptied when full."""

    def __init__(self, ranks_file: str, room: int = 300_000) -> None:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.room = room

    def whole(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.room:
            self.clear()
        ids = self.encoding.encode_ordinary(chunk)
        ids = struct.pack(f"<{len(ids)}I", *ids)
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, four bytes each."""
        if WHOLE.search(text):
            return self.whole(text)
        return b"".join(map(self.__getitem__, CHUNK.findall(text)))


@lru_cache(maxsize=2)
def chunk_ids(ranks_file: str) -> ChunkIds:
    """One cache per Python worker and vocabulary."""
    return ChunkIds(ranks_file)


def default_ranks_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
