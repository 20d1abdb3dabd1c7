"""Byte-level BPE encoding and decoding with a rank file.

Text is split by a pattern and each piece is encoded on its own: its bytes form
a linked list, and of all neighbouring pairs the one with the lowest rank is
merged first, the leftmost one among equals.  Pairs wait in a queue with one
bucket for each rank.  A two-level bitmap marks the ranks in use, so the next
rank is found by two find-first-set steps however long the piece is, and
entries whose pair has changed since are skipped when they come up.  A piece
of n bytes takes about n log n steps, where a scan for the lowest rank would
take n squared.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Contractions, letters, digits, other marks (each with one leading space), white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_BITS = 256
#: Pieces that a worker remembers, and the longest of them in characters.
CACHE_PIECES = 600_000
CACHE_CHARS = 48


class RankQueue:
    """Positions by merge rank, lowest rank and then leftmost position first."""

    def __init__(self):
        self._buckets: dict[int, list[int]] = {}
        self._words: dict[int, int] = {}
        self._used = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self._buckets.get(rank)
        if bucket:
            heappush(bucket, position)
            return
        self._buckets[rank] = [position]
        word, bit = divmod(rank, WORD_BITS)
        self._words[word] = self._words.get(word, 0) | 1 << bit
        self._used |= 1 << word

    def pop(self) -> tuple[int, int] | None:
        """The next ``rank, position``, or None when the queue is empty."""
        if not self._used:
            return None
        word = (self._used & -self._used).bit_length() - 1
        bits = self._words[word]
        rank = word * WORD_BITS + (bits & -bits).bit_length() - 1
        bucket = self._buckets[rank]
        position = heappop(bucket)
        if not bucket:
            self._words[word] = bits & (bits - 1)
            if not self._words[word]:
                self._used &= self._used - 1
        return rank, position


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece of text."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    size = len(piece)
    end = list(range(1, size + 1))  # where the token that starts here ends; 0 once it is merged away
    before = list(range(-1, size))  # where the token before starts
    rank_of, queue = ranks.get, RankQueue()
    pair_rank = [rank_of(piece[start:start + 2]) for start in range(size - 1)] + [None]
    for start, rank in enumerate(pair_rank):
        if rank is not None:
            queue.push(rank, start)
    while entry := queue.pop():
        rank, start = entry
        middle = end[start]
        if not middle or pair_rank[start] != rank:
            continue
        end[start], end[middle] = end[middle], 0
        after, left = end[start], before[start]
        pair_rank[start] = None
        if after < size:
            before[after] = start
            rank = pair_rank[start] = rank_of(piece[start:end[after]])
            if rank is not None:
                queue.push(rank, start)
        if left >= 0:
            rank = pair_rank[left] = rank_of(piece[left:after])
            if rank is not None:
                queue.push(rank, left)
    return [ranks[piece[start:stop]] for start, stop in enumerate(end) if stop]


class ByteBpe(dict):
    """Encoder and decoder for one rank file; as a dict it remembers the ids of short pieces."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        super().__init__()
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._bytes = {rank: token for token, rank in self.ranks.items()}
        self.size = max(self._bytes, default=-1) + 1
        self._digits = {rank: str(rank) for rank in self._bytes}
        self._pieces = regex.compile(pattern).findall

    def __missing__(self, piece: str) -> list[int]:
        ids = merge_piece(piece.encode(), self.ranks)
        if len(self) < CACHE_PIECES and len(piece) <= CACHE_CHARS:
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, self._pieces(text or ""))))

    def decode(self, ids) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids))

    def listed(self, ids) -> str:
        """The ids as decimal numbers joined by commas."""
        return ",".join(map(self._digits.__getitem__, ids))


@lru_cache(maxsize=1)
def shared_codec(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> ByteBpe:
    """The codec of this worker process, kept between tasks."""
    return ByteBpe(rank_file, pattern)


def read_ranks(path: str) -> bytes:
    """The rank file's content, which tasks receive, so that only the driver needs the file."""
    with open(path, "rb") as f:
        return f.read()


def encode(text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids (array of int) of each text, without special tokens; empty for null and empty texts."""

    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = shared_codec(rank_file, pattern)
        for texts in batches:
            yield pd.Series([np.array(codec.encode(t), np.int32) for t in texts], dtype="object")

    return F.pandas_udf(of_batches, "array<int>")(text)


def decode(ids: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that token ids stand for; empty for null and empty arrays."""

    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = shared_codec(rank_file, pattern)
        for rows in batches:
            yield pd.Series([b"" if r is None else codec.decode(r.tolist()) for r in rows], dtype="object")

    return F.pandas_udf(of_batches, "binary")(ids)


def round_trip_digests(text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Digests of each text's ids and of the bytes they decode to, as a check of stored tokens.

    A struct of ``n_tokens``, ``ids_sha256`` (of the ids as decimals joined by
    commas) and ``decoded_sha256``.  Encodes and decodes in one pass, so the
    ids never leave the worker.
    """

    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = shared_codec(rank_file, pattern)
        for texts in batches:
            rows = []
            for t in texts:
                ids = codec.encode(t)
                rows.append((len(ids), sha256(codec.listed(ids).encode()).hexdigest(),
                             sha256(codec.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.pandas_udf(of_batches, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)
