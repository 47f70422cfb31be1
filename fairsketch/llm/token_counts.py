"""Token counts of a byte-level BPE vocabulary, without making identifiers.

A text is split into the pieces the vocabulary's splitter makes. Within a piece,
the adjacent pair of lowest rank is merged again and again: a heap holds the
mergeable pairs and a linked list holds the symbols that are left. The count is
the piece's bytes minus its merges. Workers remember the counts of pieces they
have seen; the memory is emptied when it is full, which changes no result.
"""

from __future__ import annotations

import heapq
import json
import os

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The byte-level splitter: contractions, letters, digits, other characters, white space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
MAX_REMEMBERED = 500_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


def read_vocabulary(path: str) -> tuple[dict[tuple[str, str], int], list[str]]:
    """Merge ranks and special strings of a tokenizer's ``.json`` file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    merges = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"])
    return {m: rank for rank, m in enumerate(merges)}, [t["content"] for t in spec["added_tokens"]]


def count_symbols(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after all merges, lowest rank first and leftmost among equals."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, i + 1) for i in range(n - 1) if (r := ranks.get((symbols[i], symbols[i + 1]))) is not None]
    heapq.heapify(heap)
    symbols, merges = list(symbols), 0
    while heap:
        rank, i, j = heapq.heappop(heap)
        # Skip a pair that an earlier merge has changed.
        if not symbols[i] or after[i] != j or j >= n or ranks.get((symbols[i], symbols[j])) != rank:
            continue
        symbols[i] += symbols[j]
        symbols[j] = ""
        merges += 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := ranks.get((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (r, i, k))
        h = before[i]
        if h >= 0 and (r := ranks.get((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (r, h, i))
    return n - merges


class PieceCounts(dict):
    """Token count by piece, worked out when first asked for."""

    def __init__(self, ranks: dict[tuple[str, str], int], special: list[str]):
        super().__init__()
        self.ranks, self.symbols = ranks, byte_symbols()
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def __missing__(self, piece: str) -> int:
        n = count_symbols([self.symbols[b] for b in piece.encode()], self.ranks)
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        if len(piece) <= 64:
            self[piece] = n
        return n

    def of_text(self, text: str) -> int:
        """Tokens of a text; a special string inside it counts as its one token."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, PIECES.findall(p))) for p in parts)


_remembered: dict[object, PieceCounts] = {}


def with_token_counts(docs: DataFrame, vocabulary: str, text_col: str = "text", limit: int = 1024) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``limit``).

    ``vocabulary`` is the path of a byte-level BPE ``.json`` file on the driver.
    A null text counts as an empty one. Columns named like a result are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    key = (os.path.abspath(vocabulary), os.path.getmtime(vocabulary))

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        counts = _remembered.get(key)
        if counts is None:
            counts = _remembered[key] = PieceCounts(*shared.value)
        return pa.array([counts.of_text(t.as_py()) for t in texts], pa.int64())

    text = F.coalesce(text_col, F.lit(""))
    return docs.withColumns({"n_bytes": F.octet_length(text).cast("long"), "n_tokens": n_tokens(text)}).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
