"""Find benchmark passages in documents with the q-gram lemma.

A passage of m characters that was copied with at most k edits still shares
``m - q + 1 - k q`` of its q-grams with the copy, on diagonals at most 2k apart.
For each text, shared q-grams are counted per benchmark item in overlapping bands
of diagonals. In bands that reach the bound, the item's passages are aligned with
the text within the band, whichever character they begin at.

Texts are compared in lower case with single spaces. The benchmark is a query
set: it is taken in blocks of bounded size, each of which meets every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 12
PASSAGE = 100
#: Passages that are aligned at once.
STARTS = 4096
#: Items under this length are too short to tell a copy from chance.
SHORTEST = 30
BLOCK_CHARS = 4_000_000
PIECE = 1 << 16
FILTER_BITS = 22


def normal(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def edit_budget(length: int) -> int:
    return length // 20


def gram_keys(text: str) -> np.ndarray:
    """A hash for every q-gram, from hashes of shorter grams at later offsets."""
    base = 0x9E3779B97F4A7C15
    codes = char_codes(text).astype(np.uint64) + np.uint64(1)
    grams, size = {1: codes}, 1
    while 2 * size <= Q:
        g = grams[size]
        grams[2 * size] = g[: len(g) - size] * np.uint64(pow(base, size, 1 << 64)) + g[size:]
        size *= 2
    key, upto = grams[size], size
    while upto < Q:
        size //= 2
        if upto + size <= Q:
            tail = grams[size][upto:]
            key = key[: len(tail)] * np.uint64(pow(base, size, 1 << 64)) + tail
            upto += size
    return key


def char_codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def longest_run(same: np.ndarray) -> int:
    return int(np.diff(np.flatnonzero(np.concatenate(([True], ~same, [True])))).max()) - 1


def fewest_edits(item: np.ndarray, text: np.ndarray, starts: np.ndarray, length: int, low: int, high: int, most: int) -> int:
    """Fewest edits that turn a passage of the item into a part of the text, on diagonals ``low`` to ``high``.

    Passages have ``length`` characters and begin at ``starts``; all are aligned at once.
    """
    far, steps = most + 1, np.arange(high - low + 1)
    at = starts[:, None] + low + steps
    row = np.where((at >= 0) & (at <= len(text)), 0, far)
    for i in range(length):
        at += 1
        inside = (at >= 0) & (at <= len(text))
        new = row + ((at <= 0) | (text[np.clip(at - 1, 0, len(text) - 1)] != item[starts + i][:, None]))
        new[:, :-1] = np.minimum(new[:, :-1], row[:, 1:] + 1)
        new = np.minimum.accumulate(np.where(inside, new, far) - steps, axis=1) + steps
        row = np.where(inside, np.minimum(new, far), far)
        if row.min() > most:
            return far
    return int(row.min())


class PassageIndex:
    """The q-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple[object, str]]):
        texts = [(item, normal(text)) for item, text in items]
        texts = [(item, text) for item, text in texts if len(text) >= SHORTEST]
        self.ids, self.items = [item for item, _ in texts], [char_codes(text) for _, text in texts]
        keys = [gram_keys(text) for _, text in texts]
        sizes = [len(k) for k in keys]
        of = np.repeat(np.arange(len(keys)), sizes)
        at = np.concatenate([np.arange(n) for n in sizes]) if keys else np.zeros(0, np.int64)
        keys = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.of, self.at = keys[order], of[order], at[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[self.keys >> np.uint64(64 - FILTER_BITS)] = True
        self.lengths = np.array([min(len(c), PASSAGE) for c in self.items], np.int64)
        self.budgets = np.array([edit_budget(n) for n in self.lengths.tolist()], np.int64)
        self.least = self.lengths - Q + 1 - self.budgets * Q

    def find(self, text: str) -> dict[object, int]:
        """Fewest edits by item found in the text."""
        text, found = normal(text), {}
        for start in range(0, max(1, len(text)), PIECE):
            self._find_in(text[start : start + PIECE + 2 * PASSAGE], found)
        return found

    def _find_in(self, text: str, found: dict[object, int]) -> None:
        if len(text) < Q or not len(self.keys):
            return
        keys = gram_keys(text)
        near = np.flatnonzero(self.maybe[keys >> np.uint64(64 - FILTER_BITS)])
        first = np.searchsorted(self.keys, keys[near], "left")
        n = np.searchsorted(self.keys, keys[near], "right") - first
        if not n.sum():
            return
        hit = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
        of, at = self.of[hit], self.at[hit]
        diagonal = np.repeat(near, n) - at
        step = 2 * np.maximum(self.budgets[of], 1)
        # A band starts at each multiple of 2k and is 4k wide, so that some band holds any range of 2k.
        band = diagonal // step
        spot = np.concatenate((of, of)) << 32 | np.concatenate((band, band - 1)) + (1 << 20)
        spots, shared = np.unique(spot, return_counts=True)
        codes = char_codes(text)
        for s in spots[shared >= self.least[spots >> 32]].tolist():
            k, b = s >> 32, (s & 0xFFFFFFFF) - (1 << 20)
            item, most = self.ids[k], int(self.budgets[k])
            if found.get(item, most + 1) == 0:
                continue
            own = (of == k) & ((band == b) | (band == b + 1))
            edits = self._edits(k, codes, at[own], diagonal[own], b * 2 * max(most, 1))
            if edits <= most:
                found[item] = min(edits, found.get(item, edits))

    def _edits(self, k: int, text: np.ndarray, at: np.ndarray, diagonal: np.ndarray, low: int) -> int:
        """Fewest edits of any passage of item ``k`` in the band from ``low``, where it shares q-grams ``at``."""
        item, length, most = self.items[k], int(self.lengths[k]), int(self.budgets[k])
        diagonals, n = np.unique(diagonal, return_counts=True)
        for d in diagonals[n >= length - Q + 1].tolist():
            a, b = max(0, -d), min(len(item), len(text) - d)
            if longest_run(item[a:b] == text[a + d : b + d]) >= length:
                return 0
        starts = np.arange(max(0, int(at.min()) - length + Q), min(len(item) - length, int(at.max())) + 1)
        high = low + 4 * max(most, 1)
        return min(
            (fewest_edits(item, text, starts[i : i + STARTS], length, low, high, most) for i in range(0, len(starts), STARTS)),
            default=most + 1,
        )


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, str]]]:
    block, size = [], 0
    for row in benchmark.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def with_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``benchmark_items``: the items of which the text holds a passage, and its fewest edits.

    A passage is 100 characters of an item (all of a shorter one) with at most
    one edit in 20. The array is empty for clean, empty and null texts. A column
    of that name is replaced.
    """
    as_text = dict(benchmark.dtypes)[item_col] == "string"
    kind = f"array<struct<item:{'string' if as_text else 'bigint'},edits:bigint>>"
    arrow = pa.list_(pa.struct([("item", pa.string() if as_text else pa.int64()), ("edits", pa.int64())]))
    docs = docs.drop("benchmark_items").withColumn("benchmark_items", F.array().cast(kind))

    def search_for(shared: Broadcast):
        @F.arrow_udf(kind)
        def search(texts: pa.Array) -> pa.Array:
            hits = [shared.value.find(t.as_py()) for t in texts]
            return pa.array([[{"item": i, "edits": e} for i, e in h.items()] for h in hits], arrow)

        return search

    for block in _blocks(benchmark, item_col, item_text_col):
        index = docs.sparkSession.sparkContext.broadcast(PassageIndex(block))
        docs = docs.withColumn("benchmark_items", F.concat("benchmark_items", search_for(index)(text_col)))
    return docs
