"""Near-duplicate groups by SimHash fingerprints, found around the words of a covering code.

Fingerprints have 64 bits, cut into three blocks. Two fingerprints that differ
in at most four bits differ in at most one bit of some block, so each block is
searched for that. The block's anchors are the words of a code that leaves no
block value farther than one bit from an anchor: a (15, 11) Hamming code on its
first bits, every value of the others. A fingerprint is at home at its nearest
anchor and visits every anchor within the covering radius plus the threshold of
the block, two bits. Whoever is within the threshold of a fingerprint therefore
visits its home, and comparing homes with visitors at each anchor loses no pair.

Only distinct fingerprints are compared, so exact copies cost nothing. Crowded
anchors are split into cells of two chunks each, which together hold every pair.
Each task reports how the fingerprints at its anchors hang together, not each
pair of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.llm.components import connected_components
from fairsketch.llm.tables import saved

SEED = 42
#: First bit and width of each block.
BLOCKS = ((0, 21), (21, 21), (42, 22))
HAMMING_BITS = 15
#: Fingerprints of one anchor that a task compares at once.
CHUNK = 8192
MAX_PAIRS = 1 << 21


def text_fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats counted; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle:
        starts, ends = starts[: len(words) - shingle + 1], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(starts), 1 << 16):
        some = zip(starts[k : k + (1 << 16)].tolist(), ends[k : k + (1 << 16)].tolist())
        h = np.array([digest(joined[i:j], SEED) for i, j in some], "<u8")
        counts += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(starts), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprint_column(text: str, shingle: int):
    """The fingerprint as a signed long; a null text counts as an empty one."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(t.as_py(), shingle) for t in texts.cast(pa.binary())]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprint(F.coalesce(text, F.lit("")))


def _syndrome(values: np.ndarray) -> np.ndarray:
    """Zero for code words, else the number of the one bit to flip, counted from 1."""
    s = np.zeros(values.shape, np.int64)
    for bit in range(HAMMING_BITS):
        s ^= np.where(values >> bit & 1, bit + 1, 0)
    return s


def _masks(width: int, reach: int) -> list[np.ndarray]:
    """For each syndrome, the flips of at most ``reach`` bits that lead to an anchor, nearest first."""
    flips = [sum(1 << b for b in bits) for n in range(reach + 1) for bits in combinations(range(width), n)]
    found = np.array(flips, np.int64)
    leads_to = _syndrome(found)
    return [found[leads_to == s] for s in range(HAMMING_BITS + 1)]


def anchors(fingerprints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor keys, the index of the fingerprint that visits, and whether it is at home there."""
    keys, rows, homes = [], [], []
    threshold = max_bits // len(BLOCKS)
    for n, (first, width) in enumerate(BLOCKS):
        part = (fingerprints >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1)
        syndromes = _syndrome(part)
        for s, masks in enumerate(_masks(width, 1 + threshold)):
            own = np.flatnonzero(syndromes == s)
            keys.append((part[own, None] ^ masks | n << 32).ravel())
            rows.append(np.repeat(own, len(masks)))
            homes.append(np.tile(np.arange(len(masks)) == 0, len(own)))
    return np.concatenate(keys), np.concatenate(rows), np.concatenate(homes)


def link_within(cells: np.ndarray, fingerprints: np.ndarray, homes: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by cell, the index of a row that each one hangs together with in its cell."""
    starts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
    sizes = np.diff(np.append(starts, len(cells)))
    group = np.repeat(np.arange(len(starts)), sizes)
    asking = np.flatnonzero(homes & (sizes[group] > 1))
    width = sizes[group[asking]]
    label = np.arange(len(cells))
    upto = np.cumsum(width)
    at = 0
    while at < len(asking):
        end = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + MAX_PAIRS, "right")))
        some, n = asking[at:end], width[at:end]
        a = np.repeat(some, n)
        b = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[group[some]], n)
        near = np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_bits
        a, b = a[near], b[near]
        while True:
            low = np.minimum(label[a], label[b])
            if (label[a] == low).all() and (label[b] == low).all():
                break
            # Hang the roots of both ends on the smaller one, then shorten the chains.
            np.minimum.at(label, label[a], low)
            np.minimum.at(label, label[b], low)
            while (label[label] != label).any():
                label = label[label]
        at = end
    return label


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the fingerprints which chains of near ones connect."""
    if max_bits >= 2 * len(BLOCKS):
        raise ValueError(f"max_bits must be under {2 * len(BLOCKS)}, so that a block differs in at most one bit")

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False)
            for k in range(0, len(fps), 4096):
                key, row, home = anchors(fps[k : k + 4096].view(np.uint64), max_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(fps[k : k + 4096][row]), pa.array(home)], ["anchor", "fp", "home"]
                )

    visits = distinct.select("fp").mapInArrow(visit, "anchor long, fp long, home boolean")
    crowded = saved(
        visits.groupBy("anchor").count().where(F.col("count") > CHUNK)
        .select("anchor", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks")),
        "crowded_anchors",
    )
    chunk = F.pmod(F.xxhash64("fp"), F.col("chunks")).cast("int")
    cells = F.when(
        F.col("chunks").isNotNull(),
        F.transform(
            F.sequence(F.lit(0), F.col("chunks") - 1),
            lambda other: F.least(other, chunk) * F.col("chunks") + F.greatest(other, chunk),
        ),
    ).otherwise(F.array(F.lit(0)))
    placed = (
        visits.join(crowded, "anchor", "left")
        .select("anchor", F.explode(cells).alias("cell"), "fp", "home")
        .repartition("anchor", "cell")
        .sortWithinPartitions("anchor", "cell")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None

        def links(rows: list[np.ndarray]) -> pa.RecordBatch:
            anchor, cell, fp, home = rows
            change = np.concatenate(([0], np.cumsum((anchor[1:] != anchor[:-1]) | (cell[1:] != cell[:-1]))))
            label = link_within(change, fp.view(np.uint64), home, max_bits)
            own = np.flatnonzero(label != np.arange(len(label)))
            return pa.RecordBatch.from_arrays([pa.array(fp[own]), pa.array(fp[label[own]])], ["a", "b"])

        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            # The last cell may go on in the next batch.
            last = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1])) if len(held[0]) else []
            if len(last):
                cut = int(last[-1]) + 1
                yield links([c[:cut] for c in held])
                held = [c[cut:] for c in held]
        if held is not None and len(held[0]):
            yield links(held)

    return placed.mapInArrow(compare, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: list[str] | None = None,
    shingle: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """``carry`` columns (default: all) with ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that chains of fingerprints at most
    ``max_bits`` apart reach, a document's own included; null if no document of
    the group has an id. Columns named like a result are replaced.
    """
    given = [c for c in (carry or docs.columns) if c not in ("fingerprint", "component_id")]
    row = F.struct(F.lit(0).alias("_"), *given).alias("row")
    marked = saved(
        docs.select(row, F.col(id_col).alias("id"), fingerprint_column(text_col, shingle).alias("fp")), "fingerprints"
    )
    distinct = saved(marked.groupBy("fp").agg(F.min("id").alias("id")), "distinct_fingerprints")
    belongs = connected_components(fingerprint_links(distinct, max_bits))
    known = distinct.join(belongs, distinct.fp == belongs.node, "left").select(
        "fp", "id", F.coalesce("component", "fp").alias("component")
    )
    smallest = known.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = known.join(smallest, "component").select("fp", "component_id")
    return marked.join(groups, "fp").select(
        *[F.col(f"row.{c}") for c in given],
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def keep_one_of_each_group(docs: DataFrame, text_col: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without near duplicates: one row of every group stays, also where ids repeat or are null."""
    row = F.struct(*docs.columns).alias("row")
    numbered = saved(docs.select(row, F.monotonically_increasing_id().alias("number")), "numbered_documents")
    texts = numbered.select("number", F.col(f"row.{text_col}").alias("text"))
    kept = near_duplicate_groups(texts, "number", "text", ["number"], shingle, max_bits).where("number = component_id")
    return numbered.join(kept.select("number"), "number", "left_semi").select("row.*")
