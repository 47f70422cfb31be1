"""Count-Min and Count Sketch as sparse cell tables.

A sketch of depth D and width W is the DataFrame ``(row_id, bucket, value)``
of its non-zero cells; a missing cell is 0. For item ``x`` and a row's
parameters ``(a, b)`` the residue is ``u = (a*x + b) mod p``, the bucket
``u mod W`` and the Count Sketch sign +1 for even ``u``, -1 for odd. Count-Min
uses its own ``(a, b)`` per row; Count Sketch one pair for the bucket and
another for the sign.

Items are counted first and every distinct item is hashed once, weighted by
its count, so the hashing work follows the number of distinct items, not the
stream length. Cells are summed with partial aggregation, so a sketch build
shuffles at most D*W rows per task. Sketches are additive: cells of disjoint
parts sum to the cells of the whole.

Several specifications can be built and read in one pass: the spec id is a
column, and the hash parameters of all specs are one small literal array.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Specs whose cells number at most this many are broadcast to the readers.
BROADCAST_CELLS = 2_000_000

DEFAULT_PRIME = 8191


@dataclass(frozen=True)
class SketchSpec:
    """Depth, width, prime and the per-row hash parameters of one sketch spec."""

    spec_id: str
    width: int
    prime: int
    cm: tuple[tuple[int, int], ...]
    cs_bucket: tuple[tuple[int, int], ...]
    cs_sign: tuple[tuple[int, int], ...]

    def __post_init__(self) -> None:
        if not (len(self.cm) == len(self.cs_bucket) == len(self.cs_sign)) or not self.cm:
            raise ValueError(f"spec {self.spec_id!r} needs the same positive depth for all three roles")
        if self.width <= 0 or self.prime <= 1:
            raise ValueError(f"spec {self.spec_id!r} has a bad width or prime")
        if self.prime >= 2**31:
            raise ValueError("the prime must be below 2^31 so the hash cannot overflow")
        for a, b in (*self.cm, *self.cs_bucket, *self.cs_sign):
            if not (1 <= a < self.prime and 0 <= b < self.prime):
                raise ValueError(f"spec {self.spec_id!r} has a parameter outside [0, p)")

    @property
    def depth(self) -> int:
        return len(self.cm)

    @property
    def cells(self) -> int:
        return self.depth * min(self.width, self.prime)

    def rows(self) -> list[dict]:
        """The spec as ``hash_params`` rows."""
        out = []
        for role, pairs in (("cm", self.cm), ("cs_bucket", self.cs_bucket), ("cs_sign", self.cs_sign)):
            for i, (a, b) in enumerate(pairs):
                out.append(dict(spec_id=self.spec_id, role=role, row_id=i, a=a, b=b, prime=self.prime, width=self.width))
        return out

    @classmethod
    def draw(cls, spec_id: str, depth: int, width: int, seed: int, prime: int = DEFAULT_PRIME) -> SketchSpec:
        """Draw ``a`` uniformly from [1, p-1] and ``b`` from [0, p-1] for every row and role."""
        rng = random.Random(seed)

        def pairs():
            return tuple((rng.randint(1, prime - 1), rng.randint(0, prime - 1)) for _ in range(depth))

        return cls(spec_id, width, prime, pairs(), pairs(), pairs())


HASH_PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("spec_id", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("row_id", T.IntegerType()),
        T.StructField("a", T.LongType()),
        T.StructField("b", T.LongType()),
        T.StructField("prime", T.LongType()),
        T.StructField("width", T.IntegerType()),
    ]
)


def specs_to_df(spark: SparkSession, specs: Iterable[SketchSpec]) -> DataFrame:
    return spark.createDataFrame([r for s in specs for r in s.rows()], HASH_PARAMS_SCHEMA)


def load_specs(hash_params: DataFrame, spec_ids: Sequence[str] | None = None) -> dict[str, SketchSpec]:
    """Gather hash parameters (a small, bounded table) into specs by id."""
    df = hash_params
    if spec_ids is not None:
        df = df.where(F.col("spec_id").isin(list(spec_ids)))
    rows = df.select("spec_id", "role", "row_id", "a", "b", "prime", "width").collect()
    by_spec: dict[str, list] = {}
    for r in rows:
        by_spec.setdefault(r["spec_id"], []).append(r)
    specs = {}
    for sid, rs in sorted(by_spec.items()):
        primes = {r["prime"] for r in rs}
        widths = {r["width"] for r in rs}
        if len(primes) != 1 or len(widths) != 1:
            raise ValueError(f"spec {sid!r} mixes primes or widths")
        roles: dict[str, dict[int, tuple[int, int]]] = {"cm": {}, "cs_bucket": {}, "cs_sign": {}}
        for r in rs:
            roles.setdefault(r["role"], {})[int(r["row_id"])] = (int(r["a"]), int(r["b"]))
        depth = len(roles["cm"])
        for role in ("cm", "cs_bucket", "cs_sign"):
            if sorted(roles[role]) != list(range(depth)):
                raise ValueError(f"spec {sid!r} role {role!r} does not cover rows 0..{depth - 1}")
        specs[sid] = SketchSpec(
            sid,
            int(widths.pop()),
            int(primes.pop()),
            tuple(roles["cm"][i] for i in range(depth)),
            tuple(roles["cs_bucket"][i] for i in range(depth)),
            tuple(roles["cs_sign"][i] for i in range(depth)),
        )
    if spec_ids is not None:
        missing = set(spec_ids) - set(specs)
        if missing:
            raise ValueError(f"unknown sketch specs: {sorted(missing)}")
    return specs


def _hash_rows_sql(specs: Sequence[SketchSpec]) -> str:
    rows = []
    for s in specs:
        for i in range(s.depth):
            (ca, cb), (ba, bb), (sa, sb) = s.cm[i], s.cs_bucket[i], s.cs_sign[i]
            rows.append(
                f"named_struct('spec_id', '{s.spec_id}', 'row_id', {i}, 'depth', {s.depth}, "
                f"'p', {s.prime}L, 'w', {s.width}L, 'ca', {ca}L, 'cb', {cb}L, "
                f"'ba', {ba}L, 'bb', {bb}L, 'sa', {sa}L, 'sb', {sb}L)"
            )
    return "array(" + ", ".join(rows) + ")"


def _residue(item: str, a: str, b: str, p: str) -> str:
    # Reduce the item first so that a * (x mod p) + b stays below 2^62.
    return f"pmod({a} * pmod({item}, {p}) + {b}, {p})"


def hashed(df: DataFrame, specs: Sequence[SketchSpec], item_col: str = "item") -> DataFrame:
    """Every row of ``df`` once per spec row, with its buckets and sign.

    Adds ``spec_id, row_id, depth, cm_bucket, cs_bucket, cs_sign``. The
    explode keeps the input's partitioning, so a later grouping by item
    needs no new shuffle.
    """
    h = "h"
    x = f"`{item_col}`"
    out = df.select("*", F.expr(f"explode({_hash_rows_sql(specs)})").alias(h))
    return out.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.col(f"{h}.spec_id").alias("spec_id"),
        F.col(f"{h}.row_id").alias("row_id"),
        F.col(f"{h}.depth").alias("depth"),
        F.expr(f"cast(pmod({_residue(x, f'{h}.ca', f'{h}.cb', f'{h}.p')}, {h}.w) as int)").alias("cm_bucket"),
        F.expr(f"cast(pmod({_residue(x, f'{h}.ba', f'{h}.bb', f'{h}.p')}, {h}.w) as int)").alias("cs_bucket"),
        F.expr(f"if(pmod({_residue(x, f'{h}.sa', f'{h}.sb', f'{h}.p')}, 2) = 0, 1L, -1L)").alias("cs_sign"),
    )


def sketch_cells(
    weighted: DataFrame,
    specs: Sequence[SketchSpec],
    keys: Sequence[str] = (),
    item_col: str = "item",
    weight_col: str = "freq",
) -> DataFrame:
    """Non-zero cells of both sketches of every spec.

    ``weighted`` holds items with a count (usually one row per distinct
    item). Returns ``*keys, spec_id, sketch ('cm' or 'cs'), row_id, bucket,
    value``; extra ``keys`` (an hour, say) build one sketch per key value.
    """
    h = hashed(weighted.select(*keys, item_col, weight_col), specs, item_col)
    w = F.col(weight_col).cast("long")
    cells = F.array(
        F.struct(F.lit("cm").alias("sketch"), F.col("cm_bucket").alias("bucket"), w.alias("v")),
        F.struct(F.lit("cs").alias("sketch"), F.col("cs_bucket").alias("bucket"), (F.col("cs_sign") * w).alias("v")),
    )
    return (
        h.select(*keys, "spec_id", "row_id", F.inline(cells))
        .groupBy(*keys, "spec_id", "sketch", "row_id", "bucket")
        .agg(F.sum("v").alias("value"))
        .where(F.col("value") != 0)
    )


def _maybe_broadcast(cells: DataFrame, specs: Sequence[SketchSpec]) -> DataFrame:
    # The cell count is bounded by the specs themselves, whatever the data size.
    return F.broadcast(cells) if sum(2 * s.cells for s in specs) <= BROADCAST_CELLS else cells


def estimates(candidates: DataFrame, cells: DataFrame, specs: Sequence[SketchSpec], item_col: str = "item") -> DataFrame:
    """Count-Min and Count Sketch estimates for every candidate item and spec.

    ``candidates`` holds distinct items. Count-Min is the minimum over rows of
    the item's counter, a missing cell counting 0. Count Sketch is the upper
    median over rows of sign times counter: sorted ascending, the value at
    0-based position ``floor(D/2)``. Returns ``spec_id, item, cm_estimate,
    cs_estimate``.
    """
    small = _maybe_broadcast(cells, specs)
    cm = small.where(F.col("sketch") == "cm").select(
        "spec_id", "row_id", F.col("bucket").alias("cm_bucket"), F.col("value").alias("cm_value")
    )
    cs = small.where(F.col("sketch") == "cs").select(
        "spec_id", "row_id", F.col("bucket").alias("cs_bucket"), F.col("value").alias("cs_value")
    )
    h = hashed(candidates.select(F.col(item_col).alias("item")), specs)
    joined = h.join(cm, ["spec_id", "row_id", "cm_bucket"], "left").join(cs, ["spec_id", "row_id", "cs_bucket"], "left")
    signed = F.col("cs_sign") * F.coalesce(F.col("cs_value"), F.lit(0))
    return joined.groupBy("spec_id", "item").agg(
        F.min(F.coalesce(F.col("cm_value"), F.lit(0))).alias("cm_estimate"),
        F.element_at(F.array_sort(F.collect_list(signed)), F.expr("cast(max(depth) div 2 as int) + 1")).alias("cs_estimate"),
    )


def _residue_of(spec: SketchSpec, params: tuple[int, int], item_col: str) -> str:
    a, b = params
    return _residue(f"`{item_col}`", f"{a}L", f"{b}L", f"{spec.prime}L")


def _bucket(spec: SketchSpec, params: tuple[int, int], item_col: str) -> Column:
    return F.expr(f"cast(pmod({_residue_of(spec, params, item_col)}, {spec.width}L) as int)")


def count_min_cells(weighted: DataFrame, spec: SketchSpec, item_col: str = "item", weight_col: str = "freq") -> DataFrame:
    """Non-zero Count-Min cells alone: ``row_id, bucket, value``."""
    places = [
        F.struct(F.lit(i).alias("row_id"), _bucket(spec, spec.cm[i], item_col).alias("bucket")) for i in range(spec.depth)
    ]
    cells = weighted.select(F.col(weight_col).cast("long").alias("v"), F.inline(F.array(*places)))
    return cells.groupBy("row_id", "bucket").agg(F.sum("v").alias("value"))


def _with_counters(
    items: DataFrame, cells: DataFrame, spec: SketchSpec, hashes: Sequence[tuple[int, int]], item_col: str
) -> tuple[DataFrame, list[Column]]:
    """``items`` joined with the cell of each sketch row that ``hashes`` sends them to, and these counters.

    Every sketch row is joined on its own, so the items stay where they are:
    nothing is exploded, and a spec's cells, bounded by its depth and width,
    are broadcast while they are few. ``cells`` is read once per sketch row and
    should be stored.
    """
    out, counters = items, []
    for i, params in enumerate(hashes):
        own = cells.where(F.col("row_id") == i).select(F.col("bucket").alias(f"_b{i}"), F.col("value").alias(f"_v{i}"))
        own = F.broadcast(own) if spec.cells <= BROADCAST_CELLS else own
        out = out.join(own, _bucket(spec, params, item_col) == F.col(f"_b{i}"), "left")
        counters.append(F.coalesce(f"_v{i}", F.lit(0).cast("long")))
    return out, counters


def count_min_estimates(items: DataFrame, cells: DataFrame, spec: SketchSpec, item_col: str = "item") -> DataFrame:
    """``items`` with ``estimate``, the least of the item's Count-Min counters (a missing cell is 0)."""
    out, counters = _with_counters(items, cells, spec, spec.cm, item_col)
    return out.select(*items.columns, F.array_min(F.array(*counters)).alias("estimate"))


def count_sketch_estimates(items: DataFrame, cells: DataFrame, spec: SketchSpec, item_col: str = "item") -> DataFrame:
    """``items`` with ``estimate``, the upper median of the item's signed Count Sketch counters (a missing cell is 0)."""
    out, counters = _with_counters(items, cells, spec, spec.cs_bucket, item_col)
    even = [F.expr(f"pmod({_residue_of(spec, params, item_col)}, 2) = 0") for params in spec.cs_sign]
    signed = F.array_sort(F.array(*[F.when(up, c).otherwise(-c) for up, c in zip(even, counters)]))
    return out.select(*items.columns, F.get(signed, F.lit(spec.depth // 2)).alias("estimate"))


def single(cells: DataFrame, sketch: str) -> DataFrame:
    """The cells of one sketch of a one-spec build: ``row_id, bucket, value``."""
    return cells.where(F.col("sketch") == sketch).select("row_id", "bucket", "value")
