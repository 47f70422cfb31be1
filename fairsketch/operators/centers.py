"""A small set of cluster centres, held on the driver between passes.

Centres are K rows of d coordinates. Iterative jobs gather them after every
pass, as Spark's own k-means does, so each pass is planned afresh from a
literal centre list and the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CENTERS_SCHEMA = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType(), False),
        T.StructField("center", T.ArrayType(T.DoubleType(), False), False),
    ]
)


@dataclass(frozen=True)
class Centers:
    """Centre coordinates in ascending order of cluster id."""

    ids: tuple[int, ...]
    coords: tuple[tuple[float, ...], ...]

    def __post_init__(self) -> None:
        if len(self.ids) != len(self.coords):
            raise ValueError("ids and coords differ in length")
        if list(self.ids) != sorted(set(self.ids)):
            raise ValueError("cluster ids must be unique and ascending")
        dims = {len(c) for c in self.coords}
        if len(dims) > 1:
            raise ValueError(f"centres have different dimensions: {sorted(dims)}")

    @property
    def k(self) -> int:
        return len(self.ids)

    @property
    def d(self) -> int:
        return len(self.coords[0]) if self.coords else 0

    @classmethod
    def of(cls, pairs: Iterable[tuple[int, Sequence[float]]]) -> Centers:
        items = sorted((int(i), tuple(float(v) for v in c)) for i, c in pairs)
        return cls(tuple(i for i, _ in items), tuple(c for _, c in items))

    @classmethod
    def from_df(
        cls,
        df: DataFrame,
        id_col: str = "cluster_id",
        center_col: str = "center",
    ) -> Centers:
        """Gather a centre DataFrame."""
        rows = df.select(id_col, center_col).collect()
        if any(r[center_col] is None or any(v is None for v in r[center_col]) for r in rows):
            raise ValueError("a centre has a missing coordinate")
        return cls.of((r[id_col], r[center_col]) for r in rows)

    def first(self, k: int) -> Centers:
        """The centres with the ``k`` lowest ids."""
        return Centers(self.ids[:k], self.coords[:k])

    def replaced(self, new: Mapping[int, Sequence[float]]) -> Centers:
        """Centres with some coordinates replaced; the others stay."""
        return Centers(self.ids, tuple(tuple(new.get(i, c)) for i, c in zip(self.ids, self.coords)))

    def max_shift(self, other: Centers) -> float:
        """Largest Euclidean distance between matching centres of two sets."""
        best = 0.0
        for a, b in zip(self.coords, other.coords):
            best = max(best, sum((x - y) * (x - y) for x, y in zip(a, b)) ** 0.5)
        return best

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(i, list(c)) for i, c in zip(self.ids, self.coords)], CENTERS_SCHEMA)
