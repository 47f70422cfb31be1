"""Exact order statistics of a distributed column, found by narrowing histograms.

Every pass counts the values that can still be the one asked for in equal-width
buckets; only bucket counts leave the tasks. The bucket that holds the wanted
rank becomes the next pass's range, until a single value is left. No sort, and
no task sees a group's values together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def kth_smallest(values: DataFrame, wanted: Sequence[tuple[object, int]]) -> list[float]:
    """The ``rank``-th smallest ``value`` of each wanted ``(key, rank)``, ranks from 1.

    ``values`` has ``key`` and a double ``value`` without nulls; repeated values
    count each time. All wanted ranks share every pass, so cache ``values`` if
    it is costly to make.
    """
    ends = {r.key: (r.lo, r.hi) for r in values.groupBy("key").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).collect()}
    spans = [(*ends[key], rank) for key, rank in wanted]
    v = F.col("value")
    while still := [i for i, (lo, hi, _) in enumerate(spans) if lo < hi]:
        places = []
        for i in still:
            lo, hi, _ = spans[i]
            bucket = F.floor((v - lo) / F.lit(hi - lo) * BUCKETS).cast("int")
            inside = (F.col("key") == wanted[i][0]) & v.between(lo, hi)
            places.append(F.when(inside, F.struct(F.lit(i).alias("i"), bucket.alias("bucket"))))
        counts = (
            values.select("value", F.explode(F.array(*places)).alias("p"))
            .where("p is not null")
            .groupBy("p.i", "p.bucket")
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
            .collect()
        )
        for i in still:
            rank = spans[i][2]
            for r in sorted((r for r in counts if r.i == i), key=lambda r: r.bucket):
                if rank <= r.n:
                    spans[i] = (r.lo, r.hi, rank)
                    break
                rank -= r.n
    return [lo for lo, _, _ in spans]
