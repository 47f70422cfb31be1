"""A small weighted set of points that costs nearly the same as all points under any few centres."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairsketch.operators.centers import Centers
from fairsketch.operators.lloyd import run_moments


def _drawn_centers(rows: DataFrame, n: int, mean: list[float], spread: float, cells: int, seed: int) -> Centers:
    """About ``cells`` different places of the rows: half drawn evenly, half by squared distance to the mean.

    A row's turn is exponential with its weight as rate. The weights sum to 2, so
    about ``cells`` rows have their turn by ``cells / 2``, and only these are sorted.
    """
    away = sum((F.col("point")[i] - v) * (F.col("point")[i] - v) for i, v in enumerate(mean))
    weight = F.lit(1 / n) + (away / spread if spread > 0 else F.lit(1 / n))
    evenly = (F.pmod(F.xxhash64(F.lit(seed), "point_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    turns = rows.select("point", "point_id", (-F.log(evenly) / weight).alias("turn"))
    if n > cells:
        turns = turns.where(F.col("turn") <= cells / 2)
    chosen = turns.orderBy("turn", "point_id").limit(cells).collect()
    places = sorted({tuple(r["point"]) for r in chosen}) or [tuple(mean)]
    return Centers.of(enumerate(places))


def weighted_summary(points: DataFrame, group: str, size: int, seed: int) -> list[tuple[list[float], float]]:
    """At most ``size`` weighted points that stand for the rows of one group: ``(point, weight)``.

    ``points`` has ``point_id, grp, point`` and should be cached. The rows are
    divided among drawn places. Each division becomes two points on either side
    of its mean, as far from it as its rows are on average (in the square), so
    that a centre which serves all of them sees exactly their cost. Only
    divisions that several centres share are approximate. Far outliers cost most
    and are more likely to be drawn.
    """
    if size < 2:
        raise ValueError("size must be at least 2")
    rows = points.where(F.col("grp") == group)
    first = rows.select("point").first()
    if first is None:
        return []
    d = len(first["point"])
    whole = run_moments(rows, [Centers.of([(0, first["point"])])], group_a=group)[0].clusters[0]
    places = _drawn_centers(rows, whole.n, list(whole.mean), whole.n * whole.var_a, size // 2, seed)
    out = []
    for part in run_moments(rows, [places], group_a=group, engine="near")[0].clusters.values():
        off = math.sqrt(part.var_a / d)
        if off > 0:
            out += [([v + side for v in part.mean], part.n / 2) for side in (off, -off)]
        else:
            out.append((list(part.mean), float(part.n)))
    return out
