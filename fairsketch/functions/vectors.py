"""Distances between array points and a small set of centres.

Centres are few (K rows) and known on the driver before each pass, so they
enter the plan as one literal ``array<array<double>>``. Spark keeps such a
literal as a referenced object in generated code, so the code of a pass does
not change when the centres move between rounds and is compiled only once.
Distances to every centre come from one ``transform`` over that literal, and
the nearest centre from ``array_min``/``array_position``: a narrow per-row
step with no join between points and centres and no Python worker.

Expressions are written as SQL text and parsed once in the JVM, which keeps
planning fast even when one pass serves dozens of runs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence


def sql_double(v: float) -> str:
    """A SQL double literal that reads back as exactly ``v``."""
    v = float(v)
    if not math.isfinite(v):
        raise ValueError(f"coordinate is not finite: {v}")
    return f"({repr(v).upper()}D)"


def centers_literal(coords: Sequence[Sequence[float]]) -> str:
    """SQL for ``array<array<double>>`` holding the centres in order."""
    return "array(" + ", ".join("array(" + ", ".join(sql_double(v) for v in c) + ")" for c in coords) + ")"


def ids_literal(ids: Sequence[int]) -> str:
    return "array(" + ", ".join(str(int(i)) for i in ids) + ")"


def sq_distance_sql(point: str, center: str, d: int) -> str:
    """Squared Euclidean distance between two ``d``-long array expressions.

    The terms are summed left to right, ``(x0-c0)^2 + (x1-c1)^2 + ...``.
    """
    return " + ".join(f"(({point})[{i}] - ({center})[{i}]) * (({point})[{i}] - ({center})[{i}])" for i in range(d))


def distances_sql(point: str, coords: Sequence[Sequence[float]]) -> str:
    """SQL for the array of squared distances from ``point`` to each centre."""
    d = len(coords[0])
    return f"transform({centers_literal(coords)}, c -> {sq_distance_sql(point, 'c', d)})"


def unrolled_distances_sql(point: str, coords: Sequence[Sequence[float]]) -> str:
    """The same distances written out term by term with the centres inlined.

    Generated code for this form is plain arithmetic, the fastest per row, but
    it changes whenever the centres do, so it suits small K*d.
    """
    terms = []
    for c in coords:
        diffs = [f"(({point})[{i}] - {sql_double(v)})" for i, v in enumerate(c)]
        terms.append(" + ".join(f"{x} * {x}" for x in diffs))
    return "array(" + ", ".join(terms) + ")"


def nearest_position_sql(dists: str) -> str:
    """1-based position of the first smallest distance (a tie goes to the lowest id)."""
    return f"cast(array_position({dists}, array_min({dists})) as int)"
