"""Exact quantiles of numeric columns by narrowing value ranges.

An exact percentile aggregate keeps every distinct value of a column in one
task.  Here a sketch proposes two values close around each wanted rank, a count
tells which side of them the rank lies on, and the search goes on between them.
Each round leaves about one value in a thousand.  Only when at most
``FEW_VALUES`` are left are these sorted in one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stable

FEW_VALUES = 10_000
ACCURACY = 10_000


@dataclass
class Rank:
    """A wanted value: the one at ``rank`` (from 0) of a column, with ``below`` values up to ``low`` and ``inside`` before ``high``."""

    column: str
    rank: int
    inside: int
    below: int = 0
    low: float | None = None
    high: float | None = None
    value: float | None = None

    def held(self) -> Column:
        """The column's values strictly between the bounds; null otherwise."""
        x = F.col(f"`{self.column}`")
        inside = x.isNotNull()
        if self.low is not None:
            inside &= x > self.low
        if self.high is not None:
            inside &= x < self.high
        return F.when(inside, x)


def _narrow(df: DataFrame, wanted: list[Rank]) -> None:
    """One round for all wanted ranks: propose two values around each, then count the values up to them."""
    around = [[min(max((w.rank - w.below + shift) / w.inside, 0.0), 1.0) for shift in (-2 * w.inside / ACCURACY, 2 * w.inside / ACCURACY)]
              for w in wanted]
    bounds = df.agg(*[F.percentile_approx(w.held(), p, ACCURACY) for w, p in zip(wanted, around, strict=True)]).first()
    counts = df.agg(*[F.count_if(test) for w, (a, b) in zip(wanted, bounds, strict=True)
                      for x in [w.held()] for test in (x < a, x <= a, x < b, x <= b)]).first()
    for i, (w, (a, b)) in enumerate(zip(wanted, bounds, strict=True)):
        under_a, to_a, under_b, to_b = (w.below + n for n in counts[4 * i:4 * i + 4])
        if under_a <= w.rank < to_a:
            w.value = a
        elif under_b <= w.rank < to_b:
            w.value = b
        elif w.rank < under_a:
            w.high, w.inside = a, under_a - w.below
        elif w.rank >= to_b:
            w.low, w.inside, w.below = b, w.inside - (to_b - w.below), to_b
        else:
            w.low, w.high, w.inside, w.below = a, b, under_b - to_a, to_a


def exact_quantiles(df: DataFrame, columns: list[str], shares: list[float], few: int = FEW_VALUES) -> dict[str, list[float] | None]:
    """The quantiles of each column, interpolated between neighbouring values; None for a column without values.

    Nulls are skipped.  The columns are written once, because every round reads them.
    """
    df = stable(df.select([F.col(f"`{c}`").cast("double").alias(c) for c in columns]))
    sizes = df.agg(*[F.count(f"`{c}`") for c in columns]).first()
    places = {c: [share * (n - 1) for share in shares] for c, n in zip(columns, sizes, strict=True) if n}
    ranks = {(c, r): Rank(c, r, n) for c, n in zip(columns, sizes, strict=True) if n for at in places[c] for r in (math.floor(at), math.ceil(at))}
    while wide := [w for w in ranks.values() if w.value is None and w.inside > few]:
        _narrow(df, wide)
    if last := [w for w in ranks.values() if w.value is None]:
        found = df.agg(*[F.element_at(F.array_sort(F.collect_list(w.held())), w.rank - w.below + 1) for w in last]).first()
        for w, value in zip(last, found, strict=True):
            w.value = value

    def between(c: str, at: float) -> float:
        low, high = ranks[c, math.floor(at)].value, ranks[c, math.ceil(at)].value
        return low if low == high else (math.ceil(at) - at) * low + (at - math.floor(at)) * high

    return {c: [between(c, at) for at in places[c]] if c in places else None for c in columns}
