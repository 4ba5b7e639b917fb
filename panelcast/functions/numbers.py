"""Numeric parsing and exact aggregation helpers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col

# Fixed-point type used to sum measured values exactly: the inputs carry at
# most a few decimals, so sums do not depend on partitioning or row order.
EXACT_TYPE = "decimal(18,6)"


def parse_decimal_comma(c, strict: bool = False) -> Column:
    """``'12,5'`` -> 12.5.  Non-numeric text raises when ``strict``, else becomes null."""
    text = F.replace(_col(c), F.lit(","), F.lit("."))
    return text.cast("double") if strict else text.try_cast("double")


def parse_grouped_int(c, strict: bool = False) -> Column:
    """``'1.234.567'`` -> 1234567: the dots separate thousands."""
    text = F.replace(_col(c), F.lit("."), F.lit(""))
    return text.cast("bigint") if strict else text.try_cast("bigint")


def exact_sum(c) -> Column:
    """Sum of a measure in fixed point (exact, order independent)."""
    return F.sum(_col(c).cast(EXACT_TYPE))


def exact_mean(c) -> Column:
    """Mean of the non-null values, from an exact sum divided once."""
    return (exact_sum(c).cast("double") / F.count(_col(c)).cast("double"))


def millionths(c) -> Column:
    """A measure in fixed point as a whole number of millionths.

    Values that are plainly whole millionths are scaled and rounded, which is many times faster than the way over decimals.
    """
    x = _col(c).cast("double")
    scaled = x * 1e6
    plain = (F.abs(x) < 1e6) & (F.abs(scaled - F.rint(scaled)) < 1e-3)
    return F.when(plain, F.rint(scaled).cast("bigint")).otherwise((x.cast(EXACT_TYPE) * 1_000_000).cast("bigint"))


def exact_weighted_mean(c, weight) -> Column:
    """``sum(w * x) / sum(w)`` over rows where ``x`` is not null, summed exactly.

    Equals the plain mean over a table in which each row is repeated
    ``weight`` times, which lets a join be aggregated before it is expanded.
    The upper and lower bits of ``x`` are summed apart, so that whole numbers of 64 bits hold the sums.
    """
    x, w = millionths(c), _col(weight)
    upper, lower = (F.sum(part * w).cast("decimal(20,0)") for part in (F.shiftright(x, 20), x.bitwiseAND((1 << 20) - 1)))
    den = F.sum(F.when(_col(c).isNotNull(), w))
    return ((upper * (1 << 20) + lower) * F.lit(Decimal("0.000001"))).cast("double") / den.cast("double")
