"""Population growth and incidence-rate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col


def annual_growth_rate(v0, v1, years) -> Column:
    """Geometric annual rate ``(v1 / v0) ** (1 / years) - 1``; null if either end is null."""
    ratio = F.try_divide(_col(v1).cast("double"), _col(v0).cast("double"))
    return F.pow(ratio, F.lit(1.0) / F.lit(years).cast("double")) - F.lit(1.0)


def periodic_rate(annual, periods: int = 12) -> Column:
    """Rate per period compounding to ``annual``: ``(1 + annual) ** (1 / periods) - 1``."""
    return F.pow(F.lit(1.0) + _col(annual), F.lit(1.0) / F.lit(float(periods))) - F.lit(1.0)


def project_growth(base, rate, n) -> Column:
    """``round(base * (1 + rate) ** n)``, halves to even, as a whole number."""
    return F.rint(_col(base) * F.pow(F.lit(1.0) + _col(rate), _col(n).cast("double"))).cast("bigint")


def round_half_even(c, digits: int = 2) -> Column:
    """Round a double half to even at ``digits`` decimals of the scaled value."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def incidence_rate(count, population, per: int = 100000, digits: int = 2) -> Column:
    """``round(count / population * per, digits)``: divide, scale, then round half to even."""
    raw = F.try_divide(_col(count).cast("double"), _col(population).cast("double")) * F.lit(float(per))
    return round_half_even(raw, digits)
