"""Date column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col


def parse_date(c, fmt: str = "yyyy-MM-dd", strict: bool = True) -> Column:
    """Day text to a date; months use ``yyyy-MM`` and land on the first day.

    Plain ``yyyy-MM-dd`` text is cast, which is many times faster than parsing by a pattern; all other text is parsed.
    """
    text = _col(c)
    parsed = F.to_date(text, fmt) if strict else F.try_to_date(text, fmt)
    if fmt != "yyyy-MM-dd":
        return parsed
    plain = ((F.length(text) == 10) & (F.substring(text, 5, 1) == "-") & (F.substring(text, 8, 1) == "-")
             & F.substring(text, 10, 1).between("0", "9") & (text >= "0001"))
    return F.coalesce(F.when(plain, text.try_cast("date")), parsed)


def to_month(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def month_text(c) -> Column:
    """A month as ``yyyy-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")


def month_number(c) -> Column:
    return F.month(_col(c))


def months_apart(later, earlier) -> Column:
    """Whole months between two month-start dates (``12 * years + months``)."""
    a, b = _col(later), _col(earlier)
    return (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))


def date_parts(c) -> dict[str, Column]:
    """Year, month and ISO week of a date."""
    return {"year": F.year(_col(c)), "month": F.month(_col(c)), "week": F.weekofyear(_col(c))}
