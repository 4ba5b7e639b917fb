"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import preset

# Every Unicode White_Space code point (tab, line breaks, space, next line,
# no-break space, Ogham mark, the U+2000 block of spaces, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space).
WHITESPACE = ("\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` alone keeps tabs and NBSP)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_text(c) -> Column:
    """Upper-case, then strip outer Unicode white space."""
    return strip_whitespace(F.upper(_col(c)))


def replace_values(c, mapping: dict) -> Column:
    """Whole-value swaps; other values (and null) pass through."""
    out = _col(c)
    expr = None
    for old, new in mapping.items():
        cond = out == F.lit(old)
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    return out if expr is None else expr.otherwise(out)


def strip_code_prefix(c, n: int = preset.CENSUS_PREFIX_LENGTH) -> Column:
    """Drop the first ``n`` characters of a label (``'28 Madrid'`` -> ``'Madrid'``)."""
    return F.substring(_col(c), n + 1, 1 << 30)


def extract_hour(c) -> Column:
    """Text before the first colon, with ``24`` read as ``00``; other text passes."""
    hour = F.substring_index(_col(c), ":", 1)
    return F.when(hour == preset.MIDNIGHT_END, F.lit(preset.MIDNIGHT)).otherwise(hour)
