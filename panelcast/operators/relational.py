"""Projections, filters, set operations and joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# -- projections and filters -------------------------------------------------

def rename_columns(df: DataFrame, names) -> DataFrame:
    """Rename by position (a list) or by name (a mapping)."""
    if isinstance(names, dict):
        return df.withColumnsRenamed(names)
    return df.toDF(*names)


def project_columns(df: DataFrame, keep=None, drop=None) -> DataFrame:
    out = df.select(*keep) if keep else df
    return out.drop(*drop) if drop else out


def select_by_type(df: DataFrame, numeric: bool = True) -> DataFrame:
    """Keep the numeric columns, or all the others."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) == numeric]
    return df.select(*cols)


def filter_equals(df: DataFrame, conditions: dict) -> DataFrame:
    """Equality on each listed column, joined by AND."""
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in conditions.items()])
    return df.filter(cond)


def filter_range(df: DataFrame, column: str, lo=None, hi=None) -> DataFrame:
    """Inclusive bounds; either may be open."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(column) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(column) <= F.lit(hi))
    return df.filter(cond)


def filter_missing(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


# -- set operations --------------------------------------------------------

def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Stack tables matching columns by name; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), others, df)


def union_distinct(df: DataFrame, *others: DataFrame, deal_by: list = ()) -> DataFrame:
    """Stack tables and keep one copy of rows identical in every column.

    The aggregation combines copies map-side before the shuffle, so a row
    re-sent many times costs one record per task, however hot.  With
    ``deal_by`` (columns, and before them the number of parts, if wanted) the
    rows are first dealt by these columns and only then compared: faster
    where few rows are copies, and rows equal in these columns stay together
    for a later aggregate.
    """
    rows = union_by_name(df, *others)
    if not deal_by:
        return rows.dropDuplicates()
    # As one value, the other columns are copied, hashed and compared at once instead of one by one.
    rest = [c for c in rows.columns if c not in deal_by]
    packed = rows.select(*[c for c in rows.columns if c in deal_by], *([F.struct(*rest).alias("_rest")] if rest else []))
    distinct = packed.repartition(*deal_by).dropDuplicates()
    return distinct.select(*[F.col(f"_rest.{c}").alias(c) if c in rest else c for c in rows.columns])


# -- joins ---------------------------------------------------------------

def _on(left: DataFrame, right: DataFrame, keys, null_safe: bool):
    if not null_safe:
        return list(keys)
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def join_lookup(df: DataFrame, dim: DataFrame, key, how: str = "inner") -> DataFrame:
    """Attach the columns of a lookup table; unmatched rows vanish with ``inner``.

    No broadcast hint: lookup tables grow with the number of regions, so
    adaptive execution broadcasts them only when their measured size allows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(dim, keys, how)


def join_key_time(df: DataFrame, right: DataFrame, key: str, time: str, null_safe: bool = False) -> DataFrame:
    """Inner join on a key and a time column (many to one, or many to many)."""
    if not null_safe:
        return df.join(right, [time, key], "inner")
    cond = _on(df, right, [time, key], True)
    return df.join(right, cond, "inner").drop(right[time]).drop(right[key])


def join_prior_year(df: DataFrame, yearly: DataFrame, key: str, year_col: str = "year",
                    offset: int = 1) -> DataFrame:
    """Left join giving each row of year Y the yearly row labelled ``Y - offset``."""
    shifted = yearly.withColumn(year_col, F.col(year_col) + F.lit(offset))
    return df.join(shifted, [key, year_col], "left")


def join_audit(left: DataFrame, right: DataFrame, keys, indicator: str = "side") -> DataFrame:
    """Full outer join tagging each row ``both``, ``left_only`` or ``right_only``."""
    l = left.withColumn("_in_left", F.lit(True))
    r = right.withColumn("_in_right", F.lit(True))
    out = l.join(r, list(keys), "full")
    side = (F.when(F.col("_in_left") & F.col("_in_right"), "both")
            .when(F.col("_in_left"), "left_only").otherwise("right_only"))
    return out.withColumn(indicator, side).drop("_in_left", "_in_right")


def unmatched_rows(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Left rows with no partner on ``keys`` (repeats kept)."""
    return left.join(right.select(*keys), list(keys), "left_anti")
