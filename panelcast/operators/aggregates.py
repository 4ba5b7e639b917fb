"""Grouped aggregates of the panel: monthly roll-ups, modes, extents and endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import months_apart, to_month
from ..functions.numbers import exact_mean, exact_weighted_mean


def monthly_panel(df: DataFrame, key: str, time: str, sums: list[str], means: list[str],
                  weight: str | None = None, month_col: str = "month") -> DataFrame:
    """Per month and key: totals of ``sums`` and means of ``means`` (nulls skipped).

    With ``weight`` each input row stands for ``weight`` rows of the
    expanded table (a join aggregated before it was expanded), so the
    result equals the roll-up of the expanded rows.  Means are exact.
    """
    aggs = [F.sum(c).alias(c) for c in sums]
    for c in means:
        aggs.append((exact_mean(c) if weight is None else exact_weighted_mean(c, weight)).alias(c))
    return df.groupBy(to_month(time).alias(month_col), F.col(key)).agg(*aggs)


def period_totals(df: DataFrame, time: str, col: str, total_name: str = "total",
                  rows_col: str | None = "rows", weight: str | None = None) -> DataFrame:
    """Total of ``col`` per month of ``time`` (null when every value is null)."""
    aggs = [F.sum(col).alias(total_name)]
    if rows_col:
        aggs.append((F.count(F.lit(1)) if weight is None else F.sum(weight)).alias(rows_col))
    return df.groupBy(to_month(time).alias("month")).agg(*aggs)


def collapse_panel(df: DataFrame, time: str, sums: list[str], means: list[str],
                   count_col: str | None = None) -> DataFrame:
    """One row per period: unweighted means over keys and plain sums."""
    aggs = [exact_mean(c).alias(c) for c in means]
    aggs += [F.sum(c).alias(f"{c}_sum") for c in sums]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return df.groupBy(time).agg(*aggs)


def distinct_values(df: DataFrame, cols) -> DataFrame:
    return df.select(*cols).distinct()


def distinct_count(df: DataFrame, col: str) -> int:
    """Exact number of distinct values, a null counting as one value when present."""
    return df.agg(F.count_distinct(F.struct(F.col(col))).alias("n")).first()["n"]


def column_modes(df: DataFrame, col: str, by: list[str] = (), exclude: list = (),
                 mode_name: str = "mode", count_name: str | None = None) -> DataFrame:
    """Most frequent non-null value of ``col`` per group; the smallest value wins a tie.

    Counting by (group, value) is combined map-side, so a hot group costs
    one record per task and value; the pick per group runs on those counts.
    """
    by = list(by)
    vals = df.filter(F.col(col).isNotNull())
    if exclude:
        vals = vals.filter(~F.col(col).isin(list(exclude)))
    counts = vals.groupBy(*by, col).agg(F.count(F.lit(1)).alias("_n"))
    best = F.min_by(F.struct(F.col(col).alias("v"), F.col("_n").alias("n")),
                    F.struct((-F.col("_n")).alias("neg"), F.col(col).alias("v")))
    out = counts.groupBy(*by).agg(best.alias("_best")) if by else counts.agg(best.alias("_best"))
    cols = [*by, F.col("_best.v").alias(mode_name)]
    if count_name:
        cols.append(F.col("_best.n").alias(count_name))
    return out.select(*cols)


def column_extent(df: DataFrame, col: str, by: list[str] = (), months: bool = False) -> DataFrame:
    """Minimum and maximum of a column; for months also the span between them."""
    by = list(by)
    out = df.groupBy(*by).agg(F.min(col).alias("first"), F.max(col).alias("last"))
    if months:
        out = out.withColumn("span_months", months_apart("last", "first"))
    return out


def endpoint_values(df: DataFrame, key: str, year: str, value: str, y0: int, y1: int,
                    names=("v0", "v1")) -> DataFrame:
    """Each key's value in year ``y0`` and in year ``y1`` (null if absent).

    Copies of one (key, year) are expected to agree; the largest is taken.
    """
    return df.groupBy(key).agg(
        F.max(F.when(F.col(year) == y0, F.col(value))).alias(names[0]),
        F.max(F.when(F.col(year) == y1, F.col(value))).alias(names[1]),
    )
