"""Data-quality profiles: each returns the table behind a chart or a printed summary.

Wide summaries are computed in one aggregate pass over the table (the
number of scans does not grow with the number of columns) and turned
into one row per column with ``stack``.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import stable
from .quantiles import exact_quantiles

FEW_DISTINCT = 100_000


def _stack(df: DataFrame, names: list[str], exprs: list[str], out: str = "column_name, value") -> DataFrame:
    pairs = ", ".join(f"'{n}', {e}" for n, e in zip(names, exprs))
    return df.selectExpr(f"stack({len(names)}, {pairs}) AS ({out})")


def as_text(c: str, dtype: T.DataType) -> Column:
    """A value as text; dates as ``yyyy-MM-dd``, numbers in Spark's shortest round-trip form."""
    return F.col(c).cast("string")


def melt_text(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column_name, value) with every value as text, nulls kept."""
    cols = cols or df.columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    texts = df.select([as_text(c, types[c]).alias(c) for c in cols])
    return _stack(texts, cols, [f"`{c}`" for c in cols])


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """Row and column count of a table as one row."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def null_percentages(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Percentage of nulls in each column: ``100 * nulls / rows``."""
    cols = cols or df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    pct = [f"CAST(`{c}` AS DOUBLE) * 100.0 / CAST(_rows AS DOUBLE)" for c in cols]
    return _stack(wide, cols, pct, "column_name, null_pct")


def missingness_map(df: DataFrame, bucket: Column, cols: list[str], bucket_name: str = "month") -> DataFrame:
    """Null percentage per bucket (e.g. month) and column: the data of a missingness heatmap."""
    wide = df.groupBy(bucket.alias(bucket_name)).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE) * 100.0 / CAST(_rows AS DOUBLE)" for c in cols)
    return wide.selectExpr(bucket_name, f"stack({len(cols)}, {pairs}) AS (column_name, null_pct)")


def value_counts(df: DataFrame, cols: list[str], dropna: bool = True) -> DataFrame:
    """Frequency of each value of each column (counted map-side before the shuffle)."""
    melted = melt_text(df, cols)
    if dropna:
        melted = melted.filter(F.col("value").isNotNull())
    return melted.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def top_values(df: DataFrame, cols: list[str] | None = None, dropna: bool = False) -> DataFrame:
    """Per column: its most frequent value (smallest text on ties), that count, the row
    count and the number of distinct non-null values."""
    counts = value_counts(df, cols or df.columns, dropna=dropna)
    pick = F.min_by(F.struct(F.col("value").alias("v"), F.col("n").alias("n")),
                    F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v")))
    return counts.groupBy("column_name").agg(
        pick.alias("_top"), F.sum("n").alias("rows"),
        F.count(F.when(F.col("value").isNotNull(), 1)).alias("n_distinct"),
    ).select("column_name", F.col("_top.v").alias("top_value"), F.col("_top.n").alias("top_count"),
             "rows", "n_distinct")


def low_information_columns(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Columns whose most frequent value, null included, covers more than ``threshold``."""
    top = top_values(df, dropna=False)
    share = F.col("top_count").cast("double") / F.col("rows").cast("double")
    return top.select("column_name", "top_value", share.alias("top_share")).filter(F.col("top_share") > threshold)


def _exact_std(c: str) -> Column:
    """Sample deviation of whole numbers from exact integer sums (order independent)."""
    x = F.col(c).cast("decimal(38,0)")
    n = F.count(F.col(c)).cast("decimal(38,0)")
    s1, s2 = F.sum(x), F.sum(x * x)
    num = (n * s2 - s1 * s1).cast("double")
    den = (n * (n - F.lit(1))).cast("double")
    return F.when(F.count(F.col(c)) >= 2, F.sqrt(num / den))


def describe_numeric(df: DataFrame, cols: list[str], exact_integers: bool = True) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column."""
    df = stable(df.select(cols))
    quartiles = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    aggs = []
    for c in cols:
        std = _exact_std(c) if exact_integers else F.stddev_samp(c)
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
            std.alias(f"{c}__std"),
            F.min(c).cast("double").alias(f"{c}__min"),
            F.array(*[F.lit(q).cast("double") for q in quartiles[c] or [None] * 3]).alias(f"{c}__q"),
            F.max(c).cast("double").alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = [
        f"'{c}', `{c}__n`, `{c}__mean`, `{c}__std`, `{c}__min`, `{c}__q`[0], `{c}__q`[1], `{c}__q`[2], `{c}__max`"
        for c in cols
    ]
    return wide.selectExpr(
        f"stack({len(cols)}, {', '.join(rows)}) AS (column_name, n, mean, std, min, q25, median, q75, max)")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair over the ``n`` rows where both are present.

    Null when fewer than two such rows or when either column is constant
    over them.  One aggregate pass computes every pair's moments.
    """
    aggs, names = [], []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            k = f"{a}__{b}"
            names.append((a, b, k))
            aggs += [F.regr_count(b, a).alias(f"{k}_n"), F.regr_sxx(b, a).alias(f"{k}_sxx"),
                     F.regr_syy(b, a).alias(f"{k}_syy"), F.regr_sxy(b, a).alias(f"{k}_sxy")]
    wide = df.agg(*aggs)
    rows = []
    for a, b, k in names:
        r = (f"CASE WHEN `{k}_n` >= 2 AND `{k}_sxx` > 0 AND `{k}_syy` > 0 "
             f"THEN greatest(-1D, least(1D, `{k}_sxy` / sqrt(`{k}_sxx`) / sqrt(`{k}_syy`))) END")
        rows.append(f"'{a}', '{b}', `{k}_n`, {r}")
        if a != b:
            rows.append(f"'{b}', '{a}', `{k}_n`, {r}")
    return wide.selectExpr(f"stack({len(rows)}, {', '.join(rows)}) AS (col_a, col_b, n, r)")


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins over [min, max]; bin i is [lo + i w, lo + (i+1) w), the last also holds max.

    A constant column spans [v - 0.5, v + 0.5].  Empty bins are listed.
    """
    vals = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    stats = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    lo_l, w_l = F.lit(lo), F.lit(w)
    b0 = F.floor((F.col("x") - lo_l) / w_l)
    adj = (b0 - F.when(F.col("x") < lo_l + b0 * w_l, 1).otherwise(0)
           + F.when(F.col("x") >= lo_l + (b0 + 1) * w_l, 1).otherwise(0))
    idx = F.least(F.greatest(adj, F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = vals.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    # The bin list is fixed by ``bins``, not by the data.
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin", (lo_l + F.col("bin") * w_l).alias("lower"), (lo_l + (F.col("bin") + 1) * w_l).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def boxplot_stats(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values within k IQR of the box) and outlier count per column."""
    df = stable(df.select([F.col(c).cast("double").alias(c) for c in cols]))
    melted = _stack(df, cols, [f"`{c}`" for c in cols]).filter(F.col("value").isNotNull())
    quart = df.sparkSession.createDataFrame(list(exact_quantiles(df, cols, [0.25, 0.5, 0.75]).items()), "column_name string, q array<double>")
    fences = quart.select(
        "column_name", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    ).withColumn("lf", F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))) \
     .withColumn("uf", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")))
    # One row per listed column: a proven bound, safe to broadcast.
    joined = melted.join(F.broadcast(fences), "column_name")
    out = joined.groupBy("column_name", "q1", "median", "q3").agg(
        F.min(F.when(F.col("value") >= F.col("lf"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("uf"), F.col("value"))).alias("upper_whisker"),
        F.count(F.when((F.col("value") < F.col("lf")) | (F.col("value") > F.col("uf")), 1)).alias("n_outliers"),
    )
    return out


def kernel_density(df: DataFrame, col: str, points: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth ``sd * n ** (-1/5)`` on an even grid.

    Each distinct value contributes its weighted kernel to every grid point
    in place (an array per value, exploded and summed per point), so the
    work is spread over the tasks holding the values.
    """
    vals = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    s = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("sd"),
                 F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    n, sd = s["n"], s["sd"]
    spark = df.sparkSession
    if not n or n < 2 or not sd:
        return spark.createDataFrame([], "point int, x double, density double")
    h = sd * n ** (-1.0 / 5.0)
    start, stop = s["lo"] - cut * h, s["hi"] + cut * h
    step = (stop - start) / (points - 1)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    grid = F.transform(F.sequence(F.lit(0), F.lit(points - 1)),
                       lambda i: F.lit(start) + i.cast("double") * F.lit(step))
    weighted = vals.groupBy("x").agg(F.count(F.lit(1)).alias("w"))
    contrib = weighted.select(F.posexplode(F.transform(
        grid, lambda g: F.col("w").cast("double") * F.exp(-F.pow((g - F.col("x")) / F.lit(h), 2) / 2))).alias("point", "k"))
    dens = contrib.groupBy("point").agg((F.sum("k") * F.lit(norm)).alias("density"))
    return dens.select(F.col("point").cast("int").alias("point"),
                       (F.lit(start) + F.col("point").cast("double") * F.lit(step)).alias("x"), "density")


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: type, missing, distinct, top value and, for numbers, moments and extremes."""
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, T.NumericType)]
    top = top_values(df, dropna=True)
    medians = exact_quantiles(df, numeric, [0.5]) if numeric else {}
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(F.col(f.name)).alias(f"{f.name}__c") for f in fields],
                  *[a for c in numeric for a in (
                      F.count(F.when(F.col(c) == 0, 1)).alias(f"{c}__z"), F.avg(c).alias(f"{c}__mean"),
                      F.stddev_samp(c).alias(f"{c}__std"), F.min(c).cast("double").alias(f"{c}__min"),
                      F.lit((medians[c] or [None])[0]).cast("double").alias(f"{c}__med"),
                      F.max(c).cast("double").alias(f"{c}__max"))])
    rows = []
    for f in fields:
        c = f.name
        if c in numeric:
            extra = f"`{c}__z`, `{c}__mean`, `{c}__std`, `{c}__min`, `{c}__med`, `{c}__max`"
        else:
            extra = "CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), " \
                    "CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)"
        rows.append(f"'{c}', '{f.dataType.simpleString()}', _rows - `{c}__c`, {extra}")
    per_col = wide.selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) AS "
        "(column_name, data_type, n_missing, n_zeros, mean, std, min, median, max)")
    out = per_col.join(F.broadcast(top.select("column_name", "n_distinct", "top_value", "top_count")),
                       "column_name", "left")
    return out.select("column_name", "data_type", F.col("n_missing").cast("bigint").alias("n_missing"),
                      F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
                      "top_value", F.col("top_count").cast("bigint").alias("top_count"),
                      F.col("n_zeros").cast("bigint").alias("n_zeros"), "mean", "std", "min", "median", "max")


def value_frequencies(df: DataFrame) -> DataFrame:
    """``column_name, value, n``: how often each column holds each value (as text, null included), stored.

    ``df`` should be stored too: each column is read and counted on its own.
    """
    parts = [df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(c).alias("column_name"), F.col("value").cast("string").alias("value"), "n") for c in df.columns]
    return stable(reduce(DataFrame.unionByName, parts))


def _quartiles(numbers: DataFrame, few: int) -> DataFrame:
    """``column_name, q1, median, q3`` of values ``x`` that occur ``n`` times each.

    A column with at most ``few`` distinct values is one aggregate.  The others' values are summed up in
    ordered parts first, and only the parts that hold a wanted rank are looked into.
    """
    shares = F.array(*[F.lit(q) for q in (0.25, 0.5, 0.75)])
    sizes = {r["column_name"]: r["k"] for r in numbers.groupBy("column_name").agg(F.count("x").alias("k")).collect()}
    small = numbers.where(F.col("column_name").isin([c for c, k in sizes.items() if k <= few]))
    found = small.groupBy("column_name").agg(F.percentile("x", shares, F.col("n")).alias("q"))
    for c in (c for c, k in sizes.items() if k > few):
        rows = numbers.where(F.col("column_name") == c).select(F.explode(F.expr("array_repeat(x, int(n))")).alias(c))
        quartiles = exact_quantiles(rows, [c], [0.25, 0.5, 0.75])
        found = found.unionByName(numbers.sparkSession.createDataFrame(list(quartiles.items()), "column_name string, q array<double>"))
    return found.select("column_name", *[F.col("q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))])


def frequency_quality(counts: DataFrame, measures: list[str], threshold: float = 0.5, few: int = FEW_DISTINCT) -> DataFrame:
    """One row per column: nulls, distinct values, the dominant value, and for ``measures`` zeros, moments and box-plot figures.

    ``counts`` says how often each value occurs (see ``value_frequencies``); the measures hold whole numbers.
    Null counts as a value that can dominate a column; of equally frequent values the smallest text is named,
    null last.  ``low_information`` tells whether the dominant value covers more than ``threshold`` of the rows.
    """
    order = F.struct((-F.col("n")).alias("n"), F.col("value").isNull().alias("missing"), "value")
    found = counts.groupBy("column_name").agg(
        F.min(order).alias("top"), F.sum("n").alias("rows"), F.count("value").alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"))
    share = -F.col("top.n") / F.col("rows")
    found = found.select("column_name", (F.lit(100.0) * F.col("nulls") / F.col("rows")).alias("null_pct"), "n_distinct",
                         F.col("top.value").alias("top_value"), share.alias("top_share"), (share > threshold).alias("low_information"))
    numbers = counts.where(F.col("column_name").isin(measures)).withColumn("x", F.col("value").cast("double"))
    whole, times = F.col("value").cast("decimal(38,0)"), F.col("n").cast("decimal(38,0)")
    size, total, squares = F.sum(F.when(F.col("x").isNotNull(), times)), F.sum(whole * times), F.sum(whole * whole * times)
    variance = (size * squares - total * total).cast("double") / (size * (size - 1)).cast("double")
    moments = numbers.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("x") == 0, F.col("n"))), F.lit(0)).alias("n_zeros"),
        (total.cast("double") / size.cast("double")).alias("mean"), F.when(size >= 2, F.sqrt(variance)).alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    quartiles = _quartiles(numbers.where("x IS NOT NULL"), few)
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    low, high = F.col("x") >= F.col("q1") - reach, F.col("x") <= F.col("q3") + reach
    # One row per column in each of the broadcast tables.
    boxes = numbers.where("x IS NOT NULL").join(F.broadcast(quartiles), "column_name").groupBy("column_name", "q1", "median", "q3").agg(
        F.min(F.when(low, F.col("x"))).alias("lower_whisker"), F.max(F.when(high, F.col("x"))).alias("upper_whisker"),
        F.sum(F.when(low & high, 0).otherwise(F.col("n"))).alias("n_outliers"))
    for part in (moments, boxes):
        found = found.join(F.broadcast(part), "column_name", "left")
    return found.select("column_name", "null_pct", "n_distinct", "top_value", "top_share", "low_information", "n_zeros", "mean", "std",
                        "min", "q1", "median", "q3", "max", "lower_whisker", "upper_whisker", "n_outliers")


def column_quality(df: DataFrame, measures: list[str], threshold: float = 0.5) -> DataFrame:
    """``frequency_quality`` of a table's columns."""
    return frequency_quality(value_frequencies(stable(df)), measures, threshold)


def approx_quantiles(df: DataFrame, cols: list[str], probs=(0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy) from one mergeable-sketch pass."""
    wide = df.agg(*[F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(c) for c in cols])
    rows = [f"'{c}', CAST({p} AS DOUBLE), `{c}`[{i}]" for c in cols for i, p in enumerate(probs)]
    return wide.selectExpr(f"stack({len(rows)}, {', '.join(rows)}) AS (column_name, q, value)")
