"""Feature encodings, train/test splits and cross-validation folds.

All of them are exact and independent of partitioning: positions come
from ``ordering.ordered_positions`` and random draws from a seeded hash
of the row key.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import char_hash_udf
from .ordering import hash_bucket, ordered_positions


def hash_encode(df: DataFrame, col: str, n: int = 6, prefix: str = "hash_") -> DataFrame:
    """Signed hashed counts of the characters of each distinct value of ``col``.

    Returns one row per distinct non-null value with ``{prefix}0`` ...
    ``{prefix}{n-1}`` as doubles; anagrams get equal rows.  Characters are
    hashed once each (a small distinct set), then joined back.
    """
    labels = df.select(col).filter(F.col(col).isNotNull()).distinct()
    chars = labels.select(col, F.explode(F.regexp_extract_all(F.col(col), F.lit("(?s)(.)"), 1)).alias("ch"))
    distinct_chars = chars.select("ch").distinct()
    hashed = distinct_chars.select("ch", char_hash_udf()(F.col("ch")).alias("h"))
    signed = hashed.select("ch", (F.abs(F.col("h")) % F.lit(n)).cast("int").alias("bucket"),
                           F.when(F.col("h") >= 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("sign"))
    per_char = chars.join(signed, "ch", "inner")
    sums = per_char.groupBy(col).agg(*[
        F.sum(F.when(F.col("bucket") == k, F.col("sign")).otherwise(F.lit(0.0))).alias(f"{prefix}{k}")
        for k in range(n)])
    # Values whose characters are all absent (the empty string) encode as zeros.
    return labels.join(sums, col, "left").fillna(0.0, subset=[f"{prefix}{k}" for k in range(n)])


def category_positions(df: DataFrame, col: str, by: list[str] = (), name: str = "position",
                       width: str | None = "width") -> DataFrame:
    """Distinct non-null categories sorted by code point, numbered 0..k-1 (per ``by`` group)."""
    by = list(by)
    cats = df.select(*by, col).filter(F.col(col).isNotNull()).distinct()
    out = ordered_positions(cats, [F.col(col)], F.substring(col, 1, 2), name=name, keys=by)
    out = out.withColumn(name, F.col(name).cast("int"))
    if width:
        if by:
            counts = cats.groupBy(*by).agg(F.count(F.lit(1)).cast("int").alias(width))
            out = out.join(counts, by, "inner")
        else:
            out = out.withColumn(width, F.lit(cats.count()).cast("int"))
    return out


def one_hot_vectors(df: DataFrame, col: str, name: str = "one_hot") -> DataFrame:
    """Add one sparse vector per row: 1 at the place of the row's category (sorted, none dropped), else 0.

    Only the number of categories reaches the driver.  A null category gives a vector of zeros.
    """
    placed = df.join(category_positions(df, col, name="_place", width=None), col, "left")
    size = placed.agg(F.max("_place")).first()[0]
    encoder = OneHotEncoder(inputCols=["_place"], outputCols=[name], dropLast=True, handleInvalid="error")
    # With one more place than categories, rows without a category fall into the last one, which is dropped.
    placed = placed.fillna(0 if size is None else size + 1, subset=["_place"])
    ends = df.sparkSession.createDataFrame([(0 if size is None else size + 1,)], "_place int")
    return encoder.fit(ends).transform(placed).drop("_place")


def split_by_date(df: DataFrame, time: Column, start, cutoff, name: str = "split") -> DataFrame:
    """``train`` from ``start`` to ``cutoff`` inclusive, ``test`` after; earlier rows dropped."""
    kept = df.filter(time >= F.lit(start))
    return kept.withColumn(name, F.when(time <= F.lit(cutoff), "train").otherwise("test"))


def seeded_hash(seed: int, *cols) -> Column:
    """A 64-bit pseudo-random number per row, a function of the seed and the row key."""
    return F.xxhash64(F.lit(int(seed)), *cols)


def split_random(df: DataFrame, key: list[str], test_size: float = 0.3, seed: int = 0,
                 name: str = "split") -> DataFrame:
    """Exactly ``ceil(test_size * n)`` test rows, drawn by a seeded hash of the key."""
    n = df.count()
    n_test = math.ceil(test_size * n)
    h = seeded_hash(seed, *key)
    ranked = ordered_positions(df.withColumn("_h", h), [F.col("_h"), *key], hash_bucket(F.col("_h")), "_pos")
    return ranked.withColumn(name, F.when(F.col("_pos") < n_test, "test").otherwise("train")).drop("_h", "_pos")


def split_last_n(df: DataFrame, keys: list[str], time: str, steps: int = 12, name: str = "split") -> DataFrame:
    """The last ``steps`` periods of each key are ``test``, earlier ones ``train``."""
    w = Window.partitionBy(*keys).orderBy(F.col(time).desc())
    return df.withColumn(name, F.when(F.row_number().over(w) <= steps, "test").otherwise("train"))


def expanding_folds(df: DataFrame, order_by: list, bucket: Column, n_splits: int = 5,
                    fold: str = "fold", role: str = "role") -> DataFrame:
    """Expanding-window folds: with ``t = n // (n_splits + 1)``, fold i tests the t rows
    starting at ``n - (n_splits - i) t`` and trains on every earlier row.

    One output row per fold and member row; rows after a fold's test block
    are not members of that fold.
    """
    n = df.count()
    t = n // (n_splits + 1)
    pos = ordered_positions(df, order_by, bucket, "_pos")
    k = n_splits
    folds = F.filter(F.sequence(F.lit(0), F.lit(k - 1)),
                     lambda i: F.col("_pos") < F.lit(n) - (F.lit(k - 1) - i) * F.lit(t))
    out = pos.withColumn(fold, F.explode(folds))
    test_start = F.lit(n) - (F.lit(k) - F.col(fold)) * F.lit(t)
    return (out.withColumn(role, F.when(F.col("_pos") >= test_start, "test").otherwise("train"))
            .withColumn(fold, F.col(fold).cast("int")).drop("_pos"))
