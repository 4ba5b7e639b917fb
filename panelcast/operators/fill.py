"""Gap fills along an order: forward fill, then backward fill.

Keyed sequences of bounded length, such as a station's days, are filled by one
window each.  For an unkeyed fill that would put the whole table in one task,
and for very long sequences too much of it.  There the order is cut
into buckets (for instance months): each bucket is filled by
its own small window, and the last reading of every earlier bucket is
carried in from a per-bucket summary.  The summary has one row per bucket.
Its own carry runs per key; unkeyed, it runs over blocks of buckets and then
over pairs, fours, eights, ... of blocks, so that no task sees every bucket.

Backward fill after forward fill only touches leading gaps, so it is the
first non-null value of the key, taken from the same summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stable


def _order_struct(order_by: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order_by])


def fill_gaps(
    df: DataFrame,
    cols: list[str],
    keys: list[str],
    order_by: list[str],
    bucket: Column | None = None,
    forward: bool = True,
    backward: bool = True,
) -> DataFrame:
    """Replace nulls in ``cols`` by the last earlier value, then by the next later one.

    ``keys`` partitions the sequences (empty: one sequence over the table).
    ``order_by`` orders each sequence (ascending, nulls first).
    ``bucket`` must never decrease along ``order_by`` within a key; it bounds
    the rows any single window task sees.  Without it each key is one window.
    A column that is null throughout a key stays null.
    """
    keys, order_by = list(keys), list(order_by)
    if not forward:
        return backward_fill(df, cols, keys, order_by)
    if bucket is None:
        return _fill_by_window(df, cols, keys, order_by, forward, backward)

    b = "_fill_bucket"
    rows = df.withColumn(b, bucket)
    part = keys + [b]
    ordk = _order_struct(order_by)

    # One row per bucket: its last and first non-null value of each column.
    summary = rows.groupBy(*part).agg(*(
        [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordk)).alias(f"_last_{c}") for c in cols]
        + [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), ordk)).alias(f"_first_{c}") for c in cols]
    ))
    if not keys:
        carry = _carry_over_blocks(summary, cols, b)
    else:
        wk = Window.partitionBy(*keys).orderBy(b)
        carry = summary.select(
            *part,
            *[F.last(f"_last_{c}", ignorenulls=True).over(wk.rowsBetween(Window.unboundedPreceding, -1))
              .alias(f"_carry_{c}") for c in cols],
            *[F.first(f"_first_{c}", ignorenulls=True)
              .over(wk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
              .alias(f"_lead_{c}") for c in cols],
        )
    joined = rows.join(carry, part, "inner")
    wb = Window.partitionBy(*part).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    filled = {}
    for c in cols:
        parts = [F.col(c)]
        if forward:
            parts += [F.last(c, ignorenulls=True).over(wb), F.col(f"_carry_{c}")]
        if backward:
            parts += [F.col(f"_lead_{c}")]
        filled[c] = F.coalesce(*parts)
    return joined.withColumns(filled).select(*df.columns)


def _carry_over_blocks(summary: DataFrame, cols: list[str], b: str) -> DataFrame:
    """Last value before each bucket, and first value of all, of one sequence over the whole table.

    Buckets are cut into ordered blocks.  Level 0 knows the last value of each block, level 1 that of
    each two blocks, and so on; the blocks before any block are one such span per bit of its number.
    """
    count = max(int(summary.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    top = (count - 1).bit_length()
    # Stored, so that a bucket keeps its block whenever a task runs again.
    spread = stable(summary.repartitionByRange(count, b).withColumn("_block", F.spark_partition_id()))

    def latest(value: Column, order: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), order))

    spans = (spread.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(top))))
             .groupBy("_level", F.expr("shiftright(_block, _level)").alias("_span"))
             .agg(*[latest(F.col(f"_last_{c}"), F.col(b)).alias(f"_last_{c}") for c in cols],
                  *[F.min_by(f"_first_{c}", F.when(F.col(f"_first_{c}").isNotNull(), F.col(b))).alias(f"_lead_{c}") for c in cols]))
    earlier = (spread.select("_block").distinct()
               .withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(top))))
               .withColumn("_span", F.expr("shiftright(_block, _level)"))
               .where((F.col("_level") == top) | (F.col("_span") % 2 == 1))
               .withColumn("_span", F.when(F.col("_level") == top, 0).otherwise(F.col("_span") - 1)))
    before, whole = F.col("_level") < top, F.col("_level") == top
    carried = earlier.join(spans, ["_level", "_span"]).groupBy("_block").agg(
        *[latest(F.when(before, F.col(f"_last_{c}")), F.expr("shiftleft(_span, _level)")).alias(f"_prev_{c}") for c in cols],
        *[F.max(F.when(whole, F.col(f"_lead_{c}"))).alias(f"_lead_{c}") for c in cols])
    inside = Window.partitionBy("_block").orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    own = spread.select(b, "_block", *[F.last(f"_last_{c}", ignorenulls=True).over(inside).alias(f"_in_{c}") for c in cols])
    return own.join(carried, "_block").select(
        b, *[F.coalesce(f"_in_{c}", f"_prev_{c}").alias(f"_carry_{c}") for c in cols], *[f"_lead_{c}" for c in cols])


def _fill_by_window(df, cols, keys, order_by, forward, backward) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order_by) if keys else Window.orderBy(*order_by)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = {}
    for c in cols:
        parts = [F.col(c)]
        if forward:
            parts.append(F.last(c, ignorenulls=True).over(upto))
        if backward:
            parts.append(F.first(c, ignorenulls=True).over(whole) if forward else
                         F.first(c, ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing)))
        filled[c] = F.coalesce(*parts)
    return df.withColumns(filled)


def forward_fill(df: DataFrame, cols, keys, order_by, bucket: Column | None = None) -> DataFrame:
    """Replace each null by the last earlier non-null value of its sequence."""
    return fill_gaps(df, cols, keys, order_by, bucket, forward=True, backward=False)


def backward_fill(df: DataFrame, cols, keys, order_by) -> DataFrame:
    """Replace each null by the next later non-null value (descending forward fill)."""
    desc = [F.col(c).desc_nulls_last() for c in order_by]
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(*desc)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(upto)) for c in cols})
