"""Mix sources of documents to target shares of words.

Every source gets a target in words: its weight's share of all words, but at
most ``most_repeats`` times what it holds, with the excess shared again by
weight.  Documents of a source stand in a random but repeatable order.  The
rows are range-sorted by (source, random key), running totals of the words
are put together from the totals of the ranges, and a source is cut at the
very word at which its target is reached.  A target above the source's size
takes the whole source first, as often as it fits, and then cuts.

Everything runs as DataFrame functions.  A source may hold most of the
corpus: it then spans many ranges.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.inputs import read_table, sized
from panelcast.session import stable

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between white space (space, tab, line feed, vertical tab, form feed, return); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_totals(rows: DataFrame, order: list[Column], value: str, within: str | None = None, name: str = "before") -> DataFrame:
    """Add the sum of ``value`` over all rows that come earlier in ``order`` (with equal ``within``, which leads the order).

    Rows are dealt to ranges of the order.  Only one total for each range (and ``within`` value in it)
    is summed across ranges, so no value of ``within`` is ever one task's work.
    """
    keys = [within] if within else []
    ranged = stable(rows.repartitionByRange(*map(F.col, keys), *order).withColumn("range_no", F.spark_partition_id()))
    earlier = Window.partitionBy(*keys).orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*keys, "range_no").agg(F.sum(value).alias("range_sum"))
    totals = totals.select(*keys, "range_no", F.coalesce(F.sum("range_sum").over(earlier), F.lit(0)).alias("range_start"))
    inside = Window.partitionBy(*keys, "range_no").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(totals, [*keys, "range_no"]).withColumn(
        name, F.col("range_start") + F.coalesce(F.sum(value).over(inside), F.lit(0))).drop("range_no", "range_start")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``source_no`` and ``target`` to sources with their ``source_size``: shares of the sum of all sizes, in words.

    Sources in order of their code points, null last, take the ``weights`` in turn.  Each pass shares
    what is left after the sources at their limit; a pass reads one row of sums, and as every pass
    but the last brings more sources to their limit, few are needed.
    """
    ranked = running_totals(sources.withColumn("one", F.lit(1)), [F.col("source").asc_nulls_last()], "one", name="source_no").drop("one")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    ranked = stable(ranked.withColumn("weight", turn.cast("long")))
    limit = (F.col("source_size") * most_repeats).cast("decimal(38,0)")
    total, every = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    level = Fraction(total or 0, every or 1)  # words for each unit of weight

    def above() -> Column:
        return limit * F.lit(level.denominator) < F.col("weight").cast("decimal(20,0)") * F.lit(level.numerator)

    while True:
        held, open_ = ranked.agg(F.sum(F.when(above(), limit)), F.sum(F.when(above(), 0).otherwise(F.col("weight")))).first()
        new = Fraction(total - int(held or 0), open_) if open_ else level
        if new == level:
            break
        level = new
    share = F.col("weight") * F.lit(float(level.numerator)) / F.lit(float(level.denominator))
    return ranked.withColumn("target", F.when(above(), limit.cast("double")).otherwise(share)).drop("weight")


def plan_mixture(documents: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                 weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """How many words of each document the mix takes: ``key, size, source_size, target, taken``.

    ``taken`` counts repeats: ``taken div size`` whole copies and the first ``taken % size`` words of
    another.  A source's taken words add up to its target, rounded down.  The same rows always give
    the same mix, in whatever order they arrive.

    Documents without words (null, empty or blank text) have size 0 and give nothing; null is a source
    of its own.  Repeated rows are documents of their own.  An empty table gives an empty plan.  Other
    columns of the table, whatever their names, are not read.
    """
    rows = stable(documents.select(F.col(key).alias("doc"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")))
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    targets = sized(sources.withColumnRenamed("source", "name"))
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    order = [F.xxhash64(F.lit(seed), "doc"), F.col("doc"), F.col("size"), F.col("source")]
    rows = running_totals(rows, order, "size", within="source_no")
    budget = F.floor("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.expr("floor(target) div source_size")).otherwise(F.lit(0)).cast("long")
    rest = budget - whole * F.col("source_size")
    cut = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return rows.select(F.col("doc").alias(key), "size", "source_size", "target", (whole * F.col("size") + cut).cast("long").alias("taken"))


def mixed_texts(documents: DataFrame, plan: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The mix itself: one row for each copy a plan takes, with ``epoch`` from 0; the last copy may end early.

    ``key`` must name one document only, as in the plan's own table.
    """
    takes = plan.where("taken > 0").select(F.col(key), F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    copies = documents.join(takes, key).withColumn("epoch", F.explode(F.expr("sequence(0L, (_taken - 1) div _size)")))
    words = F.least(F.col("_size"), F.col("_taken") - F.col("epoch") * F.col("_size"))
    head = F.array_join(F.slice(F.regexp_extract_all(F.col(text), F.lit(rf"([\x20\x09-\x0D]*{WORD})"), 1), 1, words.cast("int")), "")
    return copies.withColumn(text, F.when(words < F.col("_size"), head).otherwise(F.col(text))).drop("_size", "_taken")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return plan_mixture(read_table(spark, folder, "documents"))
