"""Find benchmark passages in training documents by a broadcast set of word windows.

Every run of 13 benchmark words is a window (a shorter item is one window as
a whole).  A window of 13 words always covers one of the 7-word blocks that a
document falls into, so a document's blocks are tested first, and only windows
around a known block are looked up in the set.  Hits are verified by their
words, and the words they cover decide whether a document is contaminated.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.inputs import read_table, sized
from panelcast.session import stable

WINDOW = 13
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text):
    """Lower-cased (A-Z) words of ASCII letters, digits and non-ASCII characters; null has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def _sequence(first, last, step: int = 1):
    """Integers from ``first`` to ``last``; none if the end lies before the start."""
    return F.when(last >= first, F.sequence(first, last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Distinct ``(item, size, words, hash)`` of all windows."""
    words = benchmark.select(F.col(item).cast("string").alias("item"), plain_words(F.col(text)).alias("w")).where(F.size("w") > 0)
    size = F.least(F.size("w"), F.lit(window))
    cut = words.select("item", size.alias("size"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size("w") - size + 1), lambda i: F.slice("w", i, size))).alias("words"))
    return cut.select("item", "size", F.array_join("words", " ").alias("words"), F.xxhash64("words").alias("hash")).distinct()


def contaminated_words(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       window: int = WINDOW, least_share: float = 0.05, largest_set: int = 500_000) -> DataFrame:
    """One row per document: ``key, n_words, n_hit, n_items, items_sha256, contaminated``.

    A word is hit when it lies in any occurrence of a window.  A document is contaminated when hit
    words are at least ``least_share`` of its words.  The window set is sent to every task while it
    has at most ``largest_set`` hashes; a larger benchmark is joined instead.  Null and empty texts
    have no words; rows that repeat a key are judged one by one.
    """
    windows = stable(benchmark_windows(benchmark, window=window))
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    small = windows.select("hash").distinct().count() <= largest_set

    def hashes(size: int, block: int) -> list[int]:
        """Hashes of the runs of ``block`` words in windows of ``size`` words."""
        words = F.split("words", " ")
        runs = F.transform(F.sequence(F.lit(1), F.lit(size - block + 1)), lambda i: F.xxhash64(F.slice(words, i, block)))
        return [r["h"] for r in windows.where(F.col("size") == size).select(F.explode(runs).alias("h")).distinct().collect()]

    known = {s: (hashes(s, (s + 1) // 2), hashes(s, s)) for s in sizes} if small else {}

    def hits(words, size: int):
        last, block = F.size(words) - size + 1, (size + 1) // 2
        if small:
            blocks = F.filter(_sequence(F.lit(1), F.size(words) - block + 1, block),
                              lambda i: F.xxhash64(F.slice(words, i, block)).isin(known[size][0]))
            near = F.flatten(F.transform(blocks, lambda i: _sequence(F.greatest(F.lit(1), i + block - size), F.least(i, last))))
            found = F.filter(F.array_distinct(near), lambda i: F.xxhash64(F.slice(words, i, size)).isin(known[size][1]))
        else:
            found = _sequence(F.lit(1), last)
        return F.transform(found, lambda i: F.struct(
            i.alias("start"), F.lit(size).alias("size"), F.array_join(F.slice(words, i, size), " ").alias("words")))

    def scan(words):
        every = F.concat(*(hits(words, s) for s in sizes)) if sizes else F.array().cast("array<struct<start:int,size:int,words:string>>")
        return F.struct(F.size(words).cast("long").alias("n_words"), every.alias("hits"))

    # The words are bound to a lambda variable, so they are split once and not once per window.
    scanned = documents.select(F.col(key), F.get(F.transform(F.array(plain_words(F.col(text))), scan), F.lit(0)).alias("s"))
    scanned = stable(scanned.select(key, "s.*").withColumn("row", F.monotonically_increasing_id()))
    found = scanned.where(F.size("hits") > 0).select("row", F.explode("hits").alias("h")).select("row", "h.*")
    verified = found.join(windows.select("item", "size", "words"), ["size", "words"])
    spans = F.sort_array(F.collect_set(F.struct("start", F.col("size").alias("size"))))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("to"), F.lit(0).alias("n")), lambda a, s: F.struct(
        F.greatest(a["to"], s["start"] + s["size"]).alias("to"),
        (a["n"] + F.greatest(F.lit(0), s["start"] + s["size"] - F.greatest(s["start"], a["to"]))).alias("n")), lambda a: a["n"])
    per_row = verified.groupBy("row").agg(spans.alias("spans"), F.sort_array(F.collect_set("item")).alias("items")).select(
        "row", covered.cast("long").alias("hit"), "items")
    n_hit = F.coalesce("hit", F.lit(0))
    return scanned.join(per_row, "row", "left").select(
        key, "n_words", n_hit.alias("n_hit"), F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(least_share).cast("decimal(10,6)"))).alias("contaminated"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without those that are contaminated, all columns kept."""
    keyed = documents.select(F.xxhash64(text).alias("text_key"), text)
    bad = contaminated_words(keyed, benchmark, "text_key", text).where("contaminated").select("text_key").distinct()
    return documents.join(sized(bad), F.xxhash64(text) == F.col("text_key"), "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items."""
    return contaminated_words(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
