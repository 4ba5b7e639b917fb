"""Audit how far the sources of each language differ in their words, and in which words.

Words are counted under 64-bit digests.  The first pass shuffles digests and
counts only, which tells the terms that enough documents hold.  The second pass
notes the smallest and the largest string of each of their digests.  If the two
differ, the digest stands for several terms, and these are counted again by
their strings.  All further steps work on digests; text is joined back for the
terms of the report alone.

All figures are whole numbers.  A term has the probability
``p = 1 + floor(10^9 * (count + 2) / (N + 2 V))`` in a source and ``q`` in
what it is compared with, where ``N`` adds up the counts of the ``V`` kept
terms, and adds ``floor((p - q)^2 / (p + q))`` to the distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.inputs import read_table, sized
from panelcast.llm.wordarrays import sliced, words_of
from panelcast.llm.wordcodes import NO_LETTER, code_words
from panelcast.session import stable

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
DIGEST_BITS = 64
BUCKET_ROWS = 20_000
_CELLS = 1 << 20


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys and the sums of values (or the rows) of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[begins], *(np.add.reduceat(v[order], begins) if len(begins) else v[:0] for v in values)


def count_terms(documents: DataFrame, by: list[str], bits: int = DIGEST_BITS, texts: bool = False) -> DataFrame:
    """Partial counts ``by..., digest, [term], uses, docs`` of the terms of ``text``: runs of letters, A-Z as a-z."""
    schema = ", ".join([*(f"{c} string" for c in by), "digest long", *(["term string"] if texts else []), "uses long", "docs long"])

    def count(batches):
        for batch in sliced(batches, "text"):
            words = code_words(batch.column(batch.schema.get_field_index("text")), NO_LETTER, lower=True)
            kinds = len(words.terms)
            pairs = np.sort(np.repeat(np.arange(batch.num_rows), np.diff(words.first)) * max(kinds, 1) + words.codes)
            begins = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[:len(pairs)])
            uses = np.diff(np.append(begins, len(pairs)))
            row, term = np.divmod(pairs[begins], max(kinds, 1))
            group = np.zeros(batch.num_rows, np.int64)
            for c in by:
                values = batch.column(batch.schema.get_field_index(c)).dictionary_encode()
                group = group * len(values.dictionary) + values.indices.to_numpy()
            _, example, group = np.unique(group, return_index=True, return_inverse=True)
            found, uses, docs = _sums(group[row] * max(kinds, 1) + term, uses, np.ones(len(row), np.int64))
            group, term = np.divmod(found, max(kinds, 1))
            digests = (words_of(words.terms).keys >> np.uint64(64 - bits)).view(np.int64)
            columns = [batch.column(batch.schema.get_field_index(c)).take(pa.array(example[group])) for c in by]
            columns.append(pa.array(digests[term]))
            if texts:
                columns.append(words.terms.take(pa.array(term)).cast(pa.string()))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(uses), pa.array(docs)],
                                             names=[*by, "digest", *(["term"] if texts else []), "uses", "docs"])

    return documents.select(*by, "text").mapInArrow(count, schema)


def kept_counts(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, bits: int = DIGEST_BITS) -> tuple[DataFrame, DataFrame]:
    """Counts ``lang, source, digest, part, uses, docs`` of the terms in enough documents of their language, and their texts.

    ``part`` is empty but for digests that several terms share: there it is the term itself.
    """
    keys = ["lang", "digest"]
    counts = stable(count_terms(documents, ["lang", "source"], bits).groupBy("lang", "source", "digest").agg(
        F.sum("uses").alias("uses"), F.sum("docs").alias("docs")))
    frequent = counts.groupBy(*keys).agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_documents)
    frequent = sized(frequent.select(*keys))
    counts = counts.join(frequent, keys, "left_semi").withColumn("part", F.lit(""))

    found = count_terms(documents, ["lang"], bits, texts=True).select(*keys, "term").join(frequent, keys, "left_semi").distinct()
    texts = stable(found.groupBy(*keys).agg(F.min("term").alias("term"), F.max("term").alias("last_term")))
    shared = stable(texts.where("term <> last_term").select(*keys))
    if shared.count():
        shared = sized(shared)
        split = count_terms(documents, ["lang", "source"], bits, texts=True).join(shared, keys, "left_semi")
        split = split.groupBy("lang", "source", "digest", F.col("term").alias("part")).agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
        counts = counts.join(shared, keys, "left_anti").unionByName(split)
    return counts, texts.select(*keys, "term")


def probability(uses: str, total: str, terms: str) -> Column:
    return F.expr(f"1 + (1000000000BD * ({uses} + 2)) div (({total} + 2 * {terms}) * 1BD)").cast("long")


def distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _pair_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums of distances between all sources over the terms of one bucket; a row marked ``absent`` holds the source's ``p`` of terms it lacks."""
    head = rows[rows["absent"]].sort_values("source_no")
    least, names = head["p"].to_numpy(), head["source_no"].to_numpy()
    rows = rows[~rows["absent"]]
    term = rows.groupby(["digest", "part"], sort=True).ngroup().to_numpy()
    order = np.argsort(term, kind="stable")
    term, p = term[order], rows["p"].to_numpy()[order]
    source = np.searchsorted(names, rows["source_no"].to_numpy()[order])
    sums = np.zeros((len(names), len(names)), np.int64)
    width = max(1, _CELLS // len(names))
    for start in range(0, int(term[-1]) + 1 if len(term) else 0, width):
        a, b = np.searchsorted(term, [start, start + width])
        table = np.repeat(least[:, None], min(width, int(term[-1]) + 1 - start), axis=1)
        table[source[a:b], term[a:b] - start] = p[a:b]
        for i in range(len(names) - 1):
            gap = table[i] - table[i + 1:]
            sums[i, i + 1:] += (gap * gap // (table[i] + table[i + 1:])).sum(axis=1)
    sums += sums.T
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": head["lang"].iloc[0], "source_no": names[one],
                         "other_no": names[other], "value": sums[one, other]})


def source_divergence(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS, bits: int = DIGEST_BITS) -> DataFrame:
    """Per language and source: its distance to each other source, and the terms that mark it out.

    Returns ``lang, source, part, item, value, rank``.  Rows of part ``pair`` name another source of the
    language and the distance to it over all kept terms.  Rows of part ``term`` name one of the
    ``top_terms`` terms that the source uses more than its language does, and the distance it adds.
    Ranks go by value, then by the bytes of the item.

    Null text, language or source counts as empty text.  Sources without any term are compared like the
    others.  Repeated rows count as often as they occur.  An empty table gives an empty report.  Other
    columns of the table, whatever their names, are not read.
    """
    plain = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                               for c, name in ((text, "text"), (lang, "lang"), (source, "source"))))
    counts, texts = kept_counts(plain, least_documents, bits)
    kept = counts.groupBy("lang", "digest", "part").agg(F.sum("uses").alias("all_uses"), F.sum("docs").alias("docs"))
    kept = stable(kept.where(F.col("docs") >= least_documents).drop("docs"))
    counts = stable(counts.drop("docs").join(kept, ["lang", "digest", "part"]))

    langs = kept.groupBy("lang").agg(F.sum("all_uses").alias("lang_total"), F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    sources = plain.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.fillna(0, ["total", "lang_total", "terms"])
    sources = stable(sources.withColumn("source_no", F.row_number().over(Window.partitionBy("lang").orderBy("source"))))
    rows = counts.join(sized(sources), ["lang", "source"]).select(
        "lang", "source", "source_no", "digest", "part", probability("uses", "total", "terms").alias("p"),
        probability("all_uses", "lang_total", "terms").alias("q"))
    rows = stable(rows)

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    marks = rows.where("p > q").withColumn("value", distance("p", "q")).withColumn("rank", F.rank().over(best)).where(F.col("rank") <= top_terms)
    marks = marks.join(texts, ["lang", "digest"]).withColumn("item", F.when(F.col("part") == "", F.col("term")).otherwise(F.col("part")))
    marks = marks.select("lang", "source", F.lit("term").alias("part"), "item", "value")

    buckets = rows.count() // BUCKET_ROWS + 1
    heads = sources.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))).select(
        "lang", "bucket", "source_no", F.lit(True).alias("absent"), F.lit(0).cast("long").alias("digest"), F.lit("").alias("part"),
        F.when(F.col("terms") > 0, probability("0", "total", "terms")).otherwise(F.lit(1)).alias("p"))
    dealt = rows.select("lang", F.pmod(F.xxhash64("digest", "part"), F.lit(buckets)).cast("int").alias("bucket"),
                        "source_no", F.lit(False).alias("absent"), "digest", "part", "p")
    sums = dealt.unionByName(heads).groupBy("lang", "bucket").applyInPandas(_pair_sums, "lang string, source_no int, other_no int, value long")
    sums = sums.groupBy("lang", "source_no", "other_no").agg(F.sum("value").alias("value"))
    names = sources.select("lang", "source_no", "source")
    pairs = sums.join(names, ["lang", "source_no"]).join(
        names.select("lang", F.col("source_no").alias("other_no"), F.col("source").alias("item")), ["lang", "other_no"])
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.unionByName(marks).withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between all sources of each language, and the terms that mark each source out."""
    return source_divergence(read_table(spark, folder, "documents"))
