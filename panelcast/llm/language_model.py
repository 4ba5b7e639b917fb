"""Score texts with a hierarchical Pitman-Yor language model.

The restaurant of a context (the last two letters of the word before) shares
one parent restaurant with all others; the parent draws new dishes evenly from
the vocabulary and one unknown word.  Gibbs sweeps seat the customers of every
context anew given the parent, then those of the parent given all contexts'
tables; the predictive probabilities of the kept sweeps are averaged.

Words are dealt into buckets by their hash.  A bucket holds all contexts of
its words, so that seating needs no data from other buckets, and a frequent
word has at most ``CONTEXTS`` rows however often it occurs.  Documents are
scored bucket by bucket and their parts are summed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.inputs import read_table
from panelcast.llm.wordarrays import LOWERED, mix, sliced, words_of
from panelcast.session import stable

CONTEXTS = 1024
BLOCK_SLICES, BUCKET_BYTES, MOST_BUCKETS = 6, 24 << 20, 4096
SWEEPS, KEPT = 5, 3
DISCOUNT, STRENGTH = (0.7, 0.7), (20.0, 1.0)
END = mix(np.array([1], np.uint64))
_LETTER = np.where((LOWERED >= 97) & (LOWERED <= 122), LOWERED - 96, 27 + np.arange(256) % 5).astype(np.int64)


def held_out(key):
    """Documents that the model does not learn from: one seventh, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 7 == 2, F.lit(False))


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word keys with an end token after each text, their context classes, and each token's text."""
    words = words_of(column)
    count = np.diff(words.first)
    text = np.repeat(np.arange(len(count)), count + 1)
    ends = np.cumsum(count + 1) - 1
    is_word = np.ones(len(text), bool)
    is_word[ends] = False
    keys = np.full(len(text), END[0])
    keys[is_word] = words.keys
    last = np.zeros(len(text), np.int64)
    if len(words.ends):
        before = np.maximum(words.ends - 2, 0)
        two = np.where(words.ends - words.starts > 1, _LETTER[words.data[before]], 0)
        last[is_word] = two * 32 + _LETTER[words.data[words.ends - 1]]
    context = np.zeros(len(text), np.int32)
    context[1:] = last[:-1]
    context[(ends + 1)[:-1]] = 0
    return keys, context, text.astype(np.int32)


def _bucket_edges(words: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in sorted word keys; buckets are equal ranges of the key."""
    edges = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(words, edges), [len(words)]])


def _blocks(batches, columns: int):
    """Tokens of several slices together: ``(first columns as lists, keys, contexts, text numbers)``."""
    held, texts, seen = [], 0, [[] for _ in range(columns)]
    for batch in sliced(batches, "text"):
        keys, context, text = tokens_of(batch.column(batch.schema.get_field_index("text")))
        held.append((keys, context, text + texts))
        texts += batch.num_rows
        for k in range(columns):
            seen[k].append(batch.column(k))
        if len(held) == BLOCK_SLICES:
            yield [pa.concat_arrays(x) for x in seen], *(np.concatenate(x) for x in zip(*held, strict=True))
            held, texts, seen = [], 0, [[] for _ in range(columns)]
    if held:
        yield [pa.concat_arrays(x) for x in seen], *(np.concatenate(x) for x in zip(*held, strict=True))


def _entries(keys: np.ndarray, context: np.ndarray):
    """Distinct words; distinct (word, context) pairs as one number; and the pair of each token."""
    words, word = np.unique(keys, return_inverse=True)
    pairs, pair = np.unique(word * CONTEXTS + context, return_inverse=True)
    return words, pairs, pair


_COUNTS = "bucket int, salt int, words binary, pairs binary, counts binary"


def _count(buckets: int, salts: int):
    def count(batches):
        for _, keys, context, _ in _blocks(batches, 0):
            words, pairs, pair = _entries(keys, context)
            counts = np.bincount(pair)
            edges = _bucket_edges(words, buckets)
            cuts = np.searchsorted(pairs, edges * CONTEXTS)
            salt = int(keys[0] % np.uint64(salts))
            for b in np.flatnonzero(np.diff(edges)):
                inside = slice(cuts[b], cuts[b + 1])
                yield pa.RecordBatch.from_arrays([
                    pa.array([b], pa.int32()), pa.array([salt], pa.int32()), pa.array([words[edges[b]:edges[b + 1]].tobytes()]),
                    pa.array([(pairs[inside] - edges[b] * CONTEXTS).astype("<u4").tobytes()]),
                    pa.array([counts[inside].astype("<u4").tobytes()])], names=["bucket", "salt", "words", "pairs", "counts"])
    return count


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, pairs and summed counts of all rows of a bucket."""
    words, contexts, counts = [], [], []
    for row in range(table.num_rows):
        own = np.frombuffer(table.column("words")[row].as_py(), "<u8")
        pair = np.frombuffer(table.column("pairs")[row].as_py(), "<u4")
        words.append(own[pair // CONTEXTS])
        contexts.append((pair % CONTEXTS).astype(np.int64))
        counts.append(np.frombuffer(table.column("counts")[row].as_py(), "<u4"))
    words, pairs, pair = _entries(np.concatenate(words), np.concatenate(contexts))
    return words, pairs, np.bincount(pair, np.concatenate(counts)).astype(np.int64)


def _merge_counts(table: pa.Table) -> pa.Table:
    words, pairs, counts = _merged(table)
    return pa.Table.from_arrays([table.column("bucket")[:1], table.column("salt")[:1], pa.array([words.tobytes()]),
                                 pa.array([pairs.astype("<u4").tobytes()]), pa.array([counts.astype("<u4").tobytes()])],
                                names=["bucket", "salt", "words", "pairs", "counts"])


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables of each dish after its customers were seated one by one.

    ``pull`` is the weight of a new table.  Beyond 32 customers they come in groups of a sixteenth of
    those seated, at the rates found when the group arrives.
    """
    tables = np.minimum(customers, 1)
    seated = 1
    open_ = np.flatnonzero(customers > 1)
    while len(open_):
        group = 1 if seated < 32 else seated // 16
        chance = pull[open_] / (seated - discount * tables[open_] + pull[open_])
        arriving = np.minimum(group, customers[open_] - seated)
        tables[open_] += rng.binomial(arriving, np.clip(chance, 0, 1))
        seated += group
        open_ = open_[customers[open_] > seated]
    return tables


def _sample(buckets: int, discount=DISCOUNT, strength=STRENGTH):
    """Arrow function that seats a bucket's words and returns its model and its share of the totals."""
    def sample(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        words, pairs, counts = _merged(table)
        word, context = np.divmod(pairs, CONTEXTS)
        rng = np.random.default_rng(bucket)
        vocabulary = len(words) * buckets + 1
        tables = np.minimum(counts, 1)
        parent = np.bincount(word, tables, len(words)).astype(np.int64)
        roots = np.minimum(parent, 1)
        mean_tables, kept_parent, kept_roots, totals = np.zeros(len(pairs)), [], [], []
        for sweep in range(SWEEPS):
            # The other buckets are equal shares of the hash range; their sums are taken to be like this one's.
            size = parent.sum() * buckets
            chance = (parent - discount[1] * roots + (strength[1] + discount[1] * roots.sum() * buckets) / vocabulary) / (strength[1] + size)
            open_tables = strength[0] + discount[0] * np.bincount(context, tables, CONTEXTS) * buckets
            tables = seat(counts, open_tables[context] * chance[word], discount[0], rng)
            parent = np.bincount(word, tables, len(words)).astype(np.int64)
            pull = (strength[1] + discount[1] * roots.sum() * buckets) / vocabulary
            roots = seat(parent, np.full(len(words), pull), discount[1], rng)
            if sweep >= SWEEPS - KEPT:
                mean_tables += tables / KEPT
                kept_parent.append(parent)
                kept_roots.append(roots)
                totals.append(np.concatenate([np.bincount(context, tables, CONTEXTS), [parent.sum(), roots.sum()]]))
        own = np.concatenate([np.bincount(context, counts, CONTEXTS), [len(words), counts.sum()]])
        arrays = [words, pairs.astype("<u4"), counts.astype("<u4"), mean_tables.astype("<f4"),
                  np.stack(kept_parent).astype("<u4"), np.stack(kept_roots).astype("<u4"), np.concatenate([own, *totals]).astype("<f8")]
        return pa.Table.from_arrays([table.column("bucket")[:1], *(pa.array([x.tobytes()]) for x in arrays)], names=["bucket", *_MODEL])
    return sample


_MODEL = ["words", "pairs", "counts", "tables", "parent", "roots", "totals"]
_PART = "uid long, doc {kind}, n long, known long, base double, score double"


def _ask(buckets: int, salts: int):
    """Arrow function that deals the tokens of documents to the buckets, with the documents they stand in."""
    def ask(batches):
        from pyspark import TaskContext

        uid = TaskContext.get().partitionId() << 40
        for (docs,), keys, context, text in _blocks(batches, 1):
            words, pairs, pair = _entries(keys, context)
            order = np.argsort(pair, kind="stable")
            texts, after = text[order].astype("<u4"), np.concatenate([[0], np.cumsum(np.bincount(pair))])
            edges = _bucket_edges(words, buckets)
            cuts = np.searchsorted(pairs, edges * CONTEXTS)
            salt = (uid >> 40) % salts
            for b in np.flatnonzero(np.diff(edges)):
                a, z = cuts[b], cuts[b + 1]
                inside, number = np.unique(texts[after[a]:after[z]], return_inverse=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array([b], pa.int32()), pa.array([salt], pa.int32()), pa.array([words[edges[b]:edges[b + 1]].tobytes()]),
                    pa.array([(pairs[a:z] - edges[b] * CONTEXTS).astype("<u4").tobytes()]),
                    pa.array([np.diff(after[a:z + 1]).astype("<u4").tobytes()]),
                    pa.array([number.astype("<u2" if len(inside) < 65536 else "<u4").tobytes()]),
                    pa.array([uid + inside.astype(np.int64)], pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(pa.array([0, len(inside)], pa.int32()), docs.take(pa.array(inside)))],
                    names=["bucket", "salt", "words", "pairs", "counts", "texts", "uids", "docs"])
            uid += len(docs)
    return ask


def _answer(totals: np.ndarray, discount=DISCOUNT, strength=STRENGTH):
    """Arrow function that sums, for each document, the log probabilities of its tokens in one bucket."""
    own, kept = totals[:CONTEXTS + 2], totals[CONTEXTS + 2:].reshape(KEPT, CONTEXTS + 2)
    vocabulary, size = own[CONTEXTS], own[CONTEXTS + 1]

    def answer(asked: pa.Table, model: pa.Table) -> pa.Table:
        kinds = dict(zip(_MODEL[:6], ("<u8", "<u4", "<u4", "<f4", "<u4", "<u4"), strict=True))
        m = {k: np.frombuffer(model.column(k)[0].as_py() if model.num_rows else b"", v) for k, v in kinds.items()}
        seen = np.bincount(m["pairs"] // CONTEXTS, m["counts"], len(m["words"]))
        parent, roots = (np.c_[m[k].reshape(KEPT, -1), np.zeros(KEPT)] for k in ("parent", "roots"))
        even = (strength[1] + discount[1] * kept[:, CONTEXTS + 1]) / (vocabulary + 1)
        chance = (parent - discount[1] * roots + even[:, None]) / (strength[1] + kept[:, CONTEXTS])[:, None]
        seen = np.append(seen, 0)
        pairs = np.append(m["pairs"], -1).astype(np.int64)
        inside = np.append(m["counts"] - discount[0] * m["tables"], 0)
        result = []
        for row in range(asked.num_rows):
            get = lambda name, kind, row=row: np.frombuffer(asked.column(name)[row].as_py(), kind)
            words, pair, counts = get("words", "<u8"), get("pairs", "<u4").astype(np.int64), get("counts", "<u4")
            place = np.searchsorted(m["words"], words)
            missing = np.append(m["words"], np.uint64(0))[place] != words
            missing |= place == len(m["words"])
            place[missing] = len(m["words"])
            word, context = place[pair // CONTEXTS], pair % CONTEXTS
            at = np.searchsorted(pairs[:-1], word * CONTEXTS + context)
            at[pairs[at] != word * CONTEXTS + context] = len(pairs) - 1
            back = ((strength[0] + discount[0] * kept[:, context]) * chance[:, word]).mean(0)
            score = np.log10((inside[at] + back) / (strength[0] + own[context]))
            base = np.log10((seen[word] + 1) / (size + vocabulary + 1))
            uids = asked.column("uids")[row].values
            texts = get("texts", "<u2" if len(uids) < 65536 else "<u4")
            sums = [np.bincount(texts, np.repeat(x, counts), len(uids)) for x in (np.ones(len(pair)), seen[word] > 0, base, score)]
            result.append(pa.Table.from_arrays(
                [uids, asked.column("docs")[row].values, *(pa.array(x.astype(np.int64)) for x in sums[:2]), *map(pa.array, sums[2:])],
                names=["uid", "doc", "n", "known", "base", "score"]))
        return pa.concat_tables(result) if result else pa.table(
            {"uid": pa.array([], pa.int64()), "doc": pa.array([], asked.column("docs").type.value_type),
             "n": pa.array([], pa.int64()), "known": pa.array([], pa.int64()), "base": pa.array([], pa.float64()), "score": pa.array([], pa.float64())})
    return answer


def score_language(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every row.

    Both scores are log10 probabilities of the whole text with its end: ``base_score`` of an add-one
    unigram model, ``score`` of the hierarchical model.  Null texts consist of the end alone.
    """
    texts = documents.select(F.col(key).alias("doc"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(min(max(size // BUCKET_BYTES, 24), MOST_BUCKETS))
    salts = int(size // (buckets * 64 * BUCKET_BYTES) + 1)
    counted = texts.where(~held_out("doc")).select("text").mapInArrow(_count(buckets, salts), _COUNTS)
    if salts > 1:
        counted = counted.groupBy("bucket", "salt").applyInArrow(_merge_counts, _COUNTS)
    model = stable(counted.groupBy("bucket").applyInArrow(_sample(buckets), "bucket int, " + ", ".join(f"{c} binary" for c in _MODEL)))
    totals = np.zeros((KEPT + 1) * (CONTEXTS + 2))
    for row in model.select("totals").toLocalIterator():  # at most MOST_BUCKETS rows of fixed size
        totals += np.frombuffer(row[0], "<f8")
    asked = texts.mapInArrow(_ask(buckets, salts), f"bucket int, salt int, words binary, pairs binary, counts binary, texts binary, uids array<long>, docs array<{kind}>")
    spread = model.drop("totals").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    parts = asked.groupBy("bucket", "salt").cogroup(spread.groupBy("bucket", "salt")).applyInArrow(_answer(totals), _PART.format(kind=kind))
    summed = parts.groupBy("uid").agg(F.first("doc").alias(key), *(F.sum(c).alias(c) for c in ("n", "known", "base", "score")))
    return summed.select(key, held_out(key).alias("held_out"), F.col("n").alias("n_tokens"), F.col("known").alias("n_known"),
                         F.lit(int(totals[CONTEXTS + 1])).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document."""
    return score_language(read_table(spark, folder, "documents"))
