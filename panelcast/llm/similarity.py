"""Link documents whose word-shingle sets are similar, and name each group by its smallest id.

Equal sets are joined first by a digest.  The others are listed by the rare
shingles in their prefixes.  Lists are kept in blocks of similar sets, and two
blocks meet only when they share enough lists, and sizes and positions in one
of them leave room for enough overlap.  Where blocks meet, the overlaps of a set with all others are
derived from those of a highly similar set that is already done: only the
lists of the shingles in which the two differ are read.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.inputs import read_table, sized
from panelcast.llm.wordarrays import mix, sliced, words_of
from panelcast.session import stable

SHINGLE, PERCENT = 4, 85
SKETCH_BITS, SKETCH_PARTS = 22, 64
BLOCK_SHINGLES, BLOCK_SETS = 1 << 17, 512
#: A prefix is longer by a shingle for every so many, and similar sets then share as many more lists.
SHARED_EVERY = 32
_FACTORS = np.random.default_rng(7).integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct 64-bit keys of each text's runs of ``size`` words; fewer words are one run, no words none."""
    words = words_of(column)
    keys, first = words.keys, words.first.tolist()
    runs = np.zeros(max(len(keys) - size + 1, 0), np.uint64)
    for k in range(size):
        runs += keys[k:k + len(runs)] * _FACTORS[k]
    runs = mix(runs).view(np.int64)
    sets = []
    for a, b in zip(first, first[1:], strict=False):
        if b - a >= size:
            sets.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(b - a):
                whole += keys[a + k] * _FACTORS[size + k]
            sets.append(mix(whole).view(np.int64))
        else:
            sets.append(runs[:0])
    return sets


def _frequency_levels(texts: DataFrame, size: int) -> np.ndarray:
    """How common each of ``2**SKETCH_BITS`` buckets of shingles is, as a power of two over twice the mean.

    The sketch has a fixed size.  It only sets the order in which shingles are listed, common ones
    last, so any counts give right links.
    """
    width = (1 << SKETCH_BITS) // SKETCH_PARTS

    def count(batches):
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in sliced(batches, "text"):
            sets = shingle_sets(batch.column(0), size)
            total += np.bincount(np.concatenate(sets) & ((1 << SKETCH_BITS) - 1), minlength=1 << SKETCH_BITS)
        packed = np.minimum(total, 255).astype(np.uint8).reshape(SKETCH_PARTS, width)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(SKETCH_PARTS)), pa.array([int(np.random.default_rng().integers(64))] * SKETCH_PARTS),
             pa.array([x.tobytes() for x in packed])], names=["part", "salt", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(width, "<i4")
        for row in table.column("counts"):
            counts = row.as_py()
            total += np.frombuffer(counts, np.uint8 if len(counts) == width else "<i4")
        return pa.Table.from_arrays([table.column("part")[:1], table.column("salt")[:1], pa.array([total.tobytes()])], names=["part", "salt", "counts"])

    schema = "part long, salt long, counts binary"
    counted = texts.mapInArrow(count, schema).groupBy("part", "salt").applyInArrow(add, schema).groupBy("part").applyInArrow(add, schema)
    total = np.zeros((SKETCH_PARTS, width))
    for row in counted.collect():
        total[row["part"]] = np.frombuffer(row["counts"], "<i4")
    return np.log2(np.maximum(total.ravel() / max(2 * total.mean(), 2), 1)).astype(np.uint8)


def _signatures(levels, size: int, percent: int):
    """Arrow function from ``key, mark, text`` to the set's size, digest and prefix, rare shingles first."""
    def sign(batches):
        for batch in sliced(batches, "text"):
            sizes, digests, prefixes = [], [], []
            for found in shingle_sets(batch.column(2), size):
                n = len(found)
                sizes.append(n)
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if n else None)
                if 100 * n < percent * (n + 1):
                    prefixes.append(found[:0])
                    continue
                order = np.lexsort((found, levels.value[found & ((1 << SKETCH_BITS) - 1)]))
                prefixes.append(found[order[:n + percent * -n // 100 + 1 + n // SHARED_EVERY]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))],
                names=["key", "mark", "n", "digest", "prefix"])
    return sign


def overlaps(sets: list[np.ndarray], alike: float = 0.7):
    """Yield ``(i, overlaps of set i with every set)``.

    The lists of a set's shingles are added up, unless a set at least ``alike`` similar is done: its
    overlaps are then corrected by the lists of the shingles that only one of the two has.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    tokens, token = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(token, kind="stable")
    lists, at = owner[order], np.concatenate([[0], np.cumsum(np.bincount(token, minlength=len(tokens)))])
    of = np.split(token, np.cumsum(sizes)[:-1])

    def listed(which: np.ndarray) -> np.ndarray:
        """How often each set occurs in the lists of some shingles."""
        lengths = at[which + 1] - at[which]
        inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return np.bincount(lists[np.repeat(at[which], lengths) + inside], minlength=len(sets))

    done = np.zeros((len(sets), len(sets)), np.int32)
    nearest, likeness = np.zeros(len(sets), np.int64), np.zeros(len(sets))
    for i in range(len(sets)):
        if likeness[i] >= alike:
            j = nearest[i]
            more = np.setdiff1d(of[i], of[j], assume_unique=True)
            less = np.setdiff1d(of[j], of[i], assume_unique=True)
            done[i] = done[j] + listed(more) - listed(less)
        else:
            done[i] = listed(of[i])
        share = done[i] / (sizes[i] + sizes - done[i])
        closer = share > likeness
        nearest[closer], likeness[closer] = i, share[closer]
        yield i, done[i]


def _meet(percent: int):
    """Arrow function for the sets of one or two blocks: each linked set with its group's head and its links."""
    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        node = table.column("node").to_numpy()
        side, copies = table.column("side").to_numpy(), table.column("copies").to_numpy()
        sets = [np.frombuffer(x.as_py(), "<i8") for x in table.column("shingles")]
        sizes = np.array([len(s) for s in sets])
        # Where two blocks meet, only pairs across them count; pairs within a block are compared where it meets itself.
        across = not table.column("own")[0].as_py()
        head, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
        for i, common in overlaps(sets):
            linked = (100 + percent) * common >= percent * (sizes[i] + sizes)
            linked &= side != side[i] if across else np.arange(len(sets)) != i
            if linked.any():
                links[i] = copies[linked].sum()
                joined = np.unique(head[np.append(np.flatnonzero(linked), i)])
                head[np.isin(head, joined)] = joined[0]
        some = links > 0
        return pa.Table.from_arrays([pa.array(node[some]), pa.array(node[head[some]]), pa.array(links[some])], names=["node", "head", "links"])
    return meet


def _grouped(documents: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """One row per document: ``key, mark`` (the text's hash), ``n`` shingles, ``team`` (null without shingles), ``name, links``."""
    spark = documents.sparkSession
    texts = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("mark"), F.col(text).cast("string").alias("text"))
    kind = texts.schema["key"].dataType.simpleString()
    levels = spark.sparkContext.broadcast(_frequency_levels(texts.select("text"), size))
    signed = stable(texts.mapInArrow(_signatures(levels, size, percent), f"key {kind}, mark long, n long, digest binary, prefix array<long>"))
    nodes = stable(signed.where("n > 0").groupBy("digest").agg(
        F.min(F.struct("key", "mark")).alias("text"), F.min("key").alias("first"), F.count("*").alias("copies"), F.min("n").alias("n"),
    ).withColumn("node", F.monotonically_increasing_id()))

    # Only the prefix of the text that stands for its copies is listed.  Rows that repeat in full list a set twice, which costs time but no link.
    heads = sized(nodes.select("node", F.col("text.key").alias("head"), F.col("text.mark").alias("head_mark")))
    prefixes = signed.join(heads, F.col("key").eqNullSafe(F.col("head")) & (F.col("mark") == F.col("head_mark")))
    entries = prefixes.select("node", "n", F.posexplode("prefix").alias("position", "token"))
    shared = entries.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    entries = stable(entries.join(shared, "token"))
    # A set is at home in its longest list, which near copies have in common; long lists are split into blocks.
    homes = entries.groupBy("node").agg(F.max(F.struct("sets", "token")).alias("h"), F.first("n").alias("n")).select("node", "n", F.col("h.token").alias("home"))
    parts = homes.groupBy("home").agg(F.greatest(
        F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_SETS)).alias("parts"))
    blocks = homes.join(parts, "home").select("node", F.xxhash64("home", F.pmod(F.xxhash64("node"), "parts")).alias("block"))
    entries = stable(entries.drop("sets").join(blocks, "node"))
    listed = entries.groupBy("token", F.col("block").alias("other")).agg(
        F.count("*").alias("sets"), F.min("n").alias("least"), F.max("n").alias("most"), F.max(F.col("n") - F.col("position")).alias("room"))
    enough = F.lit(100 + percent) * F.least(F.col("n") - F.col("position"), "room") >= F.lit(percent) * (F.col("n") + F.col("least"))
    near = (F.lit(100) * F.col("n") >= F.lit(percent) * F.col("least")) & (F.lit(100) * F.col("most") >= F.lit(percent) * F.col("n"))
    # A set goes only to blocks with which it shares as many lists as a similar set there would.
    visits = entries.join(listed, "token").where(near & ((F.col("block") != F.col("other")) | (F.col("sets") > 1))).groupBy("node", "block", "other").agg(
        F.count("*").alias("lists"), F.first("n").alias("n"), F.max(enough).alias("enough"),
    ).where(F.col("enough") & (F.col("lists") > F.floor(F.col("n") * percent / (100 * SHARED_EVERY))))
    visits = stable(visits.select("node", F.col("block").alias("side"), F.xxhash64(F.least("block", "other"), F.greatest("block", "other")).alias("unit"),
                                   (F.col("block") == F.col("other")).alias("own")))
    # Blocks of which only one side comes have nothing to compare.
    useful = visits.groupBy("unit").agg(F.count("*").alias("sets"), F.min("side").alias("a"), F.max("side").alias("b"), F.first("own").alias("own"))
    useful = useful.where("(own and sets > 1) or a < b").select("unit")
    visits = visits.join(useful, "unit")

    def keep_sets(batches):
        for batch in sliced(batches, "text"):
            sets = shingle_sets(batch.column(1), size)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.astype("<i8").tobytes() for s in sets])], names=["node", "shingles"])

    active = stable(visits.select("node").distinct().join(nodes.select("node", "text", "copies"), "node"))
    wanted = sized(active.select("node", F.col("text.key").alias("wanted"), F.col("text.mark").alias("wanted_mark")))
    sets = texts.join(wanted, F.col("key").eqNullSafe(F.col("wanted")) & (F.col("mark") == F.col("wanted_mark"))).select("node", "text")
    # Rows that repeat in full would give a node its set twice.
    sets = sets.mapInArrow(keep_sets, "node long, shingles binary").groupBy("node").agg(F.first("shingles").alias("shingles"))
    members = active.select("node", "copies").join(sets, "node")
    met = stable(visits.join(members, "node").select("unit", "side", "own", "node", "copies", "shingles")
                 .groupBy("unit").applyInArrow(_meet(percent), "node long, head long, links long"))

    groups = connected_components(met.select(F.col("node").alias("a"), F.col("head").alias("b")))
    named = groups.join(nodes.select("node", "first"), "node")
    names = named.groupBy("component").agg(F.min("first").alias("name"))
    known = named.join(names, "component").select("node", "component", "name").join(met.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    by_digest = nodes.select("node", "digest", "first", "copies").join(known, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("team"), F.coalesce("name", "first").alias("name"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    return signed.select("key", "mark", "n", "digest").join(by_digest, "digest", "left").select("key", "mark", "n", "team", "name", "links")


def link_documents(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE,
                   percent: int = PERCENT) -> DataFrame:
    """One row per document: ``key, n_shingles, component_id, n_links``.

    Documents link when ``100 * intersection >= percent * union`` of their shingle sets.  Null and
    empty texts have no shingles and link with nothing.  Repeated rows count as copies.
    """
    return _grouped(documents, key, text, size, percent).select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("name", "key").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"))


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE,
                     percent: int = PERCENT) -> DataFrame:
    """One row of each group of near copies, all columns kept: the one with the smallest key.

    Rows without a key belong to groups like all others, and stand for a group only if none of its rows
    has a key.  Of rows that repeat key and text one stays.  Rows without words all stay.
    """
    rows = stable(_grouped(documents, key, text, size, percent).select("key", "mark", "team"))
    texts = rows.where("team is not null").groupBy("team", "key", "mark").agg(F.count("*").alias("copies"))
    heads = texts.groupBy("team").agg(F.min(F.struct(F.col("key").isNull(), "key", "mark", "copies")).alias("h")).select("h.key", "h.mark", "h.copies")
    wordless = rows.where("team is null").select("key", "mark", F.lit(1).cast("long").alias("copies")).distinct()
    heads = sized(heads.unionByName(wordless).select(F.col("key").alias("_key"), F.col("mark").alias("_mark"), F.col("copies").alias("_copies")))
    kept = documents.join(heads, F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(text) == F.col("_mark")))
    single, repeated = kept.where("_copies = 1"), kept.where("_copies > 1").dropDuplicates(["_key", "_mark"])
    return single.unionByName(repeated).select(*documents.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy group of every document."""
    return link_documents(read_table(spark, folder, "documents"))
