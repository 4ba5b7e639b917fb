"""Exact top-k inner products of a query set against all vectors.

Vectors are scaled to integers and rotated by the singular vectors of their
second-moment matrix, which moves most of a product into its first terms.
Candidates come in blocks by descending length.  For each block a partial sum
over the leading terms plus the Cauchy-Schwarz bound on the rest decides which
candidates can still enter a query's list; only those are scored exactly, and
a stripe ends once no remaining vector is long enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.inputs import read_table
from panelcast.session import stable

BLOCK_ROWS, QUERY_ROWS, STRIPE_BLOCKS, LEAD = 1024, 256, 64, 16
_RESULT = "query_id long, vec_id long, score long"
_BLOCKS = "kind int, longest double, n int, ids binary, vectors binary"


def integer_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """``id, v, norm2`` with components floor(scale * x); rows with a null or non-finite component are left out."""
    usable = F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    scaled = table.where(F.col(key).isNotNull()).where(F.coalesce(usable, F.lit(False))).select(
        F.col(key).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v"))
    return scaled.withColumn("norm2", F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column(batch.schema.get_field_index("v"))
    return values.flatten().to_numpy().reshape(batch.num_rows, -1)


def _packed(part: pa.RecordBatch | pa.Table, kind: int) -> list[pa.Array]:
    """One row that holds all vectors of ``part``."""
    part = part.combine_chunks().to_batches()[0] if isinstance(part, pa.Table) else part
    column = {name: part.column(part.schema.get_field_index(name)) for name in ("id", "norm2")}
    return [pa.array([kind], pa.int32()), pa.array([float(np.sqrt(column["norm2"].to_numpy().max()))]),
            pa.array([part.num_rows], pa.int32()), pa.array([column["id"].to_numpy().astype("<i8").tobytes()]),
            pa.array([_matrix(part).astype("<i8").tobytes()])]


_NAMES = ["kind", "longest", "n", "ids", "vectors"]


def _pack_candidates(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            yield pa.RecordBatch.from_arrays(_packed(batch.slice(at, BLOCK_ROWS), 1), names=_NAMES)


def _pack_queries(group: pa.Table) -> pa.Table:
    return pa.Table.from_arrays([*_packed(group, 0), pa.array([group.column("group")[0].as_py()], pa.int64())], names=[*_NAMES, "group"])


def _exact(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Integer products; floating-point multiplication is exact while the sums stay below 2**53."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    if bound < 2**53:
        return (queries.astype(float) @ candidates.T.astype(float)).astype(np.int64)
    return queries @ candidates.T


class _Stripe:
    """Best ``k`` of a block of queries over candidate blocks that arrive by descending length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int):
        self.ids, self.vectors, self.rotation, self.k = ids, vectors, rotation, k
        turned = vectors @ rotation
        self.lead = turned[:, :LEAD]
        self.rest = np.sqrt((turned[:, LEAD:] ** 2).sum(1))
        self.norms = np.sqrt((turned ** 2).sum(1))
        self.scores = np.full((len(ids), k), np.iinfo(np.int64).min)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray, longest: float) -> None:
        least = self.scores[:, -1].astype(float)
        slack = 1e-9 * (1 + self.norms * longest)
        alive = np.flatnonzero(self.norms * longest + slack >= least)
        if not len(alive):
            return
        turned = vectors @ self.rotation
        rest = np.sqrt((turned[:, LEAD:] ** 2).sum(1))
        bound = self.lead[alive] @ turned[:, :LEAD].T + np.outer(self.rest[alive], rest)
        possible = (bound + slack[alive, None] >= least[alive, None]) & (self.ids[alive, None] != ids[None, :])
        alive, possible = alive[possible.any(1)], possible[possible.any(1)]
        columns = np.flatnonzero(possible.any(0))
        if not len(columns):
            return
        scores = np.where(possible[:, columns], _exact(self.vectors[alive], vectors[columns]), np.iinfo(np.int64).min)
        scores = np.concatenate([self.scores[alive], scores], 1)
        found = np.concatenate([self.found[alive], np.broadcast_to(ids[columns], (len(alive), len(columns)))], 1)
        found = np.where(scores == np.iinfo(np.int64).min, np.iinfo(np.int64).max, found)
        order = np.lexsort((found, -scores.astype(float) if np.abs(scores).max() < 2**53 else ~scores), axis=1)[:, :self.k]
        self.scores[alive] = np.take_along_axis(scores, order, 1)
        self.found[alive] = np.take_along_axis(found, order, 1)

    def result(self) -> pa.RecordBatch:
        real = self.found != np.iinfo(np.int64).max
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, real.sum(1))), pa.array(self.found[real]), pa.array(self.scores[real])],
            names=["query_id", "vec_id", "score"])


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest integer products of each query, ties to the smaller id.

    Both tables come from ``integer_vectors``.  A vector is no candidate of a query with its own id.
    Vectors whose number of components differs from the commonest one take no part.
    """
    spark = vectors.sparkSession
    vectors = stable(vectors)
    widths = vectors.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), "width").head(1)
    if not widths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = widths[0]["width"]
    vectors, queries = vectors.where(F.size("v") == width), queries.where(F.size("v") == width)

    def moments(batches):
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch).astype(float)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.select("v").mapInArrow(moments, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    second = np.zeros(width * width)
    second[[r["cell"] for r in cells]] = [r["value"] for r in cells]
    rotation = np.linalg.svd(second.reshape(width, width))[0]

    parts = max(1, vectors.count() // (4 * BLOCK_ROWS))
    blocks = vectors.repartitionByRange(parts, F.desc("norm2"), F.xxhash64("id")).sortWithinPartitions(F.desc("norm2"), "id")
    blocks = stable(blocks.mapInArrow(_pack_candidates, _BLOCKS))
    groups = max(1, queries.count() // QUERY_ROWS)
    stripes = max(1, -(-blocks.count() // STRIPE_BLOCKS))
    asked = queries.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups))).groupBy("group").applyInArrow(
        _pack_queries, f"{_BLOCKS}, group long")
    # Each candidate block meets every query block once; a query block comes first in each of its stripes.
    meet = asked.withColumn("stripe", F.explode(F.sequence(F.lit(0), F.lit(stripes - 1)))).unionByName(
        blocks.withColumn("stripe", F.pmod(F.xxhash64("ids"), F.lit(stripes)).cast("int"))
        .withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))))
    tasks = groups * stripes

    def search(batches):
        stripe = None
        for batch in batches:
            for row in range(batch.num_rows):
                kind, longest, n, ids, values = (batch.column(i)[row].as_py() for i in range(5))
                ids, values = np.frombuffer(ids, "<i8"), np.frombuffer(values, "<i8").reshape(n, width)
                if kind == 0:
                    if stripe:
                        yield stripe.result()
                    stripe = _Stripe(ids, values, rotation, k)
                else:
                    stripe.add(ids, values, longest)
        if stripe:
            yield stripe.result()

    found = meet.repartition(tasks, "group", "stripe").sortWithinPartitions("group", "stripe", "kind", F.desc("longest"))
    found = found.select("kind", "longest", "n", "ids", "vectors").mapInArrow(search, _RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every vector whose id is divisible by 20, among all vectors."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"))
    return top_products(vectors, vectors.where("id % 20 = 0"))
