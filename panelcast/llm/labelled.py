"""Shared parts of text classifiers that learn from labelled documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.wordarrays import sliced

FOLDS = 5


def held_out(key) -> F.Column:
    """Whether a document belongs to the fifth that no classifier learns from (by the checksum of its id)."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % FOLDS == 0, F.lit(False))


def fit_on_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int, longest: int,
                  fit: Callable[[list[str], np.ndarray, np.ndarray], dict], key: str = "doc_id", text: str = "text") -> dict | None:
    """What ``fit(texts, y, weights)`` returns for at most ``per_class`` labelled documents of each class.

    Held-out documents, null labels and texts over ``longest`` characters are left out.  Weights
    restore the share that each class has among all usable labels.  The fit runs in a task, so that
    only the model reaches the driver.  None if no document can be learned from.
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~held_out(key)).select(key, F.col(label).cast("int").alias("label")).distinct()
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    chosen = [usable.where(F.col("label") == v).orderBy(F.xxhash64(key), key).limit(per_class) for v in (0, 1)]
    # At most 2 * per_class rows, whatever the size of the tables.
    few = F.broadcast(chosen[0].unionByName(chosen[1]))
    rows = documents.where(F.length(text) <= longest).select(F.col(key), F.col(text).cast("string").alias("sampled")).join(few, key)

    def learn(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("key", "ascending"), ("sampled", "ascending")])
        y = sample.column("label").to_numpy().astype(float)
        seen = np.array([max((y == 0).sum(), 1), max((y == 1).sum(), 1)])
        share = np.array([counts.get(0, 0), counts.get(1, 0)]) / max(sum(counts.values()), 1)
        model = fit(sample.column("sampled").to_pylist(), y, (share / seen * len(y))[y.astype(int)])
        return pa.table({"model": pa.array([pickle.dumps(model)])})

    # An id whose rows repeat counts once, by its smallest text.
    sample = rows.groupBy(F.col(key).alias("key"), "label").agg(F.min("sampled").alias("sampled")).withColumn("together", F.lit(0))
    learned = sample.groupBy("together").applyInArrow(learn, "model binary").first()
    return pickle.loads(learned["model"]) if learned else None


def score_texts(documents: DataFrame, score: Callable[[pa.Array], np.ndarray], cutoff: float, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``key, held_out, score, predicted`` for every row; ``score`` maps a column of whole texts to 0..1."""
    def run(batches):
        for batch in sliced(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(batch.column(1)).astype(float))], names=[key, "score"])

    plain = documents.select(F.col(key), F.col(text).cast("string").alias("text"))
    scored = plain.mapInArrow(run, f"`{key}` {plain.schema[key].dataType.simpleString()}, score double")
    return scored.select(key, held_out(key).alias("held_out"), "score", (F.col("score") >= cutoff).cast("int").alias("predicted"))
