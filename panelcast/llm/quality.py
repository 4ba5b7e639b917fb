"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages.  Each passage is encoded from how its words
look (length, capitals, symbols, digits, repetition); a gated attention layer
learns, from document labels alone, which passages speak for the label, and
the attention-weighted sum of the encoded passages gives the score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.inputs import read_table
from panelcast.llm.labelled import fit_on_sample, score_texts
from panelcast.llm.wordarrays import words_of

PASSAGE_WORDS, CUTOFF = 48, 0.3
_BYTE = np.arange(256)
_CLASSES = np.stack([
    (_BYTE >= 65) & (_BYTE <= 90),
    (_BYTE >= 48) & (_BYTE <= 57),
    (_BYTE > 32) & (_BYTE < 127) & ~np.isin(_BYTE, [*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789.,;:'\"-"]),
])


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the first passage of each text (a text without words has one zero passage)."""
    words = words_of(column)
    count = np.diff(words.first)
    pieces = np.maximum(-(-count // PASSAGE_WORDS), 1)
    first = np.concatenate([[0], np.cumsum(pieces)])
    features = np.zeros((first[-1], 7))
    if not len(words.starts):
        return features, first
    text = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(text)) - words.first[text]
    passage = first[text] + place // PASSAGE_WORDS
    size = np.bincount(passage, minlength=first[-1])
    length = words.ends - words.starts
    bytes_in = np.maximum(np.bincount(passage, length, first[-1]), 1)
    for k, member in enumerate(_CLASSES):
        running = np.concatenate([[0], np.cumsum(member[words.data])])
        features[:, k] = np.bincount(passage, running[words.ends] - running[words.starts], first[-1]) / bytes_in
    some = np.maximum(size, 1)
    again = np.zeros(len(text))
    again[1:] = (words.keys[1:] == words.keys[:-1]) & (passage[1:] == passage[:-1])
    features[:, 3] = np.bincount(passage, again, first[-1]) / some
    order = np.lexsort((words.keys, passage))
    same = (words.keys[order][1:] == words.keys[order][:-1]) & (passage[order][1:] == passage[order][:-1])
    features[:, 4] = np.bincount(passage[order][1:], same, first[-1]) / some
    features[:, 5] = np.minimum(bytes_in / some / 10, 5) * (size > 0)
    features[:, 6] = np.log1p(size) / 4
    return features, first


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def forward(p: dict, x: np.ndarray, first: np.ndarray) -> dict:
    """Encoded passages, their attention within each text, and the texts' scores."""
    encoded = np.tanh(((x - p["mean"]) / p["scale"]) @ p["encode"] + p["bias"])
    signal, gate = np.tanh(encoded @ p["signal"]), _sigmoid(encoded @ p["gate"])
    energy = (signal * gate) @ p["attend"]
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    weight = np.exp(energy - np.maximum.reduceat(energy, first[:-1])[owner])
    weight /= np.add.reduceat(weight, first[:-1])[owner]
    pooled = np.add.reduceat(encoded * weight[:, None], first[:-1])
    return {"encoded": encoded, "signal": signal, "gate": gate, "weight": weight, "owner": owner, "pooled": pooled,
            "score": _sigmoid(pooled @ p["out"] + p["offset"])}


def gradients(p: dict, x: np.ndarray, first: np.ndarray, y: np.ndarray, weights: np.ndarray, decay: float = 1e-4) -> dict:
    """Gradients of the weighted log loss with respect to every learned parameter."""
    f = forward(p, x, first)
    error = (f["score"] - y) * weights / weights.sum()
    pooled = np.outer(error, p["out"])[f["owner"]]
    own = (pooled * f["encoded"]).sum(1)
    energy = f["weight"] * (own - np.add.reduceat(f["weight"] * own, first[:-1])[f["owner"]])
    both = np.outer(energy, p["attend"])
    signal = both * f["gate"] * (1 - f["signal"] ** 2)
    gate = both * f["signal"] * f["gate"] * (1 - f["gate"])
    encoded = (pooled * f["weight"][:, None] + signal @ p["signal"].T + gate @ p["gate"].T) * (1 - f["encoded"] ** 2)
    g = {"out": f["pooled"].T @ error, "offset": error.sum(keepdims=True), "attend": (f["signal"] * f["gate"]).T @ energy,
         "signal": f["encoded"].T @ signal, "gate": f["encoded"].T @ gate,
         "encode": ((x - p["mean"]) / p["scale"]).T @ encoded, "bias": encoded.sum(0)}
    return {k: v + decay * p[k] for k, v in g.items()}


def fit_attention(x: np.ndarray, first: np.ndarray, y: np.ndarray, weights: np.ndarray, width: int = 16, steps: int = 300,
                  rate: float = 0.02) -> dict:
    """Learn the encoder, the gated attention and the output layer by full-batch Adam."""
    rng = np.random.default_rng(3)
    d = x.shape[1]
    p = {"encode": rng.normal(0, 0.5, (d, width)), "bias": np.zeros(width), "signal": rng.normal(0, 0.3, (width, 8)),
         "gate": rng.normal(0, 0.3, (width, 8)), "attend": rng.normal(0, 0.3, 8), "out": rng.normal(0, 0.3, width), "offset": np.zeros(1)}
    fixed = {"mean": x.mean(0), "scale": x.std(0) + 1e-3}
    slow, fast = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, g in gradients(p | fixed, x, first, y, weights).items():
            slow[k] += 0.1 * (g - slow[k])
            fast[k] += 0.001 * (g * g - fast[k])
            p[k] = p[k] - rate * (slow[k] / (1 - 0.9**step)) / (np.sqrt(fast[k] / (1 - 0.999**step)) + 1e-8)
    return p | fixed


def score_quality(documents: DataFrame, labels: DataFrame, per_class: int = 1000, longest: int = 50_000, key: str = "doc_id",
                  text: str = "text", label: str = "quality") -> DataFrame:
    """``key, held_out, score, predicted`` of every document.

    The model is fitted on at most ``per_class`` labelled documents of each class.  Without any
    usable label every score is one half.  Null texts are empty and get a score like any other.
    """
    def fit(texts, y, weights):
        return fit_attention(*passages(pa.array(texts, pa.string())), y, weights)

    model = fit_on_sample(documents, labels, label, per_class, longest, fit, key, text)
    if not model:
        return score_texts(documents, lambda column: np.full(len(column), 0.5), CUTOFF, key, text)
    return score_texts(documents, lambda column: forward(model, *passages(column))["score"], CUTOFF, key, text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
