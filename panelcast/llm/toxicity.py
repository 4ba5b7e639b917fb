"""Find abusive texts by a string kernel that counts common subsequences, gaps allowed.

A text is read as its words and its pairs of neighbouring words, which are
similar when they share letters in order (see ``letterkernel``).  Nystroem
landmarks turn that kernel into features of a linear support vector machine.
It learns from labelled texts which word or pair makes a text abusive: the
highest scoring one of an abusive text stands for it, weighted by the evidence
that it does so by more than chance, and all of a clean text count against
abuse.  Since the machine is linear in the landmark kernels, it collapses into
one weight per feature, so whole texts are scored by table look-ups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.inputs import read_table
from panelcast.llm.labelled import fit_on_sample, score_texts
from panelcast.llm.letterkernel import CODE, CODES, SIGNS, distinct_words, landmark_kernel, neighbours, pair_scores, spelled_words, word_parts
from panelcast.llm.wordarrays import Words, mix, sliced

CUTOFF = 0.5


def _support_vectors(z: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1.0, steps: int = 60) -> np.ndarray:
    """Linear machine with squared hinge loss by Newton steps; the last weight is the offset."""
    z = np.c_[z, np.ones(len(z))]
    w = np.zeros(z.shape[1])

    def loss(w):
        return (cost * np.maximum(0, 1 - y * (z @ w)) ** 2).sum() + ridge * w @ w

    for _ in range(steps):
        inside = np.flatnonzero(y * (z @ w) < 1)
        weighted = z[inside] * cost[inside, None]
        move = np.linalg.solve(z[inside].T @ weighted + np.eye(len(w)) * ridge, weighted.T @ y[inside]) - w
        size, now = 1.0, loss(w)
        while size > 1e-4 and loss(w + size * move) > now:
            size /= 2
        w = w + size * move
        if np.abs(size * move).max() < 1e-6:
            break
    return w


def _same_letters(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Like ``distinct_words``, but words that differ only in signs between their letters are one."""
    at, which = distinct_words(words)
    letters = [words.data[a:b].tobytes().translate(CODE.astype(np.uint8).tobytes(), SIGNS) for a, b in zip(words.starts[at], words.ends[at], strict=True)]
    _, first, same = np.unique(np.array(letters, object), return_index=True, return_inverse=True)
    return at[first], same[which]


def _families(pairs: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Number of each text's family: texts with the same smallest hash of a word pair, mostly copies of one another."""
    family = np.arange(texts, dtype=np.uint64)
    if len(pairs):
        heads = np.flatnonzero(np.diff(text, prepend=-1))
        family[text[heads]] = np.minimum.reduceat(mix(pairs.astype(np.uint64)), heads)
    return np.unique(family, return_inverse=True)[1]


def _spread(unit: np.ndarray, family: np.ndarray, abusive: np.ndarray, units: int) -> tuple[np.ndarray, np.ndarray]:
    """In how many families of abusive and of clean texts each unit occurs."""
    size = int(family.max(initial=0)) + 1
    return tuple(np.bincount(np.unique(unit[chosen] * size + family[chosen]) // size, minlength=units) for chosen in (abusive, ~abusive))


def _evidence(bad: np.ndarray, good: np.ndarray, share: float) -> np.ndarray:
    """Log-likelihood ratio of a unit's own share of abusive texts against the share among all; zero if it isn't higher."""
    expected = (bad + good) * share / (1 + share)
    own = bad * np.log(np.maximum(bad, 1e-9) / np.maximum(expected, 1e-9)) + good * np.log(np.maximum(good, 1e-9) / np.maximum(bad + good - expected, 1e-9))
    return np.where(bad > expected, own, 0)


def fit_units(texts: list[str], y: np.ndarray, weights: np.ndarray, landmarks: int = 160, rounds: int = 5) -> dict:
    """Fit the feature weights, and a logistic curve (of fixed steepness) from a text's highest score to its probability."""
    words = spelled_words(pa.array(texts, pa.string()))
    at, which = _same_letters(words)
    size = max(len(at), 1)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    left = neighbours(words)
    pairs, pair_at, pair = np.unique(which[left] * size + which[left + 1], return_index=True, return_inverse=True)
    family, abusive = _families(pairs[pair], text[left], len(texts)), y == 1
    share = max(len(np.unique(family[abusive])), 1) / max(len(np.unique(family[~abusive])), 1)
    bad, good = _spread(which, family[text], abusive[text], len(at))
    pair_bad, pair_good = _spread(pair, family[text[left]], abusive[text[left]], len(pairs))
    # A pair can stand for a text only if it says more than either of its words.
    evidence, of_pair = _evidence(bad, good, share), _evidence(pair_bad, pair_good, share)
    telling = np.flatnonzero((pair_bad > 1) & (of_pair > np.maximum(evidence[pairs // size], evidence[pairs % size])))
    number = np.full(len(pairs), -1)
    number[telling] = len(at) + np.arange(len(telling))
    bad, good, evidence = (np.concatenate([x, z[telling]]) for x, z in ((bad, pair_bad), (good, pair_good), (evidence, of_pair)))
    # Units, and all that can be learned from, as twice the position of the first word, plus one for pairs.
    places = np.concatenate([2 * at, 2 * left[pair_at[telling]] + 1])
    told = number[pair] >= 0
    uses = np.unique(np.concatenate([text * len(places) + which, text[left[told]] * len(places) + number[pair[told]]]))
    text_of, unit = np.divmod(uses, max(len(places), 1))
    # How much more often abusive texts hold the unit; it stays part of the choice of witnesses.
    prior = np.log((bad + 0.1) / (good * share + 0.1)) * (bad > 0)
    score = prior
    # The chance that a witness isn't just the most extreme of a text's many units.
    trust = 1 / (1 + np.exp(np.clip(np.log(max(len(uses) / max(len(texts), 1), 1)) - evidence, -50, 50)))
    rng = np.random.default_rng(5)
    clean = np.flatnonzero(good[:len(at)] > 0)
    clean_pairs = np.flatnonzero(pair_good > 0)
    hard = np.concatenate([2 * at[rng.permutation(clean)[:3000]], 2 * left[pair_at[rng.permutation(clean_pairs)[:2000]]] + 1])
    rng.shuffle(hard)
    table, offset = np.zeros(CODES, np.float32), 0.0
    # Rows come by text, and stay so when ordered by text and score.
    last = np.append(np.flatnonzero(np.diff(text_of)), len(text_of) - 1) if len(text_of) else np.zeros(0, int)
    for _ in range(rounds):
        # The witness of an abusive text is its highest scoring unit; the texts' last rows in the order by score.
        order = np.lexsort((score[unit], text_of))
        top = unit[order][last]
        witness = np.unique(top[abusive[text_of[order][last]]])
        if not len(witness) or not len(clean):
            break
        # A witness counts by the abusive texts that hold it, less the clean ones, as far as it can be trusted.
        worth = np.maximum(bad[witness] - good[witness] * share, 0.02) * trust[witness]
        ranked = np.argsort(-worth, kind="stable")
        witness, worth = witness[ranked], worth[ranked]
        chosen = np.concatenate([places[witness], hard])
        marks = np.concatenate([np.arange(min(len(witness), landmarks * 3 // 4)), len(witness) + np.arange(min(len(hard), landmarks // 4))])
        kernel, features = landmark_kernel(words, chosen // 2, chosen % 2 == 1, marks)
        among = kernel[marks]
        values, vectors = np.linalg.eigh((among + among.T) / 2)
        kept = values > 1e-6 * values.max()
        whiten = vectors[:, kept] / np.sqrt(values[kept])
        target = np.where(np.arange(len(chosen)) < len(witness), 1.0, -1.0)
        machine = _support_vectors(kernel @ whiten, target, np.concatenate([worth, np.ones(len(hard))]))
        beta, offset = whiten @ machine[:-1], machine[-1]
        table[:] = 0
        np.add.at(table, features[:, 0].astype(int), (beta[features[:, 1].astype(int)] * features[:, 2]).astype(np.float32))
        total, norm = word_parts(table, words, at)
        word_score = total / np.sqrt(np.maximum(norm, 1e-9))
        pair_score = pair_scores(table, words, left[pair_at], which, total, norm)
        score = np.concatenate([word_score, pair_score[telling]]) + offset + prior
        worst = clean[np.argsort(-word_score[clean])[:1500]]
        worst_pairs = clean_pairs[np.argsort(-pair_score[clean_pairs])[:1000]]
        hard = np.unique(np.concatenate([hard, 2 * at[worst], 2 * left[pair_at[worst_pairs]] + 1]))
        rng.shuffle(hard)
    model = {"table": table, "offset": offset, "slope": 0.0, "shift": 0.0}
    highest = text_scores(model, words)
    # The even chance lies in the middle of the widest gap among the cuts with the least weighted errors.
    order = np.argsort(highest, kind="stable")
    x = highest[order]
    missed = np.concatenate([[0], np.cumsum((weights * y)[order])])
    errors = missed + (weights * (1 - y)).sum() - np.concatenate([[0], np.cumsum((weights * (1 - y))[order])])
    cuts = np.flatnonzero(errors[1:-1] <= errors[1:-1].min() + 1e-9) + 1
    best = cuts[np.argmax(x[cuts] - x[cuts - 1])]
    return model | {"slope": 4.0, "shift": -2.0 * (x[best] + x[best - 1])}


def text_scores(model: dict, words: Words) -> np.ndarray:
    """The highest score of a word or pair of neighbours in each text, at least -3 (texts without words too)."""
    at, which = distinct_words(words)
    total, norm = word_parts(model["table"], words, at)
    score = (total / np.sqrt(np.maximum(norm, 1e-9)))[which]
    left = neighbours(words)
    score[left] = np.maximum(score[left], pair_scores(model["table"], words, left, which, total, norm))
    result = np.full(len(words.first) - 1, -3.0)
    some = np.flatnonzero(np.diff(words.first))
    if len(some):
        result[some] = np.maximum(np.maximum.reduceat(score, words.first[some]) + model["offset"], -3)
    return result


def abuse_probability(model: dict, column: pa.Array) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model["slope"] * text_scores(model, spelled_words(column)) + model["shift"], -50, 50)))


def _fitted(documents: DataFrame, labels: DataFrame, per_class: int, longest: int, key: str, text: str, label: str):
    """Function from a column of texts to probabilities, learned from the labelled documents."""
    def fit(texts, y, weights):
        return fit_units(texts, y, weights) if 0 < y.sum() < len(y) else None

    model = fit_on_sample(documents, labels, label, per_class, longest, fit, key, text)
    return lambda column: abuse_probability(model, column) if model else np.zeros(len(column))


def score_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 3000, longest: int = 20_000, key: str = "doc_id",
                   text: str = "text", label: str = "toxic") -> DataFrame:
    """``key, held_out, score, predicted`` of every document.

    The model is fitted on at most ``per_class`` labelled documents of each class.  Without labels of
    both classes every score is zero.  Null texts are empty and get a score like any other.
    """
    return score_texts(documents, _fitted(documents, labels, per_class, longest, key, text, label), CUTOFF, key, text)


def drop_toxic(documents: DataFrame, labels: DataFrame, per_class: int = 3000, longest: int = 20_000, key: str = "doc_id",
               text: str = "text", label: str = "toxic") -> DataFrame:
    """Documents without those that ``score_toxicity`` predicts to be toxic, all columns kept."""
    probability = _fitted(documents, labels, per_class, longest, key, text, label)

    def keep(batches):
        for batch in sliced(batches, text):
            column = batch.column(batch.schema.get_field_index(text))
            yield batch.filter(pa.array(probability(column) < CUTOFF))

    return documents.mapInArrow(keep, documents.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
