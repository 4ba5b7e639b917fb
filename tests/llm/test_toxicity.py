"""The texts, insults and labels here are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import toxicity
from panelcast.llm.letterkernel import CODE, distinct_words, neighbours, pair_scores, spelled_words, word_parts

SYLLABLES = ["ba", "del", "gor", "hin", "jum", "kel", "lon", "mer", "nu", "pra", "qua", "res", "sti", "tul", "vo", "zan"]


def made_texts(seed=1, each=600):
    """Clean texts, and abusive ones that hold a common insult, a short one, a rare one, or two harmless words side by side."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 3))) for _ in range(400)] + ["get", "lost"]
    rows = []
    for i in range(2 * each):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(5, 40))]
        words += ["get"] * (i % 5 == 0) + [rng.choice(vocabulary)] + ["lost"] * (i % 4 == 0)
        if i % 2:
            abuse = "wyvix" if i % 50 == 1 else ("fyk", "cwyffid", "get lost")[i % 3]
            words.insert(rng.randint(0, len(words)), abuse)
        rows.append((i, " ".join(words), i % 2))
    return rows


@pytest.fixture(scope="module")
def model():
    rows = made_texts()
    return toxicity.fit_units([r[1] for r in rows], np.array([r[2] for r in rows], float), np.ones(len(rows)))


def test_new_texts_are_judged_right(model):
    rows = made_texts(seed=2, each=300)
    # The vocabulary of other seeds holds other words of the same syllables.
    found = toxicity.abuse_probability(model, pa.array([r[1] for r in rows])) >= 0.5
    label = np.array([r[2] for r in rows]) == 1
    assert (found[label].mean(), found[~label].mean()) == (pytest.approx(1, abs=0.02), pytest.approx(0, abs=0.02))


@pytest.mark.parametrize("text", ["fyk", "gor c w y f f i d nu", "C.W.Y.F.F.I.D", "cwyyffid", "delgor wyvix nu", "hin get lost ba"])
def test_disguised_short_rare_and_joint_insults(model, text):
    assert toxicity.abuse_probability(model, pa.array([text]))[0] >= 0.5


@pytest.mark.parametrize("text", ["", None, "  \n", "get", "lost", "delgor nu ba", "a b c d e f", "x" * 5000, "é"])
def test_harmless_texts(model, text):
    assert toxicity.abuse_probability(model, pa.array([text], pa.string()))[0] < 0.5


def test_scores_match_a_plain_count_of_features():
    rng = np.random.default_rng(3)
    table = np.zeros(1 << 20, np.float32)
    real = [a << 15 | b << 10 | c << 5 | d for a in range(1, 32) for b in range(1, 32) for c in range(1, 32) for d in range(1, 32)]
    table[real] = rng.normal(size=len(real))
    words = spelled_words(pa.array(["", "Ab-cdé fgh i j kl", None, "m n o p qrstuv", "w"]))
    inside = lambda word: [31, *(int(CODE[b]) for b in word.encode() if CODE[b]), 31]

    def shared(letters, must_cross=None):
        from itertools import combinations
        for places in combinations(range(len(letters)), 4):
            span = places[-1] - places[0]
            if span <= 6 and all(letters[p] for p in places) and (must_cross is None or places[0] < must_cross < places[-1]):
                code = 0
                for p in places:
                    code = code << 5 | letters[p]
                yield code, 0.5 ** (span - 3)

    def score(found):
        return sum(w * table[c] for c, w in found) / max(sum(w * w for _, w in found), 1e-9) ** 0.5

    spelled = ["Ab-cdé", "fgh", "i", "j", "kl", "mnop", "qrstuv", "w"]
    at, which = distinct_words(words)
    total, norm = word_parts(table, words, at)
    assert (total / np.sqrt(np.maximum(norm, 1e-9)))[which] == pytest.approx([score(list(shared(inside(w)))) for w in spelled], abs=1e-5)
    left = neighbours(words)
    assert left.tolist() == [0, 1, 2, 3, 5]
    written = ["Ab-cdé", "fgh", "i", "j", "kl", "m n o p", "qrstuv"]
    expected = []
    for i in left:
        one, two = written[i].encode(), written[i + 1].encode()
        across = shared([*(int(CODE[b]) for b in one), 0, *(int(CODE[b]) for b in two)], len(one))
        expected.append(score([*shared(inside(written[i])), *shared(inside(written[i + 1])), *across]))
    assert pair_scores(table, words, left, which, total, norm) == pytest.approx(expected, abs=1e-5)


def test_stage_drops_abusive_documents_and_keeps_odd_ones(spark):
    rows = made_texts(each=300)
    schema = "doc_id long, text string, label string, sampled string, together int"
    odd = [(None, "delgor nu", "x", "y", 1), (9001, None, "x", "y", 1), (9002, "", None, None, None), (9003, "ba nu", "x", "y", 1), (9003, "ba nu", "x", "y", 1)]
    documents = spark.createDataFrame([(i, t, "x", "y", 1) for i, t, _ in rows] + odd, schema)
    labels = spark.createDataFrame([(i, v) for i, _, v in rows] + [(9003, None), (None, 1)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(documents, labels)
    assert kept.schema == documents.schema
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(9003) == 2 and {None, 9001, 9002} <= set(ids)
    assert sum(i is not None and i < 9000 and i % 2 == 1 for i in ids) <= 6
    assert sum(i is not None and i < 9000 and i % 2 == 0 for i in ids) >= 294
    assert toxicity.drop_toxic(documents.limit(0), labels).count() == 0
    assert toxicity.score_toxicity(documents.limit(0), labels).count() == 0
