import hashlib
import random

import numpy as np
import pytest

from panelcast.llm import repetitions


def brute_force(words):
    """All runs by trying every period at every place."""
    n, found = len(words), {}
    for p in range(1, n // 2 + 1):
        at = 0
        while at + p < n:
            if words[at] != words[at + p]:
                at += 1
                continue
            end = at
            while end + p < n and words[end] == words[end + p]:
                end += 1
            if end + p - at >= max(12, 2 * p):
                found.setdefault((at, end + p - at), p)
            at = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapse(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def invented_texts():
    """Made-up texts with planted repeats, few distinct words, Fibonacci words and odd white space."""
    rng = random.Random(5)
    texts = [None, "", " \n", "a", "a " * 11, "a " * 12, "A a " * 9, "x\x1cy " * 13, "ab\tab\n" * 6]
    for alphabet in (1, 2, 3, 50):
        for _ in range(25):
            words = [f"w{rng.randrange(alphabet)}" for _ in range(rng.randrange(1, 150))]
            at, period = rng.randrange(len(words)), rng.randrange(1, 20)
            words += (words[at:at + period] * rng.randrange(1, 8)) + words[:rng.randrange(30)]
            texts.append(rng.choice([" ", "\n", "  "]).join(words))
    a, b = ["a"], ["a", "b"]
    while len(b) < 400:
        a, b = b, b + a
    return [*texts, " ".join(b)]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def split(text):
    return [w for w in (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]


@pytest.mark.parametrize(("long_bytes", "tile_words"), [(1 << 16, 1 << 13), (40, 48), (0, 64)])
def test_equals_brute_force(spark, long_bytes, tile_words):
    """The same runs whether texts are solved whole or in small tiles."""
    texts = invented_texts()
    rows = repetitions.find_repetitions(table(spark, texts), long_bytes=long_bytes, tile_words=tile_words).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        words = split(texts[r["doc_id"]])
        runs = brute_force(words)
        assert [tuple(x) for x in r["runs"]] == runs
        assert r["n_words"] == len(words)
        assert r["collapsed"] == collapse(words, runs)


def test_summary(spark):
    texts = invented_texts()
    for r in repetitions.summarize_repetitions(table(spark, texts)).collect():
        words = split(texts[r["doc_id"]])
        runs = brute_force(words)
        start, length, period = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        assert (r["n_runs"], r["start"], r["length"], r["period"]) == (len(runs), start, length, period)
        assert r["exponent_milli"] == (1000 * length // period if runs else None)
        assert r["runs_sha256"] == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
        assert r["collapsed_sha256"] == hashlib.sha256(collapse(words, runs).encode()).hexdigest()


def test_long_texts(spark):
    """A period of a third of a long text, one repeated word, and the same long text twice."""
    rng = random.Random(3)
    part = [f"w{rng.randrange(10**6)}" for _ in range(15_000)]
    texts = [" ".join([*part, *part, *part[:5000]]), "to " * 40_000, "to " * 40_000, " ".join(part)]
    runs = {r["doc_id"]: [tuple(x) for x in r["runs"]] for r in repetitions.find_repetitions(table(spark, texts)).collect()}
    assert runs == {0: [(0, 35_000, 15_000)], 1: [(0, 40_000, 1)], 2: [(0, 40_000, 1)], 3: []}


@pytest.mark.parametrize("size", [1, 11, 100, 5000])
def test_tiles_cover_every_run(size):
    tiles = repetitions.cut_tiles(size, 64)
    for k in range((size // 2).bit_length()):
        mine = sorted((a, b) for a, b, ks in tiles if k in ks)
        assert mine[0][0] == 0 and mine[-1][1] == size
        assert all(b - c >= 4 << k for (_, b), (c, _) in zip(mine, mine[1:], strict=False))


def test_clashing_columns_and_empty_table(docs, no_docs):
    assert repetitions.find_repetitions(no_docs).count() == 0
    assert repetitions.summarize_repetitions(docs).count() == docs.count()


def test_agreement_is_exact():
    codes = np.random.default_rng(1).integers(0, 2, 300)
    agree = repetitions.Agreement(codes, 300)
    a, b = np.triu_indices(300, 1)
    end = np.full(len(a), 300)
    ahead = agree.forwards(a, b, end)
    back = agree.backwards(a, b, np.zeros(len(a), np.int64))
    for i in range(0, len(a), 97):
        x, y = a[i], b[i]
        n = next((k for k in range(300 - y) if codes[x + k] != codes[y + k]), 300 - y)
        m = next((k for k in range(x) if codes[x - 1 - k] != codes[y - 1 - k]), x)
        assert (ahead[i], back[i]) == (n, m)
