import collections
import re

import pytest

from panelcast.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
AZ = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least, top):
    """The report from plain counts of every term, in Python's exact integers."""
    uses, docs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = [t.translate(AZ) for t in TERM.findall(text)]
        uses[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in docs:
        kept = {t for t, n in docs[lang].items() if n >= least}
        groups = {s: uses[x, s] for x, s in uses if x == lang}
        whole = sum(groups.values(), collections.Counter())

        def p(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        chances, q = {s: p(c) for s, c in groups.items()}, p(whole)
        apart = lambda a, b: (a - b) ** 2 // (a + b)
        for s, mine in chances.items():
            pairs = [(-sum(apart(mine[t], other[t]) for t in kept), o.encode()) for o, other in chances.items() if o != s]
            marks = [(-apart(mine[t], q[t]), t.encode()) for t in kept if groups[s][t] and mine[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                out |= {(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("bits", [64, 5])
@pytest.mark.parametrize("least", [2, 10])
def test_equals_brute_force(docs, bits, least):
    """Also with digests so short that most stand for several terms."""
    rows = [tuple(r) for r in docs.select("lang", "source", "text").collect()]
    report = [tuple(r) for r in divergence.source_divergence(docs, least_documents=least, bits=bits).collect()]
    assert len(report) == len(set(report))
    assert set(report) == brute_force(rows, least, 10)


def test_sources_without_terms_and_empty_table(spark, no_docs):
    assert divergence.source_divergence(no_docs).count() == 0
    rows = [("en", "a", "1 2 3"), ("en", "b", None), (None, None, "word " * 3), ("de", "c", "Straße straße")]
    table = spark.createDataFrame(rows, "lang string, source string, text string")
    report = {tuple(r) for r in divergence.source_divergence(table).collect()}
    assert report == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
    report = {tuple(r) for r in divergence.source_divergence(table, least_documents=1).collect()}
    assert report == brute_force(rows, 1, 10)
