import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from panelcast.llm import mixture

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shares(sizes, weights, most):
    """Targets by sharing the excess again and again, in exact fractions."""
    total = sum(sizes)
    capped = set()
    while True:
        left = total - sum(most * sizes[i] for i in capped)
        open_ = sum(w for i, w in enumerate(weights) if i not in capped)
        share = [Fraction(most * sizes[i]) if i in capped else Fraction(left * w, open_) for i, w in enumerate(weights)]
        new = {i for i, x in enumerate(share) if x > most * sizes[i]}
        if not new:
            return share
        capped |= new


def test_targets_and_words_taken(docs):
    texts = {r["doc_id"]: (r["source"], len(WORD.findall(r["text"] or ""))) for r in docs.collect()}
    names = sorted({s for s, _ in texts.values()}, key=lambda s: (s is None, s or ""))
    sizes = [sum(n for s, n in texts.values() if s == name) for name in names]
    expected = shares(sizes, [(5, 2, 1)[i % 3] for i in range(len(names))], 3)
    rows = mixture.plan_mixture(docs).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {d: n for d, (_, n) in texts.items()}
    for name, size, target in zip(names, sizes, expected, strict=True):
        mine = [r for r in rows if texts[r["doc_id"]][0] == name]
        assert {r["source_size"] for r in mine} == {size}
        assert all(r["target"] == pytest.approx(float(target)) for r in mine)
        assert sum(r["taken"] for r in mine) == int(target)
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)


def test_limit_is_shared_again_and_order_does_not_matter(spark):
    texts = [("a", "x " * 10), ("b", "y " * 100), ("b", "z " * 500), ("c", "w " * 390), (None, None), ("d", " ")]
    rows = [(i, source, text) for i, (source, text) in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = {r["doc_id"]: r for r in mixture.plan_mixture(table).collect()}
    assert plan[0]["target"] == 30 and plan[0]["taken"] == 30      # three times the source, never more
    assert plan[1]["target"] == pytest.approx(970 * 2 / 3) and plan[3]["target"] == pytest.approx(970 / 3)
    assert plan[4]["size"] == plan[4]["taken"] == plan[5]["taken"] == 0
    again = mixture.plan_mixture(table.orderBy("text").repartition(7)).collect()
    assert {r["doc_id"]: r for r in again} == plan


def test_mixed_texts_hold_the_words_of_the_plan(docs):
    plan = mixture.plan_mixture(docs, weights=(1, 9))
    mixed = mixture.mixed_texts(docs, plan)
    words = {}
    for r in mixed.collect():
        words[r["doc_id"]] = words.get(r["doc_id"], 0) + len(WORD.findall(r["text"]))
    assert words == {r["doc_id"]: r["taken"] for r in plan.collect() if r["taken"]}


def test_running_totals(spark):
    rows = [(i % 3, i, (i * 7) % 11) for i in range(200)]
    table = spark.createDataFrame(rows, "k int, i int, v int").repartition(6)
    for r in mixture.running_totals(table, [F.col("i")], "v", within="k").collect():
        assert r["before"] == sum(v for k, i, v in rows if k == r["k"] and i < r["i"])


def test_empty_table_and_repeated_rows(spark, docs, no_docs):
    assert mixture.plan_mixture(no_docs).count() == 0
    twice = mixture.plan_mixture(docs.unionByName(docs)).collect()
    assert len(twice) == 2 * docs.count()
    assert all(r["taken"] <= 3 * r["size"] for r in twice)
