import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm import credentials, decontamination, language_model, licenses, packing, quality, similarity, topk, toxicity, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
AZ = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}


def test_packing_round_trip(docs, no_docs):
    from tokenizers import Tokenizer

    path = packing.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_pieces(packing.cut_pieces(docs, path, keep_ids=True)).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in pieces:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
    for doc, text in texts(docs).items():
        parts = sorted(by_doc[doc], key=lambda r: r["piece"])
        assert [i for r in parts for i in r["ids"]] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r["length"] == 4096 for r in parts[:-1]) and [r["start"] for r in parts] == [4096 * k for k in range(len(parts))]
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(by_sequence) <= -(-sum(r["length"] for r in pieces) // 4096) + 1
    assert packing.pack_documents(no_docs).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_item_once(seed):
    rng = np.random.default_rng(seed)
    counts = {int(x): int(n) for x, n in zip(rng.integers(1, 101, 40), rng.integers(1, 200, 40), strict=True)}
    ranks = collections.defaultdict(set)
    groups = packing.plan_sequences(counts, 100)
    for times, items in groups:
        assert sum(x * n for x, n, _ in items) <= 100
        for x, n, first in items:
            new = set(range(first, first + n * times))
            assert not new & ranks[x]
            ranks[x] |= new
    assert {x: len(r) for x, r in ranks.items()} == counts


def test_plan_wastes_next_to_nothing_on_text_lengths():
    lengths = np.minimum(np.exp(np.random.default_rng(3).normal(6, 1, 20_000)).astype(int) + 2, 4096)
    counts = dict(collections.Counter(lengths.tolist()))
    assert sum(times for times, _ in packing.plan_sequences(counts)) <= -(-int(lengths.sum()) // 4096) + 2


def test_similar_documents_match_brute_force(docs, no_docs):
    sets = {}
    for doc, text in texts(docs).items():
        w = WORD.findall((text or "").translate(AZ))
        sets[doc] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    linked = {a: {b for b in sets if a != b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])} for a in sets}

    def reach(doc):
        seen, todo = {doc}, [doc]
        while todo:
            new = linked[todo.pop()] - seen
            seen |= new
            todo += new
        return min(seen)

    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in similarity.link_documents(docs).collect()}
    assert found == {d: (len(s), reach(d), len(linked[d])) for d, s in sets.items()}
    assert {r["doc_id"] for r in similarity.keep_one_of_each(docs).collect()} == {d for d in sets if reach(d) == d}
    assert similarity.link_documents(no_docs).count() == 0


def test_one_row_of_each_group_stays(spark):
    base, other, third = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    rows = [(None, base), (None, base), (None, other), (7, other), (7, other), (7, third), (9, third + " more"), (None, None), (3, " ")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, mark string")
    kept = [(r["doc_id"], r["text"]) for r in similarity.keep_one_of_each(docs).collect()]
    assert collections.Counter(kept) == collections.Counter([(None, base), (7, other), (7, third), (None, None), (3, " ")])


def test_pipeline_drops_copies_with_a_fifth_added(spark):
    words = [f"w{i}" for i in range(1300)]
    rows = [(1, " ".join(words[:1000])), (2, " ".join(words[:1200])), (3, " ".join(words[:700] + words[1000:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.remove_near_copies(spark, docs, "").orderBy("doc_id").collect()] == [1, 3]


def test_derived_overlaps_are_exact():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 10**6, 200)
    sets = [np.unique(np.concatenate([base[rng.random(200) < 0.9], rng.integers(0, 10**6, 10)])) for _ in range(30)]
    for i, common in similarity.overlaps(sets):
        assert common.tolist() == [len(np.intersect1d(sets[i], s)) for s in sets]


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(0, 1 + i % 3, 8)]) for i in range(300)] + [(300 + i, [1.0] * 8) for i in range(30)]
    bad = [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [])]
    vectors = topk.integer_vectors(spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>"))
    found = collections.defaultdict(list)
    for r in topk.top_products(vectors, vectors.where("id % 20 = 0"), 5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    x = np.floor(64 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    for q in range(0, 330, 20):
        best = sorted((-int(s), i) for i, s in enumerate(x @ x[q]) if i != q)[:5]
        assert found[q] == [(i, -s) for s, i in best]
    assert topk.top_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_url_rules(spark):
    urls = {"http://A.example.net/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"), "https://b.net/fr#t": ("b.net", "/fr", "net/", "block"),
            "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"), "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
            "http://w.org/fr/a//b": ("w.org", "/fr/a//b", "org/fr/", "allow"), "http://b.net": ("b.net", "", None, "allow"), "b.net/x": ("", "", None, "allow"),
            None: ("", "", None, "allow"), "": ("", "", None, "allow"), "http://net?/": ("net", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages, url_rules.rule_table(spark, url_rules.SITE_RULES)).collect()}
    assert rows == dict(enumerate(urls.values()))


@pytest.mark.parametrize("largest_set", [500_000, 0])
def test_contamination_matches_brute_force(spark, docs, largest_set):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, texts(docs)[3]), (2, texts(docs)[8]), (10, "one two"), (11, None), (12, ""), (1, texts(docs)[3])]
    windows = collections.defaultdict(set)
    for item, text in items:
        w = word.findall((text or "").translate(AZ))
        size = min(13, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            windows[tuple(w[i:i + size])].add(str(item))
    expected = {}
    for doc, text in texts(docs).items():
        w, hit, found = word.findall((text or "").translate(AZ)), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(w[i:i + size])]
        expected[doc] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {r[0]: tuple(r)[1:] for r in decontamination.contaminated_words(docs, benchmark, largest_set=largest_set).collect()} == expected


def test_classifiers_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for query, label, most_errors in ((quality.document_quality, "quality", 0.01), (toxicity.document_toxicity, "toxic", 0.02)):
        scored = query(spark, folder)
        assert scored.where("score is null or score < 0 or score > 1").count() == 0
        rows = scored.where("held_out").join(labels, "doc_id").select("predicted", label).collect()
        assert len(rows) > 500 and sum(a != b for a, b in rows) <= most_errors * len(rows)


def test_classifiers_without_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for score in (quality.score_quality, toxicity.score_toxicity):
        assert score(docs, none).where("score between 0 and 1").count() == docs.count()


def test_language_scores(docs, no_docs):
    tokens = {d: [*WORD.findall((t or "").translate(AZ)), 0] for d, t in texts(docs).items()}
    out = {d: zlib.crc32(str(d).encode()) % 7 == 2 for d in tokens}
    seen = collections.Counter(w for d, ws in tokens.items() if not out[d] for w in ws)
    total = sum(seen.values())
    rows = language_model.score_language(docs).collect()
    assert len(rows) == len(tokens)
    for r in rows:
        ws = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (out[r["doc_id"]], len(ws), sum(w in seen for w in ws), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in ws))
        assert r["score"] < 0
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)
    assert language_model.score_language(no_docs).count() == 0


def test_secrets(spark):
    # The credentials here are made up for the test.
    key, digest = "AKIA" + "ABCD1234" * 2, "0123456789abcdef" * 2
    rows = [(i, f'Say {key} now', f"o{i}") for i in range(6)] + [
        (10, f'é API_key = "{digest}" x', "a"), (11, "secret: token: abcdefgh", None), (12, None, "a"), (13, "", None),
        (14, "see Ab3xYz9LmNop4QrStUv77 there", "a"), (15, "password=short", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in credentials.scan_secrets(docs).collect()}
    assert found[0]["spans"] == "access:4:24" and (found[0]["n_live"], found[0]["n_examples"]) == (0, 1)
    assert found[10]["spans"] == "assign:2:45,hex:13:45" and found[10]["n_live"] == 2
    assert found[10]["base_sha256"] == hashlib.sha256(b"assign:2:45,hex:13:45").hexdigest()
    assert [found[i]["spans"] for i in (11, 12, 13, 15)] == [""] * 4 and found[14]["spans"] == "opaque:4:25"
    masked = {r["doc_id"]: r["text"] for r in credentials.mask_secrets(docs).collect()}
    assert masked[0] == f"Say {credentials.MASK} now" and masked[10] == f'é {credentials.MASK}" x' and masked[12] is None


def test_licenses(spark, docs):
    notices = [(1, "Some words\nLicensed under the Apache License, Version 2.0."), (2, "All rights reserved."), (3, None), (4, ""),
               (5, "This work is licensed under the GNU General Public License, version 3.\nthe terms of the day")]
    rows = spark.createDataFrame(notices, "doc_id long, text string").union(docs.select(docs.doc_id + 100, "text"))
    found = {(r["doc_id"], r["paragraph"]): r["family"] for r in licenses.find_licenses(rows).collect()}
    assert found == {(1, 1): "apache-2.0", (2, 0): "reserved", (5, 0): "gpl"}


def test_license_cutoff_heeds_every_ordinary_line(spark):
    """Among 20,000 lines a few hold one word pair of a notice by chance."""
    known = sorted({p for notices in licenses.NOTICES.values() for n in notices for p in licenses._pairs_of(n)})
    rare = ["rights reserved", "mozilla public", "free of"]
    lines = spark.range(20_000).selectExpr("concat('line ', id) AS line").union(
        spark.createDataFrame([(f"{pair} {i}",) for pair in rare for i in range(8)], "line string"))
    model = licenses.train_families(lines, known, ordinary=50)
    pairs = spark.createDataFrame([([p],) for p in rare if p in known], "found array<string>")
    highest = pairs.agg(F.max(licenses.family_scores(F.col("found"), model)["chance"])).first()[0]
    assert model["cutoff"] == pytest.approx(highest) and highest > 0.5


def test_short_license_notices(spark, docs):
    lines = {"Licensed under CC BY-NC 4.0.": "creative-commons", "Licensed under CC BY 3.0": "creative-commons", "Released under CC BY-SA 2.5.": "creative-commons",
             "This text is CC BY-ND 4.0": "creative-commons", "Released under the MIT License.": "mit", "Released under the Apache License 2.0": "apache-2.0",
             "Released under the GNU General Public License.": "gpl", "Released under the BSD License": "bsd", "Released under the Mozilla Public License 2.0.": "mpl-2.0",
             "This work is licensed under the GNU General Public License, version 3.": "gpl", "Licensed under the Apache License, Version 2.0.": "apache-2.0",
             "All rights reserved.": "reserved", "It was released under the bridge": None, "Version 4.0 of the work": None}
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").union(docs.select(docs.doc_id + 100, "text"))
    found = {r["doc_id"]: r["family"] for r in licenses.find_licenses(rows).collect()}
    assert found == {i: family for i, family in enumerate(lines.values()) if family}


def test_wrapped_license_notices(spark, docs):
    header = ["you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by"]
    narrow = ["# Redistribution and use in source", "# and binary forms, with or without", "# modification, are permitted"]
    texts = ["\n".join(["This program is free software;", *header, "the Free Software Foundation"]), "\n".join(["one of the words", *narrow, "", "All rights reserved."]),
             "\n".join(narrow * 2), "All rights reserved.\nAll rights reserved.\nReleased under the\nMIT License"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(docs.select(docs.doc_id + 100, "text"))
    found = sorted((r["doc_id"], r["paragraph"], r["family"]) for r in licenses.find_licenses(rows).collect())
    assert found == [(0, 2, "gpl"), (1, 1, "bsd"), (1, 5, "reserved"), (2, 0, "bsd"), (2, 3, "bsd"), (3, 0, "reserved"), (3, 1, "reserved"), (3, 2, "mit")]


def test_narrow_license_notice_and_related_families(spark, docs, no_docs):
    """Two words a line, and the three families whose notices differ in one word."""
    notice = "Redistribution and use in source and binary forms, with or without modification, are permitted".split()
    terms = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License"
    texts = ["\n".join(" ".join(notice[i:i + 2]) for i in range(0, len(notice), 2)), *(terms.format(x) for x in ("", "Lesser ", "Affero "))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(docs.select(docs.doc_id + 100, "text"))
    found = sorted((r["doc_id"], r["paragraph"], r["family"]) for r in licenses.find_licenses(rows).collect())
    assert found == [(0, 0, "bsd"), (1, 0, "gpl"), (2, 0, "lgpl"), (3, 0, "agpl")]
    assert licenses.find_licenses(no_docs).count() == 0


def test_license_wordings_of_the_documents_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    wordings = {"Licensed under CC BY-NC 4.0.": "creative-commons", "Released under the MIT License.": "mit", "All rights reserved.": "reserved",
                "This work is licensed under the GNU General Public License, version 3.": "gpl", "Licensed under the Apache License, Version 2.0.": "apache-2.0"}
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    expected = {(r["doc_id"], i, wordings[line]) for r in texts for i, line in enumerate((r["text"] or "").split("\n")) if line in wordings}
    found = [(r["doc_id"], r["paragraph"], r["family"]) for r in licenses.document_licenses(spark, folder).collect()]
    assert len(expected) == 328 and sorted(found) == sorted(expected)


def test_packing_is_never_longer_than_best_fit(spark):
    """A few coarse lengths, on which rounding the linear program costs sequences."""
    rng = np.random.default_rng(8)
    lengths = rng.choice([7, 11, 13, 23, 31, 49], 900).tolist()
    rows = [(i, n) for i, n in enumerate(lengths)]
    packed = packing.pack_pieces(spark.createDataFrame(rows, "doc_id long, length long"), 100)
    counts = dict(collections.Counter(lengths))
    plain = sum(times for times, _ in packing.plan_sequences(counts, 100, passes=0))
    assert packed.select("sequence_id").distinct().count() <= plain
