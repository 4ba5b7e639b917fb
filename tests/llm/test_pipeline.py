"""The whole pipeline on documents whose fate is known; texts, insults, labels and keys are made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_known_documents_survive(spark, tmp_path):
    rng = random.Random(8)
    syllables = ["ba", "del", "gor", "hin", "jum", "kel", "lon", "mer", "nu", "pra", "qua", "res", "sti", "tul", "vo", "zan"]
    words = ["".join(rng.choice(syllables) for _ in range(3)) for _ in range(3000)]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    texts, kept = {}, set()
    for i in range(400):  # the even ones are clean
        own = prose(rng.randint(30, 150))
        if i % 2:
            own.insert(rng.randint(0, len(own)), rng.choice(["cwyffid", "wyvixer"]))
        else:
            kept.add(i)
        texts[i] = " ".join(own)
    labels = [(i, 0, i % 2) for i in range(300)]
    long = prose(400)
    near = [*long[:200], "changed", *long[201:]]
    items = [("a", " ".join(prose(40))), ("b", " ".join(prose(60))), ("c", None), ("d", "")]
    texts |= {
        500: " ".join(long), 501: " ".join(long), 502: " ".join(near),  # one of three near copies stays
        510: " ".join([*prose(50), items[0][1], *prose(50)]),  # repeats a benchmark item
        511: items[1][1].upper(),
        512: " ".join([*prose(100), *items[0][1].split()[:12]]),  # twelve words are no window
        520: " ".join([*prose(30), "AKIA" + "ABCD1234" * 2, *prose(30)]),
        530: None, 531: "", 532: " \n\t", 533: " ".join(prose(9000)),
    }
    kept |= {500, 512, 520, 530, 531, 532, 533}
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else "s", len(t or "")) for i, t in texts.items()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, folder).collect()
    survivors = {r["doc_id"] for r in pieces}
    assert survivors == kept, (sorted(survivors - kept), sorted(kept - survivors))
    assert len({(r["doc_id"], r["piece"]) for r in pieces}) == len(pieces)
    assert max(r["piece"] for r in pieces if r["doc_id"] == 533) >= 1

    docs = spark.createDataFrame(rows, SCHEMA)
    masked = {r["doc_id"]: r for r in corpus_pipeline.remove_credentials(spark, docs, folder).collect()}
    assert "AKIA" not in masked[520]["text"] and masked[520]["n_chars"] == len(masked[520]["text"])
    assert all(masked[i]["text"] == t for i, t in texts.items() if i != 520)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        nothing = stage(spark, docs.limit(0), folder)
        assert nothing.columns == docs.columns and nothing.count() == 0
