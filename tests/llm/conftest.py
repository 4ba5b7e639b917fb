import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row long, n long, label string"


@pytest.fixture(scope="session")
def docs(spark):
    """Invented texts with copies, near copies, odd rows and columns whose names clash with those the operators use."""
    rng = random.Random(1)
    words = ["ba", "del", "Gor", "hin", "jum,", "kel", "loñ", "mer.", "nu", "pra", "qua", "res", "sti", "tul"]
    word = lambda: "".join(rng.choice(words) for _ in range(rng.randint(1, 3)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(60)]
    for text in texts[:12]:
        parts = text.split()
        parts[len(parts) // 2] = "changed"
        texts += [text, text.upper(), " ".join(parts)]
    texts += [None, "", " \n\t", "one", "one two three", "One  two\nthree", " ".join(word() for _ in range(9000)), "a b \x1c c", "x" * 5000]
    texts += [" ".join(f"w{i}" for i in range(6)), " ".join(f"w{i}" for i in range(7))]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 6}", len(t or ""), "k", 1, 2, "l") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
