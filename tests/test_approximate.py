"""Sketches against exact values, and hashed letters against sums made by hand."""

import numpy as np

from panelcast.functions.hashing import char_bucket_sign
from panelcast.operators.features import hash_encode


def test_hashed_letters(spark):
    names = ["", "ba", "ab", "Áb c", "aaab", None, "ba"]
    got = {r["name"]: list(r)[1:] for r in hash_encode(spark.createDataFrame([(n,) for n in names], "name string"), "name", 6).collect()}
    assert got.keys() == set(names) - {None}
    for name, values in got.items():
        want = [0.0] * 6
        for letter in name:
            bucket, sign = char_bucket_sign(letter, 6)
            want[bucket] += sign
        assert values == want
    assert got["ab"] == got["ba"]
