"""Operators on small tables built here, checked against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators.aggregates import column_modes
from panelcast.operators.features import expanding_folds, split_random
from panelcast.operators.fill import fill_gaps
from panelcast.operators.profile import correlation_matrix, histogram, low_information_columns


def brute_fill(values):
    out, last = [], None
    for v in values:
        last = v if v is not None else last
        out.append(last)
    first = next((v for v in values if v is not None), None)
    return [first if v is None else v for v in out]


def test_fill_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = []
    for station in ["a", "b", "c"]:
        for day in range(90):
            v = None if rng.random() < 0.4 else float(rng.integers(0, 9))
            rows.append((station, f"2020-{1 + day // 30:02d}-{1 + day % 30:02d}", v))
    rows.append(("d", "2020-01-01", None))        # a station with no reading at all
    df = spark.createDataFrame(rows, "k string, d string, v double")
    got = fill_gaps(df, ["v"], ["k"], ["d"], bucket=F.substring("d", 1, 7)).collect()
    got = {(r.k, r.d): r.v for r in got}
    for station in ["a", "b", "c", "d"]:
        seq = sorted((d, v) for k, d, v in rows if k == station)
        want = brute_fill([v for _, v in seq])
        assert [got[(station, d)] for d, _ in seq] == want


def test_fill_fixture(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([None, 1.0, None, 3.0, None])], "i int, v double")
    out = fill_gaps(df, ["v"], [], ["i"], bucket=F.floor(F.col("i") / 2)).orderBy("i").collect()
    assert [r.v for r in out] == [1.0, 1.0, 1.0, 3.0, 3.0]


def test_mode_repair_rule(spark):
    df = spark.createDataFrame([("p", h) for h in ["13", "09", "13", "09", "79", None]] + [("q", "79")],
                               "g string, h string")
    modes = {r.g: r.m for r in column_modes(df, "h", ["g"], exclude=["72", "75", "79", "80"], mode_name="m").collect()}
    assert modes == {"p": "09"}


def test_expanding_folds_sizes(spark):
    df = spark.createDataFrame([(i,) for i in range(20)], "i int")
    out = expanding_folds(df, [F.col("i")], F.floor(F.col("i") / 4), 5).groupBy("fold", "role").count().collect()
    sizes = {(r.fold, r.role): r["count"] for r in out}
    assert [sizes[(f, "train")] for f in range(5)] == [5, 8, 11, 14, 17]
    assert all(sizes[(f, "test")] == 3 for f in range(5))


def test_split_random_exact_and_stable(spark):
    df = spark.createDataFrame([(f"k{i}", i) for i in range(101)], "k string, i int")
    a = {r.k: r.split for r in split_random(df.repartition(3), ["k"], 0.3, seed=5).collect()}
    b = {r.k: r.split for r in split_random(df.repartition(8), ["k"], 0.3, seed=5).collect()}
    c = {r.k: r.split for r in split_random(df, ["k"], 0.3, seed=6).collect()}
    assert a == b and sum(v == "test" for v in a.values()) == math.ceil(0.3 * 101) and a != c


def test_correlation_fixture(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (2.0, 5.0, 2.0), (None, 3.0, 2.0), (4.0, 4.0, 2.0), (9.0, None, 2.0)],
                               "a double, b double, c double")
    r = {(x.col_a, x.col_b): x.r for x in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert abs(r[("a", "b")] - 0.576557) < 1e-6 and r[("a", "b")] == r[("b", "a")]
    assert r[("a", "c")] is None


def test_low_information_fixture(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", None), ("c", "a")], "x string, y string")
    flagged = {r.column_name: r.top_value for r in low_information_columns(df).collect()}
    assert flagged == {"y": None}


def test_histogram_counts(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 9.999, 10, 10]], "x double")
    out = histogram(df, "x", 10).orderBy("bin").collect()
    assert [r.n for r in out] == [1, 1, 1, 1, 0, 0, 0, 0, 0, 3]
    const = histogram(spark.createDataFrame([(2.0,), (2.0,)], "x double"), "x", 10).collect()
    assert sum(r.n for r in const) == 2


def test_unkeyed_fill_over_files_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = []
    for f in ["f1", "f2", "f3"]:
        for day in range(60):
            v = None if rng.random() < 0.5 else float(rng.integers(0, 9))
            rows.append((f, f"2020-{1 + day // 30:02d}-{1 + day % 30:02d}", v))
    rows = [r if not (r[0] == "f2" and r[1] < "2020-02") else (r[0], r[1], None) for r in rows]
    df = spark.createDataFrame(rows, "f string, d string, v double").withColumn("o", F.concat_ws("|", "f", "d"))
    got = fill_gaps(df, ["v"], [], ["o"], bucket=F.concat_ws("|", "f", F.substring("d", 1, 7))).collect()
    got = {(r.f, r.d): r.v for r in got}
    seq = sorted(rows)
    want = brute_fill([v for _, _, v in seq])
    assert [got[(f, d)] for f, d, _ in seq] == want


@pytest.mark.parametrize("buckets,blocks", [(1, 8), (90, 7), (90, 1), (300, 64)])
def test_unkeyed_fill_carries_over_many_blocks(spark, buckets, blocks):
    """Long stretches without a reading, so that values are carried over several blocks."""
    rng = np.random.default_rng(buckets)
    values = [(i, float(i) if rng.random() < 0.01 and i > 50 else None, None) for i in range(3 * buckets)]
    df = spark.createDataFrame(values, "i long, v double, never double").repartition(5)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(blocks))
    try:
        out = fill_gaps(df, ["v", "never"], [], ["i"], bucket=F.floor(F.col("i") / 3)).orderBy("i").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [r["v"] for r in out] == brute_fill([v for _, v, _ in values])
    assert all(r["never"] is None for r in out)
