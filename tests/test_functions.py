"""Column expressions and driver-side helpers on small rows built here (some deliberately odd)."""

import math

import pytest
from pyspark.sql import functions as F

from panelcast.functions.growth import incidence_rate, project_growth
from panelcast.functions.hashing import char_bucket_sign, murmur3_32
from panelcast.functions.numbers import EXACT_TYPE, exact_weighted_mean, millionths, parse_decimal_comma, parse_grouped_int
from panelcast.functions.text import extract_hour, normalize_text, strip_code_prefix


def encode(name, n=6):
    v = [0] * n
    for ch in name:
        b, s = char_bucket_sign(ch, n)
        v[b] += s
    return v


def test_murmur_vectors():
    assert murmur3_32(b"A") == 1423767502
    assert murmur3_32("Ñ".encode()) == -1332118275
    assert murmur3_32(b" ") == 2129959832


def test_hash_encoding_vectors():
    assert encode("MADRID") == [1, 0, 2, 1, 2, 0]
    assert encode("A CORUÑA") == [0, 0, 1, -1, 2, 0]
    assert encode("LEON") == encode("NOEL") == [0, 0, 0, 0, 1, -1]


def test_text_cleaning(spark):
    rows = [(" m ", "24:00", "28 Madrid"), ("na ", "Varias", "31 Navarra\t"), ("\tvm", "07", None),
            (None, "13:40", "01 x")]
    df = spark.createDataFrame(rows, "code string, hour string, label string")
    out = df.select(normalize_text("code").alias("c"), extract_hour("hour").alias("h"),
                    normalize_text(strip_code_prefix("label")).alias("l")).collect()
    assert [r.c for r in out] == ["M", "NA", "VM", None]
    assert [r.h for r in out] == ["00", "Varias", "07", "13"]
    assert [r.l for r in out] == ["MADRID", "NAVARRA", None, "X"]


def test_number_parsing(spark):
    df = spark.createDataFrame([("-3,5", "84.200"), ("Acum", "1.331.000"), (None, None)], "a string, b string")
    out = df.select(parse_decimal_comma("a").alias("a"), parse_grouped_int("b").alias("b")).collect()
    assert [r.a for r in out] == [-3.5, None, None]
    assert [r.b for r in out] == [84200, 1331000, None]


def test_millionths_are_exact(spark):
    values = [0.1, -0.1, 1013.7, 999999.999999, -17.4, 1e-6, 5e-7, 0.1234565, 1.0000005, -2.5e-7, 123456789.123456, 99999999999.5, None]
    x = spark.createDataFrame([(v, 10 ** 10) for v in values], "x double, w bigint")
    assert x.where(~(F.col("x").cast(EXACT_TYPE) * 1_000_000).cast("bigint").eqNullSafe(millionths("x"))).count() == 0
    # In millionths, 1013.7 times its weight is beyond 64 bits.
    assert x.where("x IN (1013.7, -17.4)").agg(exact_weighted_mean("x", "w")).first()[0] == 498.15


def test_growth_and_rate(spark):
    # Madrid of the end-to-end example: 1,000,000 growing to 1,331,000 in three years.
    g = (1.331 ** (1 / 3)) ** (1 / 12) - 1
    df = spark.createDataFrame([(1000000, g, 3, 60)], "p long, g double, m int, cases long")
    r = df.select(project_growth("p", "g", "m").alias("pop")).first()
    assert r.pop == 1024114
    rate = df.select(incidence_rate("cases", F.lit(1024114)).alias("r")).first().r
    assert rate == 5.86
