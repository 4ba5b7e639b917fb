"""Quantiles without all values in one task, against sorted data."""

import numpy as np
import pandas as pd
import pytest

from panelcast.operators import profile
from panelcast.operators.quantiles import exact_quantiles

SHARES = [0, 0.1, 0.25, 0.5, 0.75, 0.999, 1]


@pytest.mark.parametrize("few", [10_000, 20])
def test_equal_to_sorted_data(spark, few):
    """A continuous column, one that two values dominate, one with nulls and one without values."""
    rng = np.random.default_rng(1)
    n = 60_001
    data = pd.DataFrame({"even": rng.normal(size=n), "tied": rng.choice([0.0, 1.0, 1.0, 2.0, 2.0, 3.5], n),
                         "gaps": np.where(rng.random(n) < 0.7, np.nan, rng.exponential(size=n)), "none": np.full(n, np.nan)})
    table = spark.createDataFrame(data.astype(object).where(data.notna(), None), "even double, tied double, gaps double, none double")
    found = exact_quantiles(table, list(data), SHARES, few)
    for c in ("even", "tied", "gaps"):
        assert found[c] == pytest.approx(np.quantile(data[c].dropna(), SHARES).tolist(), rel=1e-12, abs=1e-15)
    assert found["none"] is None


def test_column_quality(spark):
    rows = [("a", 0), ("b", None), ("b", None), ("a", 4), (None, 100), (None, 5), ("", 3)]
    out = {r["column_name"]: r for r in profile.column_quality(spark.createDataFrame(rows, "name string, n long"), ["n"]).collect()}
    name, n = out["name"], out["n"]
    assert (name["top_value"], name["n_distinct"], name["top_share"], name["low_information"]) == ("a", 3, 2 / 7, False)
    assert name["null_pct"] == pytest.approx(200 / 7) and name["mean"] is None and name["n_outliers"] is None
    assert (n["top_value"], n["n_zeros"], n["q1"], n["median"], n["q3"]) == (None, 1, 3, 4, 5)
    assert (n["min"], n["max"], n["lower_whisker"], n["upper_whisker"], n["n_outliers"]) == (0, 100, 0, 5, 1)


def test_profile_table(spark):
    rows = [("x", 1.0), ("x", 3.0), (None, None), ("y", 0.0)]
    out = {r["column_name"]: r for r in profile.profile_table(spark.createDataFrame(rows, "c string, v double")).collect()}
    assert (out["c"]["n_missing"], out["c"]["n_distinct"], out["c"]["top_value"], out["c"]["median"]) == (1, 2, "x", None)
    assert (out["v"]["n_zeros"], out["v"]["mean"], out["v"]["median"], out["v"]["max"]) == (1, 4 / 3, 1.0, 3.0)


def test_quality_of_many_values_equals_that_of_few(spark):
    rows = spark.createDataFrame([(v,) for v in [0, 0, 0, 1, 2, 2, 5, 40, None]], "n long")
    counts = profile.value_frequencies(rows)
    few, many = (profile.frequency_quality(counts, ["n"], few=k).first() for k in (100, 2))
    assert few == many
    assert (few.n_distinct, few.n_zeros, few.q1, few.median, few.q3, few.upper_whisker, few.n_outliers) == (5, 3, 0.0, 1.5, 2.75, 5.0, 1)
