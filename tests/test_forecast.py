"""Forecasters fitted tree by tree over many tasks, and models that are found again."""

import datetime
import time

import numpy as np
import pytest
from panelcast.jobs import models

LAGS, STEPS, TREES, SEED = 10, 12, 40, 112


def months(n, first=datetime.date(2020, 11, 1)):
    return [datetime.date(first.year + (first.month - 1 + i) // 12, (first.month - 1 + i) % 12 + 1, 1) for i in range(n)]


@pytest.fixture(scope="module")
def series(spark):
    """Invented monthly values: two whole series, one too short, one with a gap."""
    rng = np.random.default_rng(4)
    values = {"a": rng.gamma(2.0, 50.0, 34).tolist(), "b": rng.gamma(1.0, 9.0, 30).tolist(), "short": [1.0] * 20, "gap": [1.0, None] * 15}
    rows = [(k, m, v) for k, vs in values.items() for m, v in zip(months(len(vs)), vs, strict=True)]
    return values, spark.createDataFrame(rows, "k string, fecha date, y double").repartition(5)


def test_next_year(spark, sf0001):
    out = models.forecast_next_year(spark, sf0001).toPandas()
    history = models.regional_monthly(spark, sf0001).toPandas()
    assert len(out) and (out.groupby("provincia").step.apply(sorted).map(len) == 12).all()
    for region, rows in out.groupby("provincia"):
        known = history[history.key == region]
        assert rows.prediction.between(known.y.min(), known.y.max()).all()
        assert rows.fecha.min() > known.fecha.max()
