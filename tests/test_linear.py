"""The linear model's tables against published figures and against NumPy."""

import math

import numpy as np
import pandas as pd
import pytest

from panelcast import preset
from panelcast.jobs import models
from panelcast.jobs.inputs import Inputs
from panelcast.operators import  features
from panelcast.plans import mining

X = [10, 8, 13, 9, 11, 14, 6, 4, 12, 7, 5]
Y = [8.04, 6.95, 7.58, 8.81, 8.33, 9.96, 7.24, 4.26, 10.84, 4.82, 5.68]


@pytest.fixture(scope="module")
def fit(spark, sf0001):
    """Least squares by NumPy on the same design: rows, estimates, covariance, SSE and rank."""
    frame = mining.linear_split(mining.model_frame(Inputs(spark, sf0001).stable_panel)).toPandas().sort_values(["fecha", "provincia"])
    design = np.column_stack([np.ones(len(frame)), frame[preset.MODEL_FEATURES].astype(float)])
    train = (frame.split == "train").to_numpy()
    x, y = design[train], frame[preset.RATE].to_numpy(float)[train]
    coef, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    e = y - x @ coef
    cov = np.linalg.pinv(x.T @ x, hermitian=True) * (e @ e) / (len(y) - rank)
    return frame, design, train, coef, cov, e, int(rank)


def test_hash_encoding(spark):
    out = features.hash_encode(spark.createDataFrame([("MADRID",), ("DIRDAM",), ("",), (None,)], "c string"), "c")
    found = {r[0]: list(r)[1:] for r in out.collect()}
    assert found == {"MADRID": [1, 0, 2, 1, 2, 0], "DIRDAM": [1, 0, 2, 1, 2, 0], "": [0] * 6}


def test_cluster_profile(spark, sf0001):
    groups = models.kmeans_assign(spark, sf0001).toPandas().merge(Inputs(spark, sf0001).stable_panel.toPandas(), on=["fecha", "provincia"])
    profile = models.cluster_profile(spark, sf0001).toPandas().set_index("cluster").sort_index()
    assert profile.n.tolist() == groups.groupby("cluster").size().tolist()
    assert np.allclose(profile[preset.CLUSTER_FEATURES], groups.groupby("cluster")[preset.CLUSTER_FEATURES].mean())
