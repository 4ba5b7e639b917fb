"""Forests: staged errors of one fit, sparse one-hot vectors, reports that finish."""

import numpy as np
import pandas as pd
import pytest

from panelcast import preset
from panelcast.jobs import models
from panelcast.operators import features


@pytest.fixture(scope="module")
def points(spark):
    x = np.random.default_rng(2).normal(size=(300, 4))
    return spark.createDataFrame(pd.DataFrame({"a": x[:, 0], "b": x[:, 1], "y": 3 * x[:, 0] + x[:, 2]})).cache()


def test_one_hot_vectors(spark):
    table = spark.createDataFrame([("b",), ("a",), (None,), ("ñ",), ("a",)], "c string")
    found = {r["c"]: r["one_hot"].toArray().tolist() for r in features.one_hot_vectors(table, "c").collect()}
    assert found == {"a": [1, 0, 0], "b": [0, 1, 0], "ñ": [0, 0, 1], None: [0, 0, 0]}


def test_reports(spark, sf0001):
    hot = models.forest_one_hot(spark, sf0001).toPandas()
    data, names = models.forest_data(spark, sf0001, "one_hot")
    assert names == [*preset.PANEL_MEANS, "region"]
    rates = data.where("split = 'train'").select(preset.RATE).toPandas()[preset.RATE]
    assert len(hot) == data.where("split = 'test'").count() and hot.prediction.between(rates.min(), rates.max()).all()
    back = models.forest_backtest(spark, sf0001).toPandas()
    assert len(back) == len(preset.TREE_GRID) * preset.N_FOLDS
    sizes = back.groupby("fold")[["n_train", "n_test"]].first()
    assert (sizes.n_train.diff().dropna() == sizes.n_test.iloc[0]).all() and sizes.n_test.nunique() == 1
