"""Laws of the reports that have no SQL form (models, clustering, streams)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast import preset
from panelcast.jobs import features, models


def test_split_by_date_share(spark, sf0001):
    out = features.split_by_date(spark, sf0001).toPandas()
    share = (out.split == "test").mean()
    assert out.test_share.nunique() == 1 and math.isclose(out.test_share.iloc[0], share)


def test_forecast_reports(spark, sf0001):
    nat = models.forecast_national(spark, sf0001).toPandas()
    assert len(nat) == preset.FORECAST_STEPS
    imp = models.lag_importances(spark, sf0001).toPandas()
    sums = imp.groupby(imp.provincia.fillna("<national>")).importance.sum()
    assert np.allclose(sums.to_numpy(), 1.0)


def test_kmeans_laws(spark, sf0001):
    out = models.kmeans_assign(spark, sf0001).toPandas()
    assert set(out.cluster) == set(range(4))
    z, zcols = models.cluster_input(spark, sf0001)
    rows = models.clustered(spark, sf0001).toPandas()
    pts = rows[zcols].to_numpy()
    means = np.array([pts[rows.cluster == k].mean(axis=0) for k in range(4)])
    d = ((pts[:, None, :] - means[None]) ** 2).sum(axis=2)
    assert (np.argmin(d, axis=1) == rows.cluster.to_numpy()).all()


def test_forest_laws(spark, sf0001):
    scored = models.forest_fit(spark, sf0001).toPandas()
    data, _ = models.forest_data(spark, sf0001)
    train = data.filter(F.col("split") == "train").select(preset.RATE).toPandas()[preset.RATE]
    assert scored.prediction.between(train.min(), train.max()).all()
    tune = models.forest_tune(spark, sf0001).toPandas()
    assert tune.best.sum() == 1
    imp = models.feature_importances(spark, sf0001).toPandas()
    assert math.isclose(imp.importance.sum(), 1.0, rel_tol=1e-9) and (imp.importance >= 0).all()
