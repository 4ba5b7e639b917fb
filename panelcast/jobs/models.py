"""Reports of the forests, the recursive forecasters and the clustering of the panel.

The reports that share one tuned forest (its test predictions, the tuning
table, the importances) reuse a result memoised per session and state of
the input files.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..operators import cluster as cl
from ..operators import forecast as fc
from ..operators import forest as rf
from ..operators.features import expanding_folds, one_hot_vectors, seeded_hash, split_random
from ..operators.ordering import hash_bucket
from ..operators.timeseries import regularize_months
from ..plans import mining
from ..saved import saved_model
from ..session import stable
from .features import regular_rates
from .inputs import Inputs
from .linear import saved_linear
from .panel import national_frame

log = logging.getLogger("panelcast")
SEED = preset.DEFAULT_SEED
NATIONAL = ""          # series key of the national forecaster (reported as a null region)
FOREST_FEATURES = list(preset.MODEL_FEATURES)
PANEL_KEY = ["fecha", "provincia"]
TUNING_SCHEMA = "n_trees int, mean_mae double, best boolean"
_MEMO: dict = {}


def _memo_key(spark: SparkSession, folder: str, *parts):
    return (spark.sparkContext.applicationId, folder, Inputs(spark, folder).state(), *parts)


# -- forests ------------------------------------------------------------------

def forest_data(spark: SparkSession, folder: str, variant: str = "hashed") -> tuple[DataFrame, list[str]]:
    """Complete panel rows with the forest's features, split by the seeded random split."""
    inp = Inputs(spark, folder)
    if variant == "hashed":
        frame, features = mining.model_frame(inp.stable_panel), FOREST_FEATURES
    else:
        frame, features = one_hot_vectors(inp.stable_panel, "provincia", "region"), [*preset.PANEL_MEANS, "region"]
    mining.report_dropped(frame, features + [preset.RATE], f"forest ({variant})")
    rows = mining.complete_rows(frame, features + [preset.RATE])
    split = split_random(rows, ["fecha", "provincia"], preset.TEST_SIZE, SEED)
    return stable(split), features


def tuned_forest(spark: SparkSession, folder: str, variant: str = "hashed", max_depth: int = rf.DEFAULT_DEPTH,
                 max_bins: int = rf.DEFAULT_BINS) -> dict:
    """Tune the tree count over expanding folds of the training rows, refit, score the test rows."""
    key = _memo_key(spark, folder, variant, max_depth, max_bins, "tuned")
    size = {"max_depth": max_depth, "max_bins": max_bins}
    if key in _MEMO:
        return _MEMO[key]
    data, features = forest_data(spark, folder, variant)
    train = data.filter(F.col("split") == "train").withColumn("_h", seeded_hash(SEED, "fecha", "provincia"))
    found = {}

    def fit(path: str) -> None:
        folded = stable(expanding_folds(train, [F.col("_h"), F.col("fecha"), F.col("provincia")],
                                        hash_bucket(F.col("_h")), preset.N_FOLDS))
        scores = rf.fold_maes(folded, features, preset.RATE, preset.TREE_GRID, SEED, preset.N_FOLDS, PANEL_KEY, **size)
        means = {t: sum(s[2] for s in scores if s[0] == t) / preset.N_FOLDS for t in preset.TREE_GRID}
        best = min(preset.TREE_GRID, key=lambda t: (means[t], t))
        found["model"] = rf.forest_fit(train, features, preset.RATE, best, SEED, PANEL_KEY, **size)
        found["model"].write().save(f"{path}/model")
        tuning = [(n, float(means[n]), n == best) for n in preset.TREE_GRID]
        spark.createDataFrame(tuning, TUNING_SCHEMA).coalesce(1).write.parquet(f"{path}/tuning")

    path = saved_model(spark, f"forests-{variant}", Inputs(spark, folder).state(), size | {"grid": preset.TREE_GRID, "seed": SEED}, fit)
    model = found.get("model") or PipelineModel.load(f"{path}/model")
    test = data.filter(F.col("split") == "test")
    scored = rf.predict(model, test).select("fecha", "provincia", F.col(preset.RATE).alias("actual"),
                                           F.col("prediction").cast("double").alias("prediction"))
    out = {"tuning": spark.read.parquet(f"{path}/tuning"), "model": model, "path": f"{path}/model", "features": features,
           "scored": stable(scored)}
    _MEMO[key] = out
    return out


def forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Test-row predictions of the tuned forest (month, weather and hashed region features)."""
    return tuned_forest(spark, folder, "hashed")["scored"]


def forest_tune(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fold MAE of every tree count; ``best`` marks the chosen count."""
    return tuned_forest(spark, folder, "hashed")["tuning"]


def feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised impurity importance of each feature of the tuned forest."""
    t = tuned_forest(spark, folder, "hashed")
    return spark.createDataFrame(rf.importances(t["model"], t["features"]), "feature string, importance double")


def forest_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Test-row predictions of a forest on weather and one-hot region columns, tuned on its own split."""
    return tuned_forest(spark, folder, "one_hot")["scored"]


def forest_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """MAE of every tree count and fold with folds cut in month order (a true backtest)."""
    frame = mining.model_frame(Inputs(spark, folder).stable_panel)
    rows = mining.complete_rows(frame, FOREST_FEATURES + [preset.RATE])
    folded = stable(expanding_folds(rows, [F.col("fecha"), F.col("provincia")], F.col("fecha"), preset.N_FOLDS))
    scores = rf.fold_maes(folded, FOREST_FEATURES, preset.RATE, preset.TREE_GRID, SEED, preset.N_FOLDS, PANEL_KEY)
    return spark.createDataFrame([(t, f, float(m), int(a), int(b)) for t, f, m, a, b in scores],
                                 "n_trees int, fold int, mae double, n_train bigint, n_test bigint")


def score_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Rate of every region-month by the saved linear model and forest, also where the true rate is unknown.

    A model is fitted only if none is saved for these input files.
    """
    frame = stable(mining.model_frame(Inputs(spark, folder).stable_panel))
    mining.report_dropped(frame, preset.PANEL_MEANS, "scores of saved models")
    rows = mining.complete_rows(frame, preset.PANEL_MEANS)
    linear = saved_linear(spark, folder, frame).predict_col(mining.linear_terms())
    scored = rf.predict(tuned_forest(spark, folder)["model"], rows.withColumn("linear", linear))
    return scored.select("fecha", "provincia", F.col(preset.RATE).alias("actual"), "linear", F.col("prediction").alias("forest"))


# -- recursive forecasts ------------------------------------------------------

def national_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The national summed rate as a regular monthly series (absent months as null)."""
    nat = national_frame(Inputs(spark, folder).stable_panel).select(
        F.lit(NATIONAL).alias("key"), "fecha", F.col("rate_sum").alias("y"))
    return regularize_months(nat, ["key"], "fecha", ["y"]).drop("inserted")


def regional_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return regular_rates(Inputs(spark, folder)).select(
        F.col("provincia").alias("key"), "fecha", F.col(preset.RATE).alias("y"))


def forecasters(spark: SparkSession, folder: str, scope: str, held_out: int = preset.FORECAST_STEPS) -> tuple[DataFrame, DataFrame]:
    """Fitted trees and series of one scope (``national`` or ``regional``), without the last ``held_out`` months.

    Trees fitted on the same input files with the same parameters are loaded, in this session or a later one.
    """
    key = _memo_key(spark, folder, scope, held_out, "series")
    if key not in _MEMO:
        series = national_monthly(spark, folder) if scope == "national" else regional_monthly(spark, folder)
        _MEMO[key] = stable(fc.series_rows(series, "key", held_out))
    rows = _MEMO[key]
    for r in rows.select("key", fc.skip_reason(preset.FORECAST_LAGS).alias("reason")).where("reason IS NOT NULL").collect():
        log.info("forecast %s: skipped %s (%s)", scope, r["key"], r["reason"])
    size = {"held_out": held_out, "lags": preset.FORECAST_LAGS, "trees": preset.FORECAST_TREES, "seed": preset.FORECAST_SEED}

    def fit(path: str) -> None:
        fc.fit_forecasters(rows, preset.FORECAST_LAGS, preset.FORECAST_TREES, preset.FORECAST_SEED).write.parquet(path)

    path = saved_model(spark, f"forecasters-{scope}", Inputs(spark, folder).state(), size, fit)
    return spark.read.parquet(path), rows


def held_out_forecasts(spark: SparkSession, folder: str, scope: str) -> DataFrame:
    forests, rows = forecasters(spark, folder, scope)
    return fc.forecast_series(forests, rows, preset.FORECAST_LAGS, preset.FORECAST_STEPS)


def forecast_national(spark: SparkSession, folder: str) -> DataFrame:
    """Recursive 12-month forecast of the national summed rate from its ten previous months."""
    return held_out_forecasts(spark, folder, "national").select("fecha", "actual", "prediction")


def forecast_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """The same recursive forecast for every region's own series."""
    return held_out_forecasts(spark, folder, "regional").select(F.col("key").alias("provincia"), "fecha", "actual", "prediction")


def forecast_next_year(spark: SparkSession, folder: str) -> DataFrame:
    """Every region's rate in the twelve months after its data end, fitted on all of its months."""
    forests, rows = forecasters(spark, folder, "regional", held_out=0)
    out = fc.forecast_series(forests, rows, preset.FORECAST_LAGS, preset.FORECAST_STEPS)
    return out.select(F.col("key").alias("provincia"), "fecha", "step", "prediction")


def lag_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each lag in each fitted forecaster (national first, with a null region)."""
    parts = [fc.lag_importances(forecasters(spark, folder, s)[0]) for s in ("national", "regional")]
    return reduce(DataFrame.unionByName, parts).select(F.when(F.col("key") != NATIONAL, F.col("key")).alias("provincia"), "lag", "importance")


# -- clustering ---------------------------------------------------------------

def cluster_input(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    feats = list(preset.CLUSTER_FEATURES)
    rows = mining.complete_rows(Inputs(spark, folder).stable_panel, feats)
    z, _ = cl.standardize(rows, feats)
    return stable(z), [f"{c}_z" for c in feats]


def clustered(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    key = _memo_key(spark, folder, k, "kmeans")
    if key not in _MEMO:
        z, zcols = cluster_input(spark, folder)
        out, _ = cl.kmeans_assign(z, zcols, k, SEED)
        _MEMO[key] = stable(out)
    return _MEMO[key]


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster (0-3) of each complete region-month by standardised weather and incidence."""
    return clustered(spark, folder).select("fecha", "provincia", "cluster")


def kmeans_elbow(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster sum of squares for k = 2 to 10."""
    z, zcols = cluster_input(spark, folder)
    return spark.createDataFrame(list(cl.kmeans_costs(z, zcols, list(range(2, 11)), SEED).items()), "k int, cost double")


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size and mean measures (original units) of each cluster."""
    out = clustered(spark, folder)
    return out.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"),
                                      *[F.avg(c).alias(c) for c in preset.CLUSTER_FEATURES])


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """The first two principal-component coordinates of each clustered region-month."""
    z, zcols = cluster_input(spark, folder)
    _, vecs = cl.correlation_eigen(z, zcols)
    return z.select("fecha", "provincia", cl.project(zcols, vecs[:, 0]).alias("pc1"),
                    cl.project(zcols, vecs[:, 1]).alias("pc2"))


# -- comparison of the three models ---------------------------------------------

def _metric_rows(model_name: str, split: str, scored: DataFrame, metrics: list[str]) -> list[tuple]:
    from ..operators.evaluation import regression_metrics
    r = regression_metrics(scored, "actual", "prediction").first()
    values = {"R2": r["r2"], "MAE": r["mae"], "RMSE": r["rmse"], "MSE": r["mse"]}
    return [(model_name, m, split, None if values[m] is None else float(values[m])) for m in metrics]


def train_and_compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the linear model, the tuned forest and the national forecaster.

    The linear model reports R2 on its training months and R2, MAE and RMSE
    on the later test months; the forest and the forecaster report R2, MAE
    and RMSE on their test rows.  All three fitted models are saved.
    """
    frame = stable(mining.model_frame(Inputs(spark, folder).stable_panel))
    train_months = frame.filter((F.col("month_date") >= F.lit(preset.TRAIN_START))
                                & (F.col("month_date") <= F.lit(preset.TRAIN_CUTOFF)))
    mining.report_dropped(train_months, preset.MODEL_FEATURES + [preset.RATE], "linear model")
    linear = saved_linear(spark, folder, frame)
    scored = mining.score_linear(linear, frame)
    rows = _metric_rows(preset.MODEL_LINEAR, "train", scored.filter(F.col("split") == "train"), ["R2"])
    rows += _metric_rows(preset.MODEL_LINEAR, "test", scored.filter(F.col("split") == "test"), ["R2", "MAE", "RMSE"])
    forest = tuned_forest(spark, folder, "hashed")["scored"]
    rows += _metric_rows(preset.MODEL_FOREST, "test", forest, ["R2", "MAE", "RMSE"])
    national = forecast_national(spark, folder)
    rows += _metric_rows(preset.MODEL_FORECASTER, "test", national, ["R2", "MAE", "RMSE"])
    return spark.createDataFrame(rows, "modelo string, metrica string, split string, valor double")


def run_stages(spark: SparkSession, folder: str, job: str | None = None) -> DataFrame:
    """Run cleaning, transform and mining in order, or only ``job``, and report each stage's output rows."""
    from ..plans.stages import run_stages as run
    return run(spark, folder, job)
