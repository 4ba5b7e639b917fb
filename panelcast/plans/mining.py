"""Third stage: model inputs, the linear model, forests, forecasters and their comparison."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import preset
from ..operators.features import hash_encode
from ..operators.regression import OLSModel, ols_fit
from .panel import panel_month

log = logging.getLogger("panelcast")


def model_frame(panel: DataFrame) -> DataFrame:
    """Panel rows with the month number, the month date and the hashed region columns.

    The hash table has one row per region; adaptive execution broadcasts it
    when its measured size allows.
    """
    hashes = hash_encode(panel, "provincia", preset.HASH_FEATURES)
    return (panel.join(hashes, "provincia", "left")
            .withColumn("month_date", panel_month("fecha"))
            .withColumn("month", F.month(panel_month("fecha")).cast("double")))


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def report_dropped(df: DataFrame, cols: list[str], what: str) -> int:
    """Log how many rows a null in ``cols`` removes before a fit."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    dropped = df.filter(cond).count()
    log.info("%s: %d rows dropped for null features or target", what, dropped)
    return dropped


def linear_terms() -> dict[str, Column]:
    terms = {"const": F.lit(1.0)}
    for c in preset.MODEL_FEATURES:
        terms[c] = F.col(c).cast("double")
    return terms


def linear_split(frame: DataFrame, start: str = preset.TRAIN_START, cutoff: str = preset.TRAIN_CUTOFF) -> DataFrame:
    """Rows from ``start`` with every term and the target present, tagged train (to ``cutoff``) or test."""
    rows = complete_rows(frame.filter(F.col("month_date") >= F.lit(start)), preset.MODEL_FEATURES + [preset.RATE])
    return rows.withColumn("split", F.when(F.col("month_date") <= F.lit(cutoff), "train").otherwise("test"))


def fit_linear(frame: DataFrame, start: str = preset.TRAIN_START, cutoff: str = preset.TRAIN_CUTOFF) -> OLSModel:
    """Least squares on the training months (minimum-norm solution if the design is singular)."""
    train = linear_split(frame, start, cutoff).filter(F.col("split") == "train")
    return ols_fit(train, linear_terms(), preset.RATE)


def score_linear(model: OLSModel, frame: DataFrame, start: str = preset.TRAIN_START,
                 cutoff: str = preset.TRAIN_CUTOFF) -> DataFrame:
    """Prediction, actual and residual (prediction minus actual) of every usable row."""
    rows = linear_split(frame, start, cutoff)
    pred = model.predict_col(linear_terms())
    return rows.select("fecha", "provincia", "split", F.col(preset.RATE).alias("actual"),
                       pred.alias("prediction")).withColumn("residual", F.col("prediction") - F.col("actual"))
