"""Model inputs built from the panel: encodings, splits, folds and monthly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..operators import features as feat
from ..operators import timeseries as ts
from ..plans.panel import panel_month
from .inputs import Inputs
from .sqlparts import CLEAN_CASES_CTE, PANEL_BASE, with_

SPLIT_SEED = preset.DEFAULT_SEED


def hash_encode_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Six signed hashed character counts of each panel region name."""
    return feat.hash_encode(Inputs(spark, folder).panel, "provincia", preset.HASH_FEATURES)


def one_hot_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each panel region in its one-hot vector and the vector width."""
    return feat.category_positions(Inputs(spark, folder).stable_panel, "provincia")


ONE_HOT_REGIONS_SQL = PANEL_BASE + """
SELECT provincia, CAST(row_number() OVER (ORDER BY provincia) - 1 AS INTEGER) AS position,
       CAST(count(*) OVER () AS INTEGER) AS width
FROM (SELECT DISTINCT provincia FROM panel WHERE provincia IS NOT NULL)"""


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Integer codes of the sorted categories of each cleaned case text column."""
    cases = Inputs(spark, folder).clean_cases
    melted = cases.selectExpr(
        "stack(3, 'provincia_iso', provincia_iso, 'sexo', sexo, 'grupo_edad', grupo_edad) AS (column_name, value)")
    out = feat.category_positions(melted, "value", by=["column_name"], name="code", width=None)
    return out.select("column_name", "value", "code")


LABEL_ENCODE_SQL = with_(CLEAN_CASES_CTE) + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code "
    f"FROM (SELECT DISTINCT {c} AS value FROM clean_cases WHERE {c} IS NOT NULL)" for c in preset.CASE_TEXT_COLUMNS)


def split_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Training months up to the cutoff and test months after, with the test share."""
    panel = Inputs(spark, folder).stable_panel
    out = feat.split_by_date(panel, panel_month("fecha"), preset.TRAIN_START, preset.TRAIN_CUTOFF)
    counts = out.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("split") == "test", 1)).alias("t")).first()
    share = counts["t"] / counts["n"] if counts["n"] else None
    return out.select("fecha", "provincia", "split", F.lit(share).cast("double").alias("test_share"))


SPLIT_BY_DATE_SQL = PANEL_BASE + f""",
s AS (SELECT fecha, provincia, CASE WHEN fecha <= '{preset.TRAIN_CUTOFF[:7]}' THEN 'train' ELSE 'test' END AS split
      FROM panel WHERE fecha >= '{preset.TRAIN_START[:7]}')
SELECT fecha, provincia, split,
       CAST(count(*) FILTER (WHERE split = 'test') OVER () AS DOUBLE) / CAST(count(*) OVER () AS DOUBLE) AS test_share
FROM s"""


def split_random(spark: SparkSession, folder: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded random split with exactly ceil(0.3 n) test rows."""
    panel = Inputs(spark, folder).stable_panel.select("fecha", "provincia")
    return feat.split_random(panel, ["fecha", "provincia"], preset.TEST_SIZE, seed)


def split_last_n(spark: SparkSession, folder: str) -> DataFrame:
    """The last twelve months of each region's series are the test period."""
    panel = Inputs(spark, folder).panel.select("fecha", "provincia")
    return feat.split_last_n(panel, ["provincia"], "fecha", preset.FORECAST_STEPS)


SPLIT_LAST_N_SQL = PANEL_BASE + """
SELECT fecha, provincia,
       CASE WHEN row_number() OVER (PARTITION BY provincia ORDER BY fecha DESC) <= 12 THEN 'test' ELSE 'train' END AS split
FROM panel"""


def expanding_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five expanding folds of the panel in (month, region) order."""
    panel = Inputs(spark, folder).stable_panel.select("fecha", "provincia")
    out = feat.expanding_folds(panel, [F.col("fecha"), F.col("provincia")], F.col("fecha"), preset.N_FOLDS)
    return out.select("fold", "fecha", "provincia", "role")


EXPANDING_FOLDS_SQL = PANEL_BASE + """,
p AS (SELECT fecha, provincia, row_number() OVER (ORDER BY fecha, provincia) - 1 AS pos, count(*) OVER () AS n FROM panel),
f AS (SELECT unnest(range(5)) AS fold)
SELECT CAST(f.fold AS INTEGER) AS fold, p.fecha, p.provincia,
       CASE WHEN p.pos >= p.n - (5 - f.fold) * (p.n // 6) THEN 'test' ELSE 'train' END AS role
FROM p, f WHERE p.pos < p.n - (4 - f.fold) * (p.n // 6)"""


def monthly_rates(panel: DataFrame) -> DataFrame:
    """Panel rates as (provincia, month date, rate)."""
    return panel.select("provincia", panel_month("fecha").alias("fecha"), preset.RATE)


def regular_rates(inp: Inputs) -> DataFrame:
    return ts.regularize_months(monthly_rates(inp.stable_panel), ["provincia"], "fecha", [preset.RATE])


def regularize_months(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's monthly rate series with absent months inserted as nulls."""
    return regular_rates(Inputs(spark, folder)).select("provincia", "fecha", preset.RATE, "inserted")


REGULAR_CTE = """,
rates AS (SELECT provincia, CAST(strptime(fecha, '%Y-%m') AS DATE) AS fecha, tasa_incidencia FROM panel),
bounds AS (SELECT provincia, min(fecha) AS lo, max(fecha) AS hi FROM rates GROUP BY provincia),
cal AS (SELECT provincia, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS fecha FROM bounds),
regular AS (SELECT c.provincia, c.fecha, r.tasa_incidencia, r.provincia IS NULL AS inserted
            FROM cal c LEFT JOIN rates r ON r.provincia = c.provincia AND r.fecha = c.fecha)"""

REGULARIZE_MONTHS_SQL = PANEL_BASE + REGULAR_CTE + "\nSELECT * FROM regular"


def lag_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Ten monthly lags of each region's rate: the forecaster's design matrix."""
    return ts.lag_matrix(regular_rates(Inputs(spark, folder)), ["provincia"], "fecha", preset.RATE,
                         preset.FORECAST_LAGS)


LAG_MATRIX_SQL = PANEL_BASE + REGULAR_CTE + """
SELECT provincia, fecha, y, """ + ", ".join(f"lag_{k}" for k in range(1, 11)) + """ FROM (
  SELECT provincia, fecha, tasa_incidencia AS y, """ + ", ".join(
    f"lag(tasa_incidencia, {k}) OVER (PARTITION BY provincia ORDER BY fecha) AS lag_{k}" for k in range(1, 11)) + """,
    row_number() OVER (PARTITION BY provincia ORDER BY fecha) AS rn FROM regular) WHERE rn > 10"""


def complete_series(regular: DataFrame, min_months: int = 24) -> DataFrame:
    """Regions whose regular series has no null rate and at least ``min_months`` months."""
    ok = (regular.groupBy("provincia")
          .agg(F.count(F.lit(1)).alias("n"), F.count(preset.RATE).alias("nn"))
          .filter((F.col("n") == F.col("nn")) & (F.col("n") >= min_months)).select("provincia"))
    return regular.join(ok, "provincia", "left_semi")


def seasonal_decompose(spark: SparkSession, folder: str) -> DataFrame:
    """Trend, seasonal and residual parts of each complete regional rate series."""
    series = complete_series(regular_rates(Inputs(spark, folder)))
    return ts.seasonal_decompose(series, ["provincia"], "fecha", preset.RATE, 12)


SEASONAL_DECOMPOSE_SQL = PANEL_BASE + REGULAR_CTE + """,
ok AS (SELECT provincia FROM regular GROUP BY provincia HAVING count(*) = count(tasa_incidencia) AND count(*) >= 24),
s AS (SELECT r.* FROM regular r JOIN ok USING (provincia)),
t AS (SELECT provincia, fecha, tasa_incidencia AS observed,
        (0.5 * lag(tasa_incidencia, 6) OVER w + lag(tasa_incidencia, 5) OVER w + lag(tasa_incidencia, 4) OVER w
         + lag(tasa_incidencia, 3) OVER w + lag(tasa_incidencia, 2) OVER w + lag(tasa_incidencia, 1) OVER w
         + tasa_incidencia + lead(tasa_incidencia, 1) OVER w + lead(tasa_incidencia, 2) OVER w
         + lead(tasa_incidencia, 3) OVER w + lead(tasa_incidencia, 4) OVER w + lead(tasa_incidencia, 5) OVER w
         + 0.5 * lead(tasa_incidencia, 6) OVER w) / 12.0 AS trend,
        ((year(fecha) - year(min(fecha) OVER (PARTITION BY provincia))) * 12
          + month(fecha) - month(min(fecha) OVER (PARTITION BY provincia))) % 12 AS phase
      FROM s WINDOW w AS (PARTITION BY provincia ORDER BY fecha)),
pm AS (SELECT provincia, phase, avg(observed - trend) AS m FROM t GROUP BY ALL),
c AS (SELECT provincia, phase, m - avg(m) OVER (PARTITION BY provincia) AS seasonal FROM pm)
SELECT t.provincia, t.fecha, t.observed, t.trend, c.seasonal, t.observed - t.trend - c.seasonal AS residual
FROM t LEFT JOIN c ON c.provincia = t.provincia AND c.phase = t.phase"""
