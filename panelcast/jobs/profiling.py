"""Data-quality reports over the raw and cleaned tables and over the panel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..functions.dates import parse_date, to_month
from ..operators import profile as prof
from ..plans.cleaning import case_fields
from ..session import stable
from ..sources.tables import RAW_TABLES
from .inputs import Inputs
from .sqlparts import CLEAN_CASES_CTE, CLEAN_WEATHER_CTE, PANEL_BASE, with_

WEATHER_MEASURES = ["temp_med", "prec", "temp_min", "temp_max", "dir", "vel_media", "racha",
                    "pres_max", "pres_min", "sol", "altitud"]
QUANTILE_MEASURES = ["temp_med", "prec", "temp_min", "temp_max", "vel_media", "racha",
                     "pres_max", "pres_min", "sol"]


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of each raw input table."""
    inp = Inputs(spark, folder)
    parts = [prof.table_shape(inp.raw(name), name) for name in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS columns FROM {t}" for t in RAW_TABLES)


def null_percentages(spark: SparkSession, folder: str) -> DataFrame:
    """Share of nulls per column of the raw readings and of the cleaned readings."""
    inp = Inputs(spark, folder)
    raw = prof.null_percentages(inp.weather_daily).select(F.lit("raw").alias("stage"), "*")
    clean = prof.null_percentages(inp.clean_weather).select(F.lit("clean").alias("stage"), "*")
    return raw.unionByName(clean)


def _null_pct_sql(table: str, cols: list[str], stage: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{stage}' AS stage, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS null_pct FROM {table}"
        for c in cols)


NULL_PERCENTAGES_SQL = with_(CLEAN_WEATHER_CTE) + _null_pct_sql("weather_daily", preset.WEATHER_COLUMNS, "raw") \
    + " UNION ALL " + _null_pct_sql("clean_weather", preset.CLEAN_WEATHER_COLUMNS, "clean")


def missingness_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of nulls per month and column of the raw readings."""
    raw = Inputs(spark, folder).weather_daily
    cols = [c for c in preset.WEATHER_COLUMNS if c != "fecha"]
    return prof.missingness_map(raw, to_month(parse_date("fecha")), cols)


MISSINGNESS_BY_MONTH_SQL = " UNION ALL ".join(
    f"SELECT CAST(date_trunc('month', CAST(fecha AS DATE)) AS DATE) AS month, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) * 100.0 / CAST(count(*) AS DOUBLE) AS null_pct "
    f"FROM weather_daily GROUP BY 1" for c in preset.WEATHER_COLUMNS if c != "fecha")


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each raw value of the categorical case columns (exactly as stored)."""
    raw = Inputs(spark, folder).case_counts
    return prof.value_counts(raw, preset.CASE_TEXT_COLUMNS)


VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM case_counts WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in preset.CASE_TEXT_COLUMNS)


def low_information_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned weather columns dominated (over half the rows) by one value, null included."""
    return prof.low_information_columns(Inputs(spark, folder).clean_weather, 0.5)


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of the four case counts."""
    return prof.describe_numeric(Inputs(spark, folder).clean_cases, preset.CASE_COUNT_COLUMNS)


DESCRIBE_NUMERIC_SQL = with_(CLEAN_CASES_CTE) + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean,
       CASE WHEN count({c}) >= 2 THEN sqrt(CAST(count({c}) * sum(CAST({c} AS HUGEINT) * {c}) - sum(CAST({c} AS HUGEINT)) * sum(CAST({c} AS HUGEINT)) AS DOUBLE)
            / CAST(CAST(count({c}) AS HUGEINT) * (count({c}) - 1) AS DOUBLE)) END AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM clean_cases"""
    for c in preset.CASE_COUNT_COLUMNS)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of panel measures, the rate included."""
    return prof.correlation_matrix(Inputs(spark, folder).panel, preset.CLUSTER_FEATURES).drop("n")


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width bins of the incidence rate."""
    return prof.histogram(Inputs(spark, folder).stable_panel, preset.RATE, 10)


HISTOGRAM_SQL = PANEL_BASE + """,
v AS (SELECT tasa_incidencia AS x FROM panel WHERE tasa_incidencia IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
p AS (SELECT lo, (hi - lo) / 10.0 AS w FROM r),
b AS (SELECT x, floor((x - lo) / w) AS b0, lo, w FROM v, p),
i AS (SELECT CAST(least(greatest(b0 - CASE WHEN x < lo + b0 * w THEN 1 ELSE 0 END
                                     + CASE WHEN x >= lo + (b0 + 1) * w THEN 1 ELSE 0 END, 0), 9) AS INTEGER) AS bin FROM b),
c AS (SELECT bin, count(*) AS n FROM i GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, p.lo + g.bin * p.w AS lower, p.lo + (g.bin + 1) * p.w AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (SELECT unnest(range(10)) AS bin) g CROSS JOIN p LEFT JOIN c ON c.bin = g.bin"""


def boxplot_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of each cleaned weather measure."""
    return prof.boxplot_stats(Inputs(spark, folder).clean_weather, WEATHER_MEASURES)


BOXPLOT_STATS_SQL = with_(CLEAN_WEATHER_CTE) + " UNION ALL ".join(
    f"""SELECT * FROM (
  WITH q AS (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
                    quantile_cont({c}, 0.75) AS q3 FROM clean_weather WHERE {c} IS NOT NULL),
       f AS (SELECT q1, median, q3, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
  SELECT '{c}' AS column_name, f.q1, f.median, f.q3,
         min(CASE WHEN {c} >= f.lf THEN {c} END) AS lower_whisker,
         max(CASE WHEN {c} <= f.uf THEN {c} END) AS upper_whisker,
         count(*) FILTER (WHERE {c} < f.lf OR {c} > f.uf) AS n_outliers
  FROM clean_weather, f WHERE {c} IS NOT NULL AND f.q1 IS NOT NULL GROUP BY f.q1, f.median, f.q3)"""
    for c in WEATHER_MEASURES)


def kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of the incidence rate on 200 grid points."""
    return prof.kernel_density(Inputs(spark, folder).stable_panel, preset.RATE, 200, 3.0)


KERNEL_DENSITY_SQL = PANEL_BASE + """,
v AS (SELECT tasa_incidencia AS x FROM panel WHERE tasa_incidencia IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT CAST(i AS INTEGER) AS point, (lo - 3 * h) + i * (((hi + 3 * h) - (lo - 3 * h)) / 199.0) AS x, n, h
      FROM s, (SELECT unnest(range(200)) AS i))
SELECT g.point, g.x, sum(exp(-pow((g.x - v.x) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY g.point, g.x, g.n, g.h"""


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """One-row-per-column quality profile of the cleaned readings."""
    return prof.profile_table(Inputs(spark, folder).clean_weather)


def approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of each cleaned measure from a mergeable sketch (1e-4 rank error)."""
    return prof.approx_quantiles(Inputs(spark, folder).clean_weather, QUANTILE_MEASURES)


def approx_distinct_count(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reporting regions per month (HyperLogLog++, 1% target error)."""
    cases = Inputs(spark, folder).clean_cases
    return cases.groupBy(to_month("fecha").alias("month")).agg(
        F.approx_count_distinct("provincia_iso", rsd=0.01).alias("n_regions"))


def _corr_sql(a: str, b: str) -> str:
    return (f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
            f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END")


CORRELATION_MATRIX_SQL = PANEL_BASE + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr_sql(a, b)} AS r FROM panel"
    for a in preset.CLUSTER_FEATURES for b in preset.CLUSTER_FEATURES)

LOW_INFORMATION_COLUMNS_SQL = with_(CLEAN_WEATHER_CTE) + """,
melted AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM clean_weather"
    for c in preset.CLEAN_WEATHER_COLUMNS) + """),
counts AS (SELECT column_name, value, count(*) AS n FROM melted GROUP BY ALL),
ranked AS (SELECT column_name, value, n, sum(n) OVER (PARTITION BY column_name) AS rows,
                  row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS FIRST) AS k FROM counts)
SELECT column_name, value AS top_value, CAST(n AS DOUBLE) / CAST(rows AS DOUBLE) AS top_share
FROM ranked WHERE k = 1 AND CAST(n AS DOUBLE) / CAST(rows AS DOUBLE) > 0.5"""


def profile_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every case column before cleaning (one copy of each delivered row) and after it."""
    raw = prof.value_frequencies(stable(Inputs(spark, folder).distinct_cases))
    # A field is cleaned from its own value alone, so each distinct value is cleaned once.
    fields = case_fields()
    cleaned = [raw.where(F.col("column_name") == c).select("column_name", F.col("value").alias(c), "n").select(
        "column_name", fields.get(c, F.col(c)).cast("string").alias("value"), "n") for c in preset.CASE_COLUMNS]
    clean = reduce(DataFrame.unionByName, cleaned).groupBy("column_name", "value").agg(F.sum("n").alias("n"))
    parts = [prof.frequency_quality(counts, preset.CASE_COUNT_COLUMNS).select(F.lit(stage).alias("stage"), "*")
             for stage, counts in (("raw", raw), ("clean", stable(clean)))]
    return reduce(DataFrame.unionByName, parts)


def _quality_sql(stage: str, table: str, column: str) -> str:
    head = f"""SELECT '{stage}' AS stage, '{column}' AS column_name,
  (SELECT 100.0 * count(*) FILTER ({column} IS NULL) / count(*) FROM {table}) AS null_pct,
  (SELECT count(DISTINCT {column}) FROM {table}) AS n_distinct, t.v AS top_value, t.share AS top_share, t.share > 0.5 AS low_information"""
    top = f"""(SELECT CAST({column} AS VARCHAR) AS v, count(*) / (SELECT count(*) FROM {table}) AS share FROM {table}
      GROUP BY {column} ORDER BY count(*) DESC, v NULLS LAST LIMIT 1) t"""
    if column not in preset.CASE_COUNT_COLUMNS:
        return head + ", " + ", ".join(f"NULL AS {c}" for c in (
            "n_zeros", "mean", "std", "min", "q1", "median", "q3", "max", "lower_whisker", "upper_whisker", "n_outliers")) + f" FROM {top}"
    return head + f""", b.zeros AS n_zeros, b.mean, b.std, b.low AS min, b.q1, b.median, b.q3, b.high AS max,
  (SELECT min({column}) FROM {table} WHERE {column} >= b.q1 - 1.5 * (b.q3 - b.q1))::DOUBLE AS lower_whisker,
  (SELECT max({column}) FROM {table} WHERE {column} <= b.q3 + 1.5 * (b.q3 - b.q1))::DOUBLE AS upper_whisker,
  (SELECT count(*) FROM {table} WHERE {column} < b.q1 - 1.5 * (b.q3 - b.q1) OR {column} > b.q3 + 1.5 * (b.q3 - b.q1)) AS n_outliers
FROM {top}, (SELECT count(*) FILTER ({column} = 0) AS zeros, avg({column}) AS mean, stddev_samp({column}) AS std, min({column})::DOUBLE AS low,
  max({column})::DOUBLE AS high, quantile_cont({column}, 0.25) AS q1, quantile_cont({column}, 0.5) AS median, quantile_cont({column}, 0.75) AS q3
  FROM {table}) b"""


PROFILE_CASES_SQL = with_(CLEAN_CASES_CTE) + " UNION ALL ".join(
    f"({_quality_sql(stage, table, c)})" for stage, table in (("raw", "cases_raw"), ("clean", "clean_cases")) for c in preset.CASE_COLUMNS)
