"""Declared schemas and readers for the raw input tables.

Nothing is inferred: case extracts are bound by position (their headers
vary between deliveries), weather and reference tables by name.  A field
that a file lacks reads as null.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import preset

S, L = T.StringType(), T.LongType()

CASE_SCHEMA = T.StructType(
    [T.StructField(c, S) for c in preset.CASE_COLUMNS[:4]]
    + [T.StructField(c, L) for c in preset.CASE_COLUMNS[4:]]
)

WEATHER_SCHEMA = T.StructType(
    [T.StructField(c, L if c in ("altitud", "dir") else S) for c in preset.WEATHER_COLUMNS]
)

REGION_CODES_SCHEMA = T.StructType([T.StructField("provincia", S), T.StructField("provincia_iso", S)])

CENSUS_SCHEMA = T.StructType([
    T.StructField("provincias", S), T.StructField("sexo", S), T.StructField("edad", S),
    T.StructField("nacionalidad", S), T.StructField("anio", L), T.StructField("total", S),
])

ALIASES_SCHEMA = T.StructType([T.StructField("census_name", S), T.StructField("weather_name", S)])

TABLE_SCHEMAS = {
    "case_counts": CASE_SCHEMA,
    "cases_over_60": CASE_SCHEMA,
    "weather_daily": WEATHER_SCHEMA,
    "region_codes": REGION_CODES_SCHEMA,
    "census_population": CENSUS_SCHEMA,
    "region_aliases": ALIASES_SCHEMA,
}
POSITIONAL_TABLES = {"case_counts", "cases_over_60"}
RAW_TABLES = list(TABLE_SCHEMAS)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def bind_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename columns by position and cast them to the declared types."""
    if len(df.columns) < len(schema):
        raise ValueError(f"expected {len(schema)} columns, found {df.columns}")
    return df.select([
        F.col(f"`{src}`").cast(field.dataType).alias(field.name)
        for src, field in zip(df.columns, schema.fields)
    ])


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table of ``folder`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    path = table_path(folder, name)
    if name in POSITIONAL_TABLES:
        return bind_by_position(spark.read.parquet(path), schema)
    return spark.read.schema(schema).parquet(path)
