"""Load a delivery of source files into Parquet tables and report what each file held.

A delivery is a folder with ``case_counts.csv``, ``cases_over_60.csv`` and
``region_codes.csv`` (commas, UTF-8), ``census_population.csv`` (semicolons,
Latin-1) and ``weather_daily``, a folder of JSON files, one for each station.
Each CSV path may be one file or a folder of parts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import fresh_folder
from .files import read_csv, read_locale_csv, read_lookup_csv, write_parquet
from .tables import TABLE_SCHEMAS, table_path

FILE_NAME = "file_name"
CSV_READERS = {
    "case_counts": lambda spark, path, schema: read_csv(spark, path, schema, by_position=True),
    "cases_over_60": lambda spark, path, schema: read_csv(spark, path, schema, by_position=True),
    "region_codes": read_lookup_csv,
    "census_population": read_locale_csv,
}
SEPARATORS = {"census_population": ";"}


def read_json_maps(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """``file_name, record``: every object of files that hold one JSON array each, as a map of the fields it has.

    A file is read whole, so it must fit a task's memory.  A file that is no such array is an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(path)
    records = F.from_json(F.decode("content", encoding), "array<map<string,string>>", {"mode": "FAILFAST"})
    return files.select(F.regexp_extract("path", r"([^/]+)$", 1).alias(FILE_NAME), F.explode(records).alias("record"))


def bind_fields(maps: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of the declared names and types from the fields of the same names; an absent field is null."""
    return maps.select([F.col(f.name) if f.name == FILE_NAME else F.try_element_at("record", F.lit(f.name)).cast(f.dataType).alias(f.name)
                        for f in schema.fields])


def describe_files(table: DataFrame, name: str) -> DataFrame:
    """Rows, nulls and length of all text for each ``file_name`` of a loaded table."""
    columns = [f for f in table.schema.fields if f.name != FILE_NAME]
    nulls = reduce(lambda a, b: a + b, [F.col(f.name).isNull().cast("long") for f in columns])
    texts = [F.coalesce(F.length(f.name), F.lit(0)).cast("long") for f in columns if isinstance(f.dataType, T.StringType)]
    return table.groupBy(FILE_NAME).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(nulls).alias("null_values"), F.sum(reduce(lambda a, b: a + b, texts)).alias("text_length"),
    ).withColumn("table_name", F.lit(name))


def load_delivery(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write every table of the delivery in ``source`` as Parquet below ``target`` and report on its files.

    Returns ``table_name, file_name, rows, fields, null_values, text_length``, one row for each CSV table and
    JSON file.  ``fields`` counts the fields that the file has, which can be fewer than the table's columns;
    ``text_length`` is in characters.  ``target`` defaults to a new folder below the shared work folder, and
    holds the tables under the names that the jobs read.
    """
    target = target or fresh_folder(spark, "delivery")
    reports = []
    for name, read in CSV_READERS.items():
        path = f"{source.rstrip('/')}/{name}.csv"
        write_parquet(read(spark, path, TABLE_SCHEMAS[name]), table_path(target, name))
        header = spark.read.option("header", True).option("sep", SEPARATORS.get(name, ",")).csv(path).columns
        loaded = spark.read.parquet(table_path(target, name)).withColumn(FILE_NAME, F.lit(f"{name}.csv"))
        reports.append(describe_files(loaded, name).withColumn("fields", F.lit(len(header))))
    name = "weather_daily"
    maps = read_json_maps(spark, f"{source.rstrip('/')}/{name}")
    write_parquet(bind_fields(maps, TABLE_SCHEMAS[name]), table_path(target, name))
    fields = maps.select(FILE_NAME, F.explode(F.map_keys("record")).alias("field")).groupBy(FILE_NAME).agg(
        F.count_distinct("field").cast("int").alias("fields"))
    reports.append(describe_files(spark.read.parquet(table_path(target, name)), name).join(fields, FILE_NAME, "left").fillna(0, ["fields"]))
    return reduce(DataFrame.unionByName, reports).select("table_name", FILE_NAME, "rows", "fields", "null_values", "text_length")
