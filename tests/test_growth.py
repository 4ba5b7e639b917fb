"""Work that must not grow faster than the deliveries: seen from the plans and from the number of batches."""

import os
from datetime import date

from pyspark.sql import functions as F

from panelcast import preset
from panelcast.functions.dates import parse_date
from panelcast.plans import cleaning
from panelcast.sources.tables import CASE_SCHEMA, WEATHER_SCHEMA


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_station_fill_reads_the_readings_once(spark):
    raw = spark.createDataFrame([], WEATHER_SCHEMA)
    assert "Join" not in plan(cleaning.fill_weather(raw))


def test_day_totals_deal_rows_by_region_and_day(spark):
    raw = spark.createDataFrame([], CASE_SCHEMA).union(spark.range(3).select(*[F.lit(None).cast(f.dataType) for f in CASE_SCHEMA]))
    assert "RepartitionByExpression [provincia_iso" in plan(cleaning.clean_cases(raw, raw))


def test_case_rows_are_compared_as_one_value(spark, tmp_path):
    rows = [("A", "H", "0-9", "2020-01-01", 1, 0, 0, 0), ("A", "H", "0-9", "2020-01-01", 1, None, 0, 0), ("A", None, "0-9", "2020-01-01", 1, 0, 0, 0),
            (None, "H", "0-9", None, 1, 0, 0, 0)]
    spark.createDataFrame(rows * 2, CASE_SCHEMA).write.parquet(str(tmp_path / "cases"))
    cases = spark.read.parquet(str(tmp_path / "cases"))
    distinct = cleaning.distinct_cases(cases, cases)
    keys = plan(distinct).split("Aggregate [")[1].split("]")[0]
    assert keys.count(",") == 2
    assert distinct.columns == preset.CASE_COLUMNS and sorted(map(str, map(tuple, distinct.collect()))) == sorted(map(str, rows))


def test_codes_and_days_are_cleaned_after_adding_up(spark, tmp_path):
    spark.createDataFrame([(" a", "H", "0-9", "2020-01-01", 2, 0, 0, 0), ("A", "H", "0-9", "2020-01-01", 3, 0, 0, 0),
                           ("A", "M", "0-9", "2020-01-01", None, 0, 0, 0)] * 2, CASE_SCHEMA).write.parquet(str(tmp_path / "cases"))
    days = spark.createDataFrame([("A", date(2020, 1, 1))], "provincia_iso string, fecha date")
    joined = cleaning.weather_case_days(cleaning.distinct_cases(spark.read.parquet(str(tmp_path / "cases"))), days)
    assert "upper(" not in plan(joined).split("RepartitionByExpression")[1].split("LogicalRDD")[0]
    assert [(r.num_casos, r.case_rows) for r in joined.collect()] == [(5, 3)]


def test_plain_days_are_cast_and_mean_the_same(spark):
    texts = ["2020-01-01", "2020-02-30", "2020-1-01", "2020-01-1 ", "2020-01-1T", " 2020-1-01", "0000-01-01", "0001-01-01", "+202-01-01", "", None]
    days = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_date("t", strict=False).alias("got"), F.try_to_date("t", "yyyy-MM-dd").alias("want"))
    assert "try_cast" in plan(days).lower() or "cast(t" in plan(days).lower()
    assert days.where("NOT got <=> want").count() == 0
