"""First stage: clean the case extracts and the station readings, and join them by day.

``clean_cases``   two raw extracts -> one typed table of daily counts.
``clean_weather`` raw station readings -> gap-filled typed readings.
``code_weather``  readings -> readings with the region code of their region.
``build_daily``   cases joined to that day's coded weather (the stored daily table).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import preset
from ..functions.dates import parse_date
from ..functions.numbers import parse_decimal_comma
from ..functions.text import extract_hour, normalize_text, replace_values
from ..operators.aggregates import column_modes
from ..operators.fill import fill_gaps
from ..operators.relational import join_lookup, union_distinct

# Two different readings of one station and day are taken in the order of
# their content, so the fill never depends on how rows arrive.  The whole
# order is the day, then the readings as text, missing ones first.  The unkeyed
# fill needs it as one string: the readings joined by \x02 with \x01 standing
# for a missing reading (both sort below any real character, so the string
# orders field by field).
NULL_MARK, SEPARATOR = "\x01", "\x02"
ROWS_PER_PART = 250_000


def tiebreak_key(cols=tuple(preset.WEATHER_FILL_COLUMNS)):
    return F.concat_ws(SEPARATOR, *[F.coalesce(F.col(c).cast("string"), F.lit(NULL_MARK)) for c in cols])


def distinct_cases(cases: DataFrame, *more: DataFrame) -> DataFrame:
    """Stack the extracts and keep one copy of identical raw rows.

    Deduplication runs on the raw text, before case and space are
    normalised, so rows that become equal only afterwards are both kept.
    Rows are dealt by region and day, so that daily totals need no second
    shuffle of the rows.  The number of parts grows with the rows, so that a
    task can always compare its part in memory.
    """
    parts = sum(table.count() for table in (cases, *more)) // ROWS_PER_PART + 1
    return union_distinct(cases, *more, deal_by=[parts, "provincia_iso", "fecha"])


def region_code(col: str = "provincia_iso") -> Column:
    return replace_values(normalize_text(col), {preset.UNKNOWN_REGION_CODE: preset.REGION_CODE_NA})


def clean_cases(cases: DataFrame, *more: DataFrame) -> DataFrame:
    """Stack the extracts, keep one copy of identical raw rows, then clean."""
    return clean_case_rows(distinct_cases(cases, *more))


def case_fields() -> dict[str, Column]:
    """How each text field of a raw case row is cleaned, from that field alone."""
    return {"provincia_iso": region_code(), "sexo": normalize_text("sexo"), "grupo_edad": normalize_text("grupo_edad"),
            "fecha": parse_date("fecha")}


def clean_case_rows(distinct: DataFrame) -> DataFrame:
    """Clean the fields of distinct raw rows."""
    fields = case_fields()
    return distinct.select(*[fields.get(c, F.col(c)).alias(c) for c in preset.CASE_COLUMNS])


def fill_weather(raw: DataFrame, keyed: bool = True) -> DataFrame:
    """Fill reading gaps of the raw text, forward then backward.

    ``keyed``: per station (``indicativo``) in day order, in one pass over the
    station's readings.  Otherwise one sequence over all rows ordered by source
    file then day, so a station's leading gap takes the previous file's
    last reading; buckets are file-months.
    """
    cols = list(preset.WEATHER_FILL_COLUMNS)
    if keyed:
        return fill_gaps(raw, cols, keys=["indicativo"], order_by=["fecha", *[F.col(c).cast("string") for c in cols]])
    rows = raw.withColumn("_order", F.concat_ws(SEPARATOR, "file_name", "fecha", tiebreak_key()))
    return fill_gaps(rows, cols, keys=[], order_by=["_order"],
                     bucket=F.concat_ws(SEPARATOR, "file_name", F.substring("fecha", 1, 7))).drop("_order")


def parse_weather(filled: DataFrame, strict: bool = False) -> DataFrame:
    """Type the filled readings: trace rain, decimal commas, hours, dates."""
    prec = replace_values("prec", {preset.TRACE_RAIN: preset.TRACE_RAIN_VALUE})
    typed = {}
    for c in preset.WEATHER_DECIMAL_COLUMNS:
        typed[c] = parse_decimal_comma(prec if c == "prec" else F.col(c), strict)
    for c in preset.WEATHER_INTEGER_COLUMNS:
        typed[c] = F.col(c).cast("double")
    for c in preset.WEATHER_HOUR_COLUMNS:
        typed[c] = extract_hour(c)
    typed["fecha"] = parse_date("fecha")
    return filled.withColumns(typed)


def repair_gust_hours(weather: DataFrame, col: str = "hora_racha", by: str = "provincia",
                      invalid=tuple(preset.INVALID_GUST_HOURS)) -> DataFrame:
    """Replace impossible hours by the most frequent valid hour of the same region.

    The mode table has one row per region; the join is left to adaptive
    execution, which broadcasts it when it is small.
    """
    modes = column_modes(weather, col, by=[by], exclude=list(invalid), mode_name="_mode")
    return (weather.join(modes, [by], "left")
            .withColumn(col, F.when(F.col(col).isin(list(invalid)), F.col("_mode")).otherwise(F.col(col)))
            .drop("_mode"))


def clean_weather(raw: DataFrame, keyed_fill: bool = True, strict: bool = False, materialize=None) -> DataFrame:
    """Raw readings -> filled, typed readings with repaired gust hours (same row count).

    The gust-hour repair reads the filled readings twice (for the modes and
    for the rows); ``materialize`` (e.g. ``session.stable``) stores them once
    so the fill is not computed twice.
    """
    typed = parse_weather(fill_weather(raw, keyed_fill), strict).select(*preset.CLEAN_WEATHER_COLUMNS)
    if materialize is not None:
        typed = materialize(typed)
    return repair_gust_hours(typed).select(*preset.CLEAN_WEATHER_COLUMNS)


def count_unparseable(raw: DataFrame, keyed_fill: bool = True) -> DataFrame:
    """Per measure, how many non-empty values are not numbers (set to null when cleaning)."""
    filled = fill_weather(raw, keyed_fill)
    prec = replace_values("prec", {preset.TRACE_RAIN: preset.TRACE_RAIN_VALUE})
    aggs = []
    for c in preset.WEATHER_DECIMAL_COLUMNS:
        src = prec if c == "prec" else F.col(c)
        aggs.append(F.count(F.when(src.isNotNull() & parse_decimal_comma(src).isNull(), 1)).alias(c))
    return filled.agg(*aggs)


def code_weather(weather: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach the region code; readings of regions without a code vanish."""
    return join_lookup(weather, codes.select("provincia", "provincia_iso"), "provincia", "inner")


DAILY_COLUMNS = preset.CASE_COLUMNS + [c for c in preset.CLEAN_WEATHER_COLUMNS if c != "fecha"]


def build_daily(cases: DataFrame, coded_weather: DataFrame) -> DataFrame:
    """Every pair of a case row and a coded reading of the same day and code.

    Repeats on either side multiply.  A hot region spreads over its days;
    a hot (day, code) pair is split by adaptive skew-join handling.
    """
    return cases.join(coded_weather, ["fecha", "provincia_iso"], "inner").select(*DAILY_COLUMNS)


def case_day_totals(distinct: DataFrame) -> DataFrame:
    """Cases per cleaned (code, day) of distinct raw rows: their sum (nulls skipped) and how many rows they were.

    This collapses a hot region before any join: one row per region-day
    whatever the number of lines delivered.  Codes and days are cleaned once
    for each pair that was delivered, not for every row.
    """
    delivered = distinct.groupBy("provincia_iso", "fecha").agg(
        F.sum("num_casos").alias("num_casos"), F.count(F.lit(1)).alias("case_rows"))
    # Spark moves later filters on the cleaned keys below a plain projection, down to the single rows; not below ``inline``.
    cleaned = delivered.select(F.inline(F.array(F.struct(
        region_code().alias("provincia_iso"), parse_date("fecha").alias("fecha"), "num_casos", "case_rows"))))
    return cleaned.groupBy("provincia_iso", "fecha").agg(
        F.sum("num_casos").alias("num_casos"), F.sum("case_rows").alias("case_rows"))


def weather_case_days(distinct: DataFrame, coded_weather: DataFrame) -> DataFrame:
    """Coded readings joined to the (code, day) totals of distinct raw case rows.

    One row per reading that has cases, weighted by ``case_rows``; rolling
    it up gives the same sums and means as rolling up ``build_daily``.
    """
    return coded_weather.join(case_day_totals(distinct), ["fecha", "provincia_iso"], "inner")
