"""Second stage: project population per month and build the monthly incidence panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import preset
from ..functions.dates import month_text
from ..functions.growth import annual_growth_rate, incidence_rate, periodic_rate, project_growth
from ..functions.numbers import parse_grouped_int
from ..functions.text import normalize_text, strip_code_prefix
from ..operators.aggregates import endpoint_values, monthly_panel


def census_regions(census: DataFrame, aliases: DataFrame) -> DataFrame:
    """Census rows as (provincia, anio, total) in the names the weather uses.

    Prefix removed, upper-cased, outer white space stripped, then renamed
    through the alias table where a census name has an alias (exact match).
    Years before the first usable census year are dropped.
    """
    named = census.filter(F.col("anio") >= preset.CENSUS_MIN_YEAR).select(
        normalize_text(strip_code_prefix("provincias")).alias("census_name"),
        F.col("anio").cast("int").alias("anio"),
        parse_grouped_int("total").alias("total"),
    )
    return (named.join(aliases, ["census_name"], "left")
            .select(F.coalesce("weather_name", "census_name").alias("provincia"), "anio", "total"))


def region_growth_rates(census: DataFrame, aliases: DataFrame,
                        base_year: int = preset.BASE_YEAR, end_year: int = preset.END_YEAR) -> DataFrame:
    """Per census region: population in the base and end years and geometric growth rates."""
    ends = endpoint_values(census_regions(census, aliases), "provincia", "anio", "total",
                           base_year, end_year, names=(f"pop_{base_year}", f"pop_{end_year}"))
    annual = annual_growth_rate(f"pop_{base_year}", f"pop_{end_year}", end_year - base_year)
    return (ends.withColumn("annual_rate", annual)
            .withColumn("monthly_rate", periodic_rate("annual_rate", 12)))


def monthly_population(census: DataFrame, aliases: DataFrame,
                       first: str = preset.PANEL_FIRST_MONTH, last: str = preset.PANEL_LAST_MONTH,
                       base_year: int = preset.BASE_YEAR, end_year: int = preset.END_YEAR) -> DataFrame:
    """Population of each census region in every month from ``first`` to ``last``.

    For month m (1-12) of year Y: ``round(P[Y-1] * (1 + g) ** m)`` with the
    monthly rate ``g`` from the growth between the base and end years; the
    base resets every January.  Null where a needed year is missing.
    """
    regions = census_regions(census, aliases)
    rates = region_growth_rates(census, aliases, base_year, end_year).select("provincia", "monthly_rate")
    prior = (regions.groupBy("provincia", "anio").agg(F.max("total").alias("prior_total"))
             .withColumn("year", F.col("anio") + F.lit(1)).drop("anio"))
    grid = rates.withColumn("month", F.explode(F.sequence(
        F.to_date(F.lit(first)), F.to_date(F.lit(last)), F.expr("interval 1 month"))))
    out = (grid.withColumn("year", F.year("month"))
           .join(prior, ["provincia", "year"], "left"))
    population = project_growth("prior_total", "monthly_rate", F.month("month"))
    return out.select(
        "provincia", "month", population.alias("population"),
        F.when(population.isNotNull(), F.col("monthly_rate")).alias("monthly_rate"),
    )


def monthly_measures(weather_cases: DataFrame, means: list[str], weighted: bool = True) -> DataFrame:
    """Per region and month: total cases and means of the weather measures.

    ``weather_cases`` is either the daily table (every row counts once) or
    readings joined to (code, day) case totals with their ``case_rows``
    weight; both give the same result.
    """
    return monthly_panel(weather_cases, "provincia", "fecha", ["num_casos"], means,
                         weight="case_rows" if weighted else None)


def incidence_panel(measures: DataFrame, population: DataFrame, means: list[str] = preset.PANEL_MEANS) -> DataFrame:
    """Join monthly measures to the projected population and compute the rate.

    Regions without census rows vanish (inner join); a null population
    gives a null rate.  ``fecha`` is the month as ``yyyy-MM`` text.
    """
    joined = measures.join(population.select("provincia", "month", "population"),
                           ["provincia", "month"], "inner")
    return joined.select(
        month_text("month").alias("fecha"), "provincia", *means,
        incidence_rate("num_casos", "population", preset.PER_PEOPLE).alias(preset.RATE),
    )


def panel_month(col: str = "fecha"):
    """The panel's ``yyyy-MM`` text back to a month-start date."""
    return F.to_date(F.col(col), "yyyy-MM")

