"""Raw tables of one data folder and the derived tables every report starts from.

``Inputs(spark, folder)`` reads each raw table once with its declared
schema and builds the shared derived plans (clean cases, clean weather,
coded weather, the monthly panel) lazily, so reports that need the same
intermediate table reuse one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .. import preset
from ..plans import cleaning, panel
from ..session import input_state, stable
from ..sources.tables import read_raw


_PANELS: dict = {}


class Inputs:
    """Raw tables of ``folder`` and the tables derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @staticmethod
    def use_panel(spark: SparkSession, folder: str, panel_df: DataFrame) -> None:
        """Serve an already materialised panel (e.g. a stored stage output) for ``folder``."""
        _PANELS[(spark.sparkContext.applicationId, folder)] = panel_df

    def stored_panel(self) -> DataFrame | None:
        """The panel given to ``use_panel``."""
        return _PANELS.get((self.spark.sparkContext.applicationId, self.folder))

    def state(self) -> tuple:
        """State of the files that reports on the panel are computed from: the stored panel's, else the raw tables'."""
        stored = self.stored_panel()
        return input_state(stored) if stored is not None else input_state(
            self.case_counts, self.cases_over_60, self.weather_daily, self.region_codes, self.census_population, self.region_aliases)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    # -- raw tables -----------------------------------------------------
    @cached_property
    def case_counts(self) -> DataFrame:
        return self.raw("case_counts")

    @cached_property
    def cases_over_60(self) -> DataFrame:
        return self.raw("cases_over_60")

    @cached_property
    def weather_daily(self) -> DataFrame:
        return self.raw("weather_daily")

    @cached_property
    def region_codes(self) -> DataFrame:
        return self.raw("region_codes")

    @cached_property
    def census_population(self) -> DataFrame:
        return self.raw("census_population")

    @cached_property
    def region_aliases(self) -> DataFrame:
        return self.raw("region_aliases")

    # -- first stage ----------------------------------------------------
    @cached_property
    def distinct_cases(self) -> DataFrame:
        return cleaning.distinct_cases(self.case_counts, self.cases_over_60)

    @cached_property
    def clean_cases(self) -> DataFrame:
        return cleaning.clean_case_rows(self.distinct_cases)

    @cached_property
    def clean_weather(self) -> DataFrame:
        """The cleaned readings with every column, computed once for the reports that show them."""
        return cleaning.clean_weather(self.weather_daily, keyed_fill=True, materialize=stable)

    @cached_property
    def lazy_weather(self) -> DataFrame:
        """The cleaned readings as a plain plan, for tables built from them.

        Catalyst then prunes the columns a report does not use (and the
        gust-hour repair when no hour column is used) through the fill.
        """
        return cleaning.clean_weather(self.weather_daily, keyed_fill=True)

    @cached_property
    def coded_weather(self) -> DataFrame:
        return cleaning.code_weather(self.lazy_weather, self.region_codes)

    @cached_property
    def daily(self) -> DataFrame:
        return cleaning.build_daily(self.clean_cases, self.coded_weather)

    @cached_property
    def weather_case_days(self) -> DataFrame:
        """Readings with their (code, day) case totals: the daily table, aggregated first."""
        return cleaning.weather_case_days(self.distinct_cases, self.coded_weather)

    # -- second stage ---------------------------------------------------
    @cached_property
    def population(self) -> DataFrame:
        return panel.monthly_population(self.census_population, self.region_aliases)

    def measures(self, means=tuple(preset.PANEL_MEANS)) -> DataFrame:
        return panel.monthly_measures(self.weather_case_days, list(means), weighted=True)

    @cached_property
    def panel(self) -> DataFrame:
        return panel.incidence_panel(self.measures(), self.population)

    @cached_property
    def stable_panel(self) -> DataFrame:
        """The panel written once to the checkpoint folder, for jobs that read it many times."""
        stored = self.stored_panel()
        return stored if stored is not None else stable(self.panel)

    def panel_extended(self) -> DataFrame:
        means = preset.PANEL_MEANS + preset.PANEL_EXTRA_MEANS
        out = panel.incidence_panel(self.measures(means), self.population, means)
        return out.select(*preset.PANEL_COLUMNS, *preset.PANEL_EXTRA_MEANS)
