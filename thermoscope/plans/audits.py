"""Validation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoscope.operators import agreement, quality
from thermoscope.plans.inputs import Inputs


def readings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.readings_quality_report(Inputs.of(spark, data_dir).raw_readings)


def grid_cell_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.grid_cell_coverage(Inputs.of(spark, data_dir).daily)


def city_data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    day_stats = inp.for_cities(quality.daily_stats(inp.set_daily))
    return quality.city_data_coverage(inp.cities, inp.cells, day_stats)


def country_data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.country_data_coverage(Inputs.of(spark, data_dir).monthly)


def source_agreement(spark: SparkSession, data_dir: str, half_width: float = 0.3) -> DataFrame:
    """The coarse map product against the fine grid, per coarse cell and year."""
    coarse = Inputs(spark, data_dir, grid="slabs").daily
    return agreement.source_agreement(coarse, Inputs.of(spark, data_dir).daily, half_width)
