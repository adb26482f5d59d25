"""The country page. ``countries`` is None (every country), a list of exact
names or a one-column DataFrame; years are inclusive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoscope.operators import catalog
from thermoscope.operators import countries as ops
from thermoscope.plans.ingest import new_folder
from thermoscope.plans.inputs import Inputs
from thermoscope.schemas import COUNTRY_MONTHLY
from thermoscope.sources.countries import run_country_ingest

START, END = ops.DEFAULT_PERIOD


def list_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.list_countries(Inputs.of(spark, data_dir).monthly)


def filter_country_period(spark: SparkSession, data_dir: str, countries=None,
                          start: int = START, end: int = END) -> DataFrame:
    return ops.filter_country_period(Inputs.of(spark, data_dir).monthly, countries, start, end)


def country_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.country_annual(Inputs.of(spark, data_dir).monthly)


def country_comparison(spark: SparkSession, data_dir: str, countries=None, start: int = START,
                       end: int = END, out_dir: str | None = None) -> DataFrame:
    """Yearly means of the selected countries within the period. Their KPI row is written
    beside it, without ``out_dir`` to a new folder below the checkpoint folder."""
    out = out_dir or new_folder(spark)
    run_country_page(spark, data_dir, out, countries, start, end)
    return spark.read.parquet(f"{out}/country_comparison")


def country_period_mean(spark: SparkSession, data_dir: str, countries=None,
                        start: int = START, end: int = END) -> DataFrame:
    return ops.country_period_mean(Inputs.of(spark, data_dir).monthly, countries, start, end)


def country_trend(spark: SparkSession, data_dir: str, countries=None,
                  start: int = START, end: int = END) -> DataFrame:
    return ops.country_trend(Inputs.of(spark, data_dir).monthly, countries, start, end)


def country_extremes(spark: SparkSession, data_dir: str, countries=None,
                     start: int = START, end: int = END) -> DataFrame:
    return ops.country_extremes(Inputs.of(spark, data_dir).monthly, countries, start, end)


def country_kpis(spark: SparkSession, data_dir: str, countries=None,
                 start: int = START, end: int = END) -> DataFrame:
    return ops.country_kpis(Inputs.of(spark, data_dir).monthly, countries, start, end)


def _write_page(monthly: DataFrame, out_dir: str, countries, start: int, end: int) -> None:
    ops.country_annual(ops.filter_country_period(monthly, countries, start, end)) \
        .write.mode("overwrite").parquet(f"{out_dir}/country_comparison")
    ops.country_kpis(monthly, countries, start, end).write.mode("overwrite") \
        .parquet(f"{out_dir}/country_kpis")


def run_country_page(spark: SparkSession, data_dir: str, out_dir: str, countries=None,
                     start: int = START, end: int = END) -> None:
    """Job: write the yearly table and the KPI row for one selection."""
    _write_page(Inputs.of(spark, data_dir).monthly, out_dir, countries, start, end)


def country_page_from_csv(spark: SparkSession, csv_path: str, countries=None, start: int = START,
                          end: int = END, out_dir: str | None = None) -> DataFrame:
    """The country page of a CSV file: its monthly series (with a quarantine of rows
    without a valid date), yearly table and KPI row are written, and the yearly
    table is returned. Without ``out_dir`` they go to a new folder below the checkpoint folder."""
    out = out_dir or new_folder(spark)
    run_country_ingest(spark, csv_path, out, "csv")
    _write_page(spark.read.schema(COUNTRY_MONTHLY).parquet(f"{out}/country_monthly"), out, countries, start, end)
    return spark.read.parquet(f"{out}/country_comparison")
