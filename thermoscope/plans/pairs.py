"""The two-city page for many pairs at once.

``pairs`` is a list of ``(label_a, label_b)`` or a two-column DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.operators import compare, indicators, series
from thermoscope.plans.ingest import new_folder
from thermoscope.plans.inputs import Inputs


def city_yearly(city_daily: DataFrame, threshold: float = 30.0, window: int = 5) -> DataFrame:
    """``(label, year, temp_c, n_days, smooth)`` from one yearly aggregate."""
    per_year = series.fill_years(
        series.yearly(city_daily, series.LABEL, temp_c=F.avg(F.col("temp_c")),
                      n_days=series.count_above(threshold)),
        series.LABEL, {"n_days": 0})
    smooth = indicators.smoothed_hot_days(per_year.select("label", "year", "n_days"), window)
    return per_year.join(smooth.select("label", "year", "smooth"), ["label", "year"])


def city_pair_comparison(spark: SparkSession, data_dir: str, pairs, threshold: float = 30.0,
                         year: int = 2003, out_dir: str | None = None) -> DataFrame:
    """Yearly means and hot-day counts of both cities of each pair. The page's monthly and
    daily tables are written beside it, without ``out_dir`` to a new folder below the
    checkpoint folder."""
    out = out_dir or new_folder(spark)
    run_pair_page(spark, data_dir, out, pairs, threshold, year)
    return spark.read.parquet(f"{out}/city_pair_comparison")


def compare_annual(spark: SparkSession, data_dir: str, pairs) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    return compare.compare_annual(inp.city_annual, compare.as_pairs(spark, pairs))


def compare_monthly(spark: SparkSession, data_dir: str, pairs) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    climatology = inp.for_cities(series.monthly_climatology(inp.set_daily))
    return compare.compare_monthly(climatology, compare.as_pairs(spark, pairs))


def compare_hot_days(spark: SparkSession, data_dir: str, pairs,
                     threshold: float = 30.0) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    smoothed = inp.for_cities(
        indicators.smoothed_hot_days(series.hot_days(inp.set_daily, threshold)))
    return compare.compare_hot_days(smoothed, compare.as_pairs(spark, pairs))


def compare_daily(spark: SparkSession, data_dir: str, pairs, year: int = 2003) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    zoom = inp.for_cities(series.daily_zoom(inp.set_daily, year))
    return compare.compare_daily(zoom, compare.as_pairs(spark, pairs), year)


def run_pair_page(spark: SparkSession, data_dir: str, out_dir: str, pairs,
                  threshold: float = 30.0, year: int = 2003) -> None:
    """Job: write the yearly, monthly and daily comparison tables."""
    inp = Inputs.of(spark, data_dir)
    p = compare.as_pairs(spark, pairs)
    compare.pair_yearly(inp.for_cities(city_yearly(inp.set_daily, threshold)), p) \
        .write.mode("overwrite").parquet(f"{out_dir}/city_pair_comparison")
    climatology = inp.for_cities(series.monthly_climatology(inp.set_daily))
    compare.compare_monthly(climatology, p).write.mode("overwrite") \
        .parquet(f"{out_dir}/compare_monthly")
    zoom = inp.for_cities(series.daily_zoom(inp.set_daily, year))
    compare.compare_daily(zoom, p, year).write.mode("overwrite") \
        .parquet(f"{out_dir}/compare_daily")
