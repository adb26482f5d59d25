"""Side-by-side comparisons of two cities, for many pairs in one plan.

A pairs table ``(label_a, label_b)`` is joined to a per-city series once per
side; the two sides are then aligned on the time key with a full outer join,
so a side lacking a time key (or a city lacking data) shows NULL. Copying a
city's series to every pair naming it goes through the salted expansion, so
a city named by very many pairs stays balanced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from thermoscope.functions.calendar import month_short_name_fr
from thermoscope.operators.fanout import expand_to_members
from thermoscope.operators.series import daily_zoom

PAIR_SCHEMA = StructType([StructField("label_a", StringType()),
                          StructField("label_b", StringType())])
SELECTION_SCHEMA = StructType([StructField("label", StringType()),
                               StructField("region", StringType())])


def as_pairs(spark: SparkSession, pairs) -> DataFrame:
    """Distinct ``(label_a, label_b)`` from a list of tuples or a DataFrame."""
    if isinstance(pairs, DataFrame):
        df = pairs.select(F.col(pairs.columns[0]).alias("label_a"),
                          F.col(pairs.columns[1]).alias("label_b"))
    else:
        df = spark.createDataFrame([tuple(p) for p in pairs], PAIR_SCHEMA)
    return df.where(F.col("label_a").isNotNull() & F.col("label_b").isNotNull()).distinct()


def _side(series: DataFrame, pairs: DataFrame, side: str, time_keys: Sequence[str],
          values: dict[str, str]) -> DataFrame:
    members = pairs.select(F.col(f"label_{side}").alias("label"), "label_a", "label_b")
    joined = expand_to_members(series, members, ["label"])
    return joined.select("label_a", "label_b", *time_keys,
                         *[F.col(src).alias(dst) for src, dst in values.items()])


def pair_series(series: DataFrame, pairs: DataFrame, time_keys: Sequence[str],
                value_cols: Sequence[str], how: str = "full") -> DataFrame:
    """Align a per-label series for both sides of each pair.

    ``series`` is ``(label, <time_keys>, <value_cols>)``; value ``v`` becomes
    ``v_a`` and ``v_b``. ``how='full'`` keeps time keys present on either
    side, ``'inner'`` only those present on both.
    """
    keys = ["label_a", "label_b", *time_keys]
    a = _side(series, pairs, "a", time_keys, {v: f"{v}_a" for v in value_cols})
    b = _side(series, pairs, "b", time_keys, {v: f"{v}_b" for v in value_cols})
    return a.join(b, keys, how).select(
        *keys, *[f"{v}_a" for v in value_cols], *[f"{v}_b" for v in value_cols])


def compare_annual(annual: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(label_a, label_b, year, temp_a, temp_b)``."""
    s = pair_series(annual.withColumnRenamed("temp_c", "temp"), pairs, ["year"], ["temp"])
    return s.select("label_a", "label_b", "year", "temp_a", "temp_b")


def compare_monthly(climatology: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(label_a, label_b, month, month_name, temp_a, temp_b)`` from each
    city's monthly profile over all years ``(label, month, temp_c)`` (see
    ``series.monthly_climatology``), with the month's short French name."""
    s = pair_series(climatology.withColumnRenamed("temp_c", "temp"), pairs, ["month"], ["temp"])
    return s.select("label_a", "label_b", "month",
                    month_short_name_fr(F.col("month")).alias("month_name"),
                    "temp_a", "temp_b")


def compare_hot_days(smoothed: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(label_a, label_b, year, hot_a, hot_b, smooth_a, smooth_b)``."""
    s = pair_series(smoothed.withColumnRenamed("n_days", "hot"), pairs, ["year"],
                    ["hot", "smooth"])
    return s.select("label_a", "label_b", "year", "hot_a", "hot_b", "smooth_a", "smooth_b")


def compare_daily(daily: DataFrame, pairs: DataFrame, year: int = 2003) -> DataFrame:
    """``(label_a, label_b, obs_date, temp_a, temp_b)``: dates of ``year`` on
    which both cities have a row (so nothing when one lacks the year)."""
    zoom = daily_zoom(daily, year).withColumnRenamed("temp_c", "temp")
    s = pair_series(zoom, pairs, ["obs_date"], ["temp"], how="inner")
    return s.select("label_a", "label_b", "obs_date", "temp_a", "temp_b")


def pair_yearly(city_yearly: DataFrame, pairs: DataFrame) -> DataFrame:
    """The two-city page's yearly table: ``(label_a, label_b, year, temp_a,
    temp_b, hot_a, hot_b, smooth_a, smooth_b)`` from a per-city table
    ``(label, year, temp_c, n_days, smooth)``."""
    s = pair_series(city_yearly.withColumnRenamed("temp_c", "temp")
                    .withColumnRenamed("n_days", "hot"),
                    pairs, ["year"], ["temp", "hot", "smooth"])
    return s.select("label_a", "label_b", "year", "temp_a", "temp_b",
                    "hot_a", "hot_b", "smooth_a", "smooth_b")


def as_selection(spark: SparkSession, selection) -> DataFrame:
    """Distinct ``(label, region)``; region NULL means all regions."""
    if isinstance(selection, DataFrame):
        df = selection.select(F.col(selection.columns[0]).alias("label"),
                              F.col(selection.columns[1]).alias("region"))
    else:
        df = spark.createDataFrame([tuple(s) for s in selection], SELECTION_SCHEMA)
    return df.where(F.col("label").isNotNull()).distinct()


def city_vs_region(city_annual: DataFrame, region_annual: DataFrame,
                   selection: DataFrame) -> DataFrame:
    """``(label, region, year, city_c, region_c)`` for each selected
    ``(label, region)`` and each year of the label's annual series. The
    region is the selection's; NULL selects the all-regions series."""
    left = expand_to_members(city_annual, selection, ["label"])
    right = region_annual.select(F.col("region").alias("_r"), F.col("year").alias("_y"),
                                 F.col("temp_c").alias("region_c"))
    cond = left["region"].eqNullSafe(right["_r"]) & (left["year"] == right["_y"])
    return left.join(right, cond, "left").select(
        "label", "region", "year", F.col("temp_c").alias("city_c"), "region_c")
