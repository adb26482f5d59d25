"""Regional series and the all-regions series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.operators import compare, regions, spatial
from thermoscope.plans.inputs import Inputs
from thermoscope.staging import stage
from thermoscope.plans.local import region_annual_from


def region_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    return spatial.region_cells(inp.daily, inp.weights)


def region_daily(spark: SparkSession, data_dir: str, renormalize: bool = False) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    return spatial.region_daily(inp.daily, inp.weights, renormalize)


def domain_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.domain_daily(Inputs.of(spark, data_dir).daily)


def domain_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions.domain_annual(Inputs.of(spark, data_dir).daily)


def region_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_annual_from(Inputs.of(spark, data_dir))


def region_warming_stripes(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions.region_warming_stripes(region_annual(spark, data_dir))


def region_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions.region_kpis(region_annual(spark, data_dir))


def unmasked_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    return regions.unmasked_regions(inp.cities, spatial.masked_regions(inp.daily, inp.weights))


def city_vs_region(spark: SparkSession, data_dir: str, selection=None) -> DataFrame:
    """City and regional annual means side by side. ``selection`` is a list
    or DataFrame of ``(label, region)``; by default each label is compared
    with the region of its first gazetteer row and with all regions (NULL),
    the page's two views."""
    inp = Inputs.of(spark, data_dir)
    if selection is None:
        home = inp.cities.groupBy("label").agg(F.min_by("region", "row_id").alias("region"))
        sel = home.unionByName(home.select("label", F.lit(None).cast("string").alias("region")))
    else:
        sel = compare.as_selection(spark, selection)
    ra = stage(region_annual_from(inp))
    return compare.city_vs_region(inp.city_annual, ra, sel)
