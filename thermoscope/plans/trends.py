"""Jobs on how the climate changed, where cities stand, and which figures were restated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoscope.operators import areas, indicators, series, trends
from thermoscope.plans.inputs import Inputs
from thermoscope.plans.local import kpis_from
from thermoscope.sources import grid
from thermoscope.staging import stage


def warming_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's robust warming per decade, and whether it is more than chance."""
    inp = Inputs.of(spark, data_dir)
    return inp.for_cities(trends.warming_significance(inp.set_annual))


def climate_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year in which each city's climate shifted most clearly."""
    inp = Inputs.of(spark, data_dir)
    return inp.for_cities(trends.climate_breaks(inp.set_annual))


def return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's daily heat expected once in 20 and in 50 years, past and recent."""
    inp = Inputs.of(spark, data_dir)
    return inp.for_cities(trends.return_levels(inp.set_daily))


def heatwave_areas(spark: SparkSession, data_dir: str, threshold: float = 30.0, step: float = 0.1) -> DataFrame:
    """Heatwaves as connected areas of the daily grid."""
    return areas.heatwave_areas(Inputs.of(spark, data_dir).daily, threshold, step)


def region_city_ranking(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """Where each city stands among the cities of its region: warmth, warming and hot days.

    Equal cities share a rank. A city that is too short on record to have a warming has no
    rank in it. The region is that of the city's first row in the gazetteer."""
    inp = Inputs.of(spark, data_dir)
    recent = indicators.recent_hot_days(series.hot_days(inp.set_daily, threshold)).select("label", "n_days")
    kpis = kpis_from(inp.set_daily, inp.set_annual).select("label", "mean_c", "delta_c").join(recent, "label", "left")
    home = inp.cities.groupBy("label").agg(F.min_by("region", "row_id").alias("region"))

    def rank(value: Column) -> Column:
        return F.when(value.isNotNull(), F.rank().over(Window.partitionBy("region").orderBy(value.desc_nulls_last())))

    sizes = F.count("*").over(Window.partitionBy("region"))
    return (inp.for_cities(kpis).join(home, "label").withColumn("hot_days", F.coalesce("n_days", F.lit(0)).cast("int"))
            .select("label", "region", sizes.alias("n_cities"), "mean_c", "delta_c", "hot_days",
                    rank(F.round("mean_c", 6)).alias("mean_rank"), rank(F.round("delta_c", 6)).alias("delta_rank"),
                    rank(F.col("hot_days")).alias("hot_rank")))


def restated_figures(spark: SparkSession, data_dir: str, published_at: dt.datetime = dt.datetime(2025, 1, 1),
                     threshold: float = 30.0) -> DataFrame:
    """Yearly means and hot-day counts of each city as known when published and as known now.

    ``restated`` tells which published ones differ: means by what the page shows (one
    decimal), counts at all. Both sides choose their own cells, in the unit of all readings."""
    raw = Inputs.of(spark, data_dir).raw_readings
    unit = "K" if grid.detect_kelvin(grid.conform_readings(raw)) else "C"

    def figures(readings: DataFrame, name: str) -> DataFrame:
        inp = Inputs(spark, data_dir, unit)
        inp.daily = stage(grid.grid_ingest(readings, unit))
        per_set = series.fill_years(series.yearly(inp.set_daily, temp_c=F.avg("temp_c"), hot=series.count_above(threshold)),
                                    series.LABEL, {"hot": 0})
        return inp.for_cities(per_set).select("label", "year", F.col("temp_c").alias(f"{name}_c"),
                                              F.col("hot").alias(f"{name}_hot"))

    then = figures(raw.where(F.col("received_at") <= F.lit(published_at)), "then").withColumn("published", F.lit(True))
    same = (F.round("then_c", 1).eqNullSafe(F.round("now_c", 1))) & F.col("then_hot").eqNullSafe(F.col("now_hot"))
    return then.join(figures(raw, "now"), ["label", "year"], "full").select(
        "label", "year", "then_c", "now_c", "then_hot", "now_hot",
        (F.col("published").isNotNull() & ~same).alias("restated"))
