"""Lists offered to users, and gazetteer checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.functions.dates import year_of


def cities_in_region(cities: DataFrame, region: str | None = None) -> DataFrame:
    """Cities whose cleaned region equals ``region`` exactly; all for None."""
    if region is None:
        return cities
    return cities.where(F.col("region") == F.lit(region))


def list_cities(cities: DataFrame, region: str | None = None) -> DataFrame:
    """Distinct labels of a region (or all), in code-point order."""
    return cities_in_region(cities, region).select("label").distinct().orderBy("label")


def list_regions(cities: DataFrame) -> DataFrame:
    """Distinct cleaned regions, in code-point order."""
    return cities.select("region").distinct().orderBy("region")


def list_years(daily: DataFrame) -> DataFrame:
    """Distinct calendar years of the daily grid, ascending."""
    return daily.select(year_of(F.col("obs_date")).alias("year")).distinct().orderBy("year")


def list_countries(monthly: DataFrame) -> DataFrame:
    """Distinct country names, in code-point order."""
    return monthly.select("country").distinct().orderBy("country")


def city_namesakes(cities: DataFrame) -> DataFrame:
    """Labels carried by several rows: row and region counts, and the first
    row (which wins lookups by name)."""
    return (cities.groupBy("label")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("region").alias("n_regions"),
                 F.min("row_id").alias("winner_row_id"),
                 F.min_by("region", "row_id").alias("winner_region"))
            .where(F.col("n_rows") > 1))
