"""City gazetteer ingest.

The gazetteer is kept in file order (``city_id`` stands for it) because name
lookups take the first row carrying a name. Labels are left exactly as
written; only the region name is cleaned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope import schemas
from thermoscope.functions.text import strip_white_space

# Region given to cities that have none.
NO_REGION = "Hors Region"


def read_city_points(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CITY_POINTS).parquet(path)


def clean_region(region):
    """NULL becomes 'Hors Region'; edge Unicode white space is stripped, so an
    all-blank value becomes '' (not 'Hors Region')."""
    return strip_white_space(F.coalesce(region, F.lit(NO_REGION)))


def city_ingest(raw: DataFrame) -> DataFrame:
    """``(row_id, label, lat, lon, region)``, one row per gazetteer row."""
    return raw.select(
        F.col("city_id").cast("bigint").alias("row_id"),
        F.col("label"), F.col("lat"), F.col("lon"),
        clean_region(F.col("Region_Assignee")).alias("region"))


def run_city_ingest(spark: SparkSession, raw_path: str, out_path: str) -> None:
    """Job: write the cleaned city table (small; one sorted file set)."""
    (city_ingest(read_city_points(spark, raw_path)).orderBy("row_id")
     .write.mode("overwrite").parquet(out_path))
