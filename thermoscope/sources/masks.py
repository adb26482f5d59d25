"""Region mask ingest.

Masks give each region a weight per grid cell (the share of the cell inside
the region). Coordinates are rounded like the grid's so both align exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from thermoscope import schemas
from thermoscope.functions.units import nan_to_null
from thermoscope.sources.grid import COORD_DECIMALS


def read_region_weights(spark: SparkSession, path: str) -> DataFrame:
    """Raw masks; a missing table means no masks (an empty typed frame)."""
    try:
        return spark.read.schema(schemas.REGION_WEIGHTS).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schemas.REGION_WEIGHTS)
        raise


def mask_ingest(raw: DataFrame) -> DataFrame:
    """``(region, lat, lon, weight)``; duplicates after rounding keep the
    larger weight. Zero weights are kept, NaN becomes NULL."""
    return (raw.select(
        F.col("region"),
        F.round("latitude", COORD_DECIMALS).alias("lat"),
        F.round("longitude", COORD_DECIMALS).alias("lon"),
        nan_to_null(F.col("weights").cast("double")).alias("weight"))
        .groupBy("region", "lat", "lon")
        .agg(F.max("weight").alias("weight")))
