"""Ingest of the coarse map product: per-step arrays to one row per cell.

Each input row is one time step of one area: coordinate arrays and a
row-major value array (position ``p`` lies at ``latitude[p div n]``,
``longitude[p mod n]``, ``n = size(longitude)``). Axis order does not matter.
Rows whose value array does not match the coordinates are rejected whole.
Repeated deliveries of one value count once; differing values are averaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope import schemas
from thermoscope.functions.dates import utc_date, year_of
from thermoscope.functions.units import (KELVIN_PROBE_LIMIT,
                                         kelvin_to_celsius_single, nan_to_null)
from thermoscope.sources.grid import COORD_DECIMALS

BAD_SHAPE = "value_count_mismatch"


def read_grid_slabs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.GRID_SLABS).parquet(path)


def _well_formed(raw: DataFrame):
    n_lat = F.coalesce(F.size("latitude"), F.lit(-1))
    n_lon = F.coalesce(F.size("longitude"), F.lit(-1))
    n_val = F.coalesce(F.size("Temperature_C"), F.lit(-2))
    return (n_lat >= 0) & (n_lon >= 0) & (n_val == n_lat * n_lon)


def slab_quarantine(raw: DataFrame) -> DataFrame:
    """Slabs whose value count differs from rows x columns."""
    return raw.where(~_well_formed(raw)).withColumn("reason", F.lit(BAD_SHAPE))


def flatten_slabs(raw: DataFrame) -> DataFrame:
    """``(time, obs_date, lat, lon, value)`` with the source's unit, NaN as NULL."""
    n = F.size("longitude")
    return (raw.where(_well_formed(raw))
            .select("time", "latitude", "longitude",
                    F.posexplode("Temperature_C").alias("p", "v"))
            .select(
                "time",
                utc_date(F.col("time")).alias("obs_date"),
                F.round(F.get(F.col("latitude"), F.floor(F.col("p") / n).cast("int")),
                        COORD_DECIMALS).alias("lat"),
                F.round(F.get(F.col("longitude"), F.pmod(F.col("p"), n)),
                        COORD_DECIMALS).alias("lon"),
                nan_to_null(F.col("v")).alias("value")))


def slab_ingest(raw: DataFrame, unit: str = "auto") -> DataFrame:
    """Conformed ``(obs_date, lat, lon, temp_c)`` from slabs."""
    flat = flatten_slabs(raw)
    if unit == "auto":
        first = (flat.where(F.col("value").isNotNull())
                 .agg(F.min(F.struct("time", "lat", "lon", "value")).alias("p")))
        kelvin = first.select(F.coalesce(F.col("p.value") > KELVIN_PROBE_LIMIT,
                                         F.lit(False))).scalar()
    elif unit in ("K", "C"):
        kelvin = F.lit(unit == "K")
    else:
        raise ValueError(f"unit must be 'auto', 'K' or 'C', not {unit!r}")
    celsius = F.when(kelvin, kelvin_to_celsius_single(F.col("value"))).otherwise(
        F.col("value").cast("double"))
    # Repeated deliveries of one value count once; differing values average.
    return (flat.withColumn("value_c", celsius)
            .groupBy("obs_date", "lat", "lon")
            .agg(F.expr("avg(DISTINCT value_c)").alias("temp_c")))


def run_slab_ingest(spark: SparkSession, raw_path: str, out_dir: str) -> None:
    """Job: ``<out>/slab_grid`` (by year) and ``<out>/slab_quarantine``."""
    raw = read_grid_slabs(spark, raw_path)
    slab_quarantine(raw).write.mode("overwrite").parquet(f"{out_dir}/slab_quarantine")
    (slab_ingest(raw).withColumn("year", year_of(F.col("obs_date")))
     .repartitionByRange("obs_date", "lat", "lon")
     .sortWithinPartitions("obs_date", "lat", "lon")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year").parquet(f"{out_dir}/slab_grid"))
