"""Ingest of the fine grid deliveries into the conformed daily grid.

Raw rows are readings ``(time, latitude, longitude, t2m, source_file,
received_at)``. Deliveries overlap: files are repeated, later revision files
restate a time and cell with another value, and one station cell also carries
sub-daily readings. The conformed grid has one row per UTC date and cell:

1. coordinates are rounded to 4 decimals (older deliveries went through
   float32), NaN becomes NULL;
2. per ``(time, lat, lon)`` only the rows with the latest ``received_at``
   count, and among them the largest non-missing value wins;
3. the unit is decided once for the whole table from the first non-missing
   winner in ``(time, lat, lon)`` order: above 200 means kelvin;
4. Celsius values outside -100..70 are quarantined and count as missing;
5. the daily value is the mean of the date's remaining time steps.

Scale: one shuffle, hash-partitioned on cells and blocks of ``BLOCK_DAYS`` days, feeds
both the per-time-step reduction and the daily mean, so the hot station cell is
spread over all its blocks instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoscope import schemas
from thermoscope.functions.dates import block_of, utc_date, year_of
from thermoscope.functions.units import (KELVIN_PROBE_LIMIT, in_celsius_range,
                                         kelvin_to_celsius_single, nan_to_null)
from thermoscope.operators.fanout import spread_rows
from thermoscope.staging import stage

COORD_DECIMALS = 4
_MICROS_PER_DAY = 86_400_000_000
OUT_OF_RANGE = "out_of_range"


def read_grid_readings(spark: SparkSession, path: str) -> DataFrame:
    """Raw readings with the declared schema (no inference)."""
    return spark.read.schema(schemas.GRID_READINGS).parquet(path)


def round_coordinate(value: Column) -> Column:
    """``value`` rounded to ``COORD_DECIMALS``, as ``round`` gives it.

    ``round`` goes through decimal numbers, which takes longer than reading the row. The
    nearest whole number of steps gives the same, unless the value lies about half-way
    between two; only such a value (or one that is no number) is left to ``round``.
    """
    steps = value * F.lit(10.0 ** COORD_DECIMALS)
    nearest = F.rint(steps)
    return F.when(F.abs(steps - nearest) < 0.499, nearest / F.lit(10.0 ** COORD_DECIMALS) + F.lit(0.0)).otherwise(
        F.round(value, COORD_DECIMALS))


def conform_readings(raw: DataFrame) -> DataFrame:
    """Rename and round coordinates, NaN to NULL, add the UTC date."""
    return raw.select(
        F.col("time"),
        utc_date(F.col("time")).alias("obs_date"),
        round_coordinate(F.col("latitude")).alias("lat"),
        round_coordinate(F.col("longitude")).alias("lon"),
        nan_to_null(F.col("t2m")).alias("t2m"),
        F.col("received_at"),
    )


def latest_readings(conformed: DataFrame) -> DataFrame:
    """One value per ``(time, lat, lon)``: latest delivery, then largest value.

    Two hash aggregations after one shuffle: the largest non-missing value per
    delivery time (exact repeats and ties collapse here), then the value of
    the latest delivery time (``max_by`` over a key that is now unique). The
    repartition by cell and ``block`` of consecutive days is the only exchange of the
    ingest: both reductions and the daily mean that follows run in place. A cell's
    neighbouring days stay together, so that later steps can reduce them where they lie.
    """
    blocks = conformed.withColumn("block", block_of(F.col("obs_date")))
    return latest_in_place(spread_rows(blocks, "block", "lat", "lon"))


def _cell_day(rows: DataFrame) -> list[str]:
    """The columns of a date and cell, with the date's block if ``rows`` are partitioned by it."""
    return [c for c in ("block", "obs_date", "lat", "lon") if c in rows.columns]


def latest_in_place(partitioned: DataFrame) -> DataFrame:
    """``latest_readings`` of rows that are partitioned by date (or block) and cell already."""
    step = [*_cell_day(partitioned), "time"]
    per_delivery = partitioned.groupBy(*step, "received_at").agg(F.max("t2m").alias("t2m"))
    return (per_delivery
            .groupBy(*step)
            .agg(F.max("received_at").alias("received_at"),
                 F.max_by("t2m", "received_at").alias("t2m")))


def _first_value_is_kelvin(latest: DataFrame) -> bool | None:
    """Whether the first non-missing winner in (time, lat, lon) order exceeds
    200; None when there is no such value."""
    row = (latest.where(F.col("t2m").isNotNull())
           .agg(F.min(F.struct("time", "lat", "lon", "t2m")).alias("p"))
           .first())
    if row is None or row["p"] is None:
        return None
    return bool(row["p"]["t2m"] > KELVIN_PROBE_LIMIT)


def detect_kelvin(conformed: DataFrame) -> bool:
    """Decide the unit of the whole table, once, from its first value.

    The first non-missing winning value in (time, lat, lon) order decides:
    above 200 means kelvin. Keys dated before the first date holding any
    non-missing reading can only have missing winners, so the search first
    deduplicates that one date alone (a date-range filter the Parquet scan
    prunes on) and falls back to the whole table only when every winner of
    that date is missing. Runs two small jobs; pass ``unit='K'`` or ``'C'``
    to the ingest to skip it.
    """
    first_date = (conformed.where(F.col("t2m").isNotNull())
                  .agg(F.min("obs_date").alias("d")).first()["d"])
    if first_date is None:
        return False
    # The date as a UTC time range on the raw column, so Parquet can skip.
    days = (first_date - dt.date(1970, 1, 1)).days
    start = F.timestamp_micros(F.lit(days * _MICROS_PER_DAY))
    end = F.timestamp_micros(F.lit((days + 1) * _MICROS_PER_DAY))
    day = conformed.where((F.col("time") >= start) & (F.col("time") < end))
    decided = _first_value_is_kelvin(latest_readings(day))
    if decided is None:
        decided = _first_value_is_kelvin(latest_readings(conformed))
    return bool(decided)


def unit_is_kelvin(conformed: DataFrame, unit: str) -> bool:
    if unit == "auto":
        return detect_kelvin(conformed)
    if unit in ("K", "C"):
        return unit == "K"
    raise ValueError(f"unit must be 'auto', 'K' or 'C', not {unit!r}")


def to_celsius(latest: DataFrame, kelvin: bool) -> DataFrame:
    """Adds ``value_c`` (Celsius before the range check) and ``in_range``."""
    value_c = (kelvin_to_celsius_single(F.col("t2m")) if kelvin
               else F.col("t2m").cast("double"))
    return (latest.withColumn("value_c", value_c)
            .withColumn("in_range", in_celsius_range(F.col("value_c"))))


def daily_means(celsius: DataFrame) -> DataFrame:
    """Mean of a date's kept time steps per cell; NULL when none is kept."""
    kept = F.when(F.col("in_range"), F.col("value_c"))
    return (celsius.groupBy(*_cell_day(celsius))
            .agg(F.avg(kept).alias("temp_c"))
            .select("obs_date", "lat", "lon", "temp_c"))


def quarantined(celsius: DataFrame) -> DataFrame:
    """Winning readings whose Celsius value is implausible, with the reason."""
    return (celsius
            .where(F.col("value_c").isNotNull() & ~F.col("in_range"))
            .select("obs_date", "lat", "lon", "time", "received_at", "t2m",
                    "value_c", F.lit(OUT_OF_RANGE).alias("reason")))


def grid_ingest(raw: DataFrame, unit: str = "auto") -> DataFrame:
    """Conformed daily grid ``(obs_date, lat, lon, temp_c)`` from raw readings.

    ``unit``: 'auto' decides kelvin or Celsius from the data (see
    ``detect_kelvin``); 'K' or 'C' states it.
    """
    conformed = conform_readings(raw)
    kelvin = unit_is_kelvin(conformed, unit)
    return daily_means(to_celsius(latest_readings(conformed), kelvin))


def grid_history(raw: DataFrame, unit: str = "auto") -> DataFrame:
    """The daily grid as it was known after each delivery, with validity intervals.

    One row per date, cell and ``received_at`` of its readings: ``known_from``,
    ``known_to`` (the next one; null for the last) and the ``temp_c`` that ``grid_ingest``
    gives from the readings received by then, in the unit of the whole table. Each
    delivery changes the date's sum and count by what it adds to and takes from its
    time steps, so no past state is computed anew. One shuffle, as in the ingest.
    """
    cell = ["obs_date", "lat", "lon"]
    conformed = conform_readings(raw)
    delivered = conformed.repartition(*cell).groupBy(*cell, "time", "received_at").agg(F.max("t2m").alias("t2m"))
    celsius = to_celsius(delivered, unit_is_kelvin(conformed, unit))
    steps = Window.partitionBy(*cell, "time").orderBy("received_at")
    value = F.when(F.col("in_range"), F.col("value_c"))
    changes = celsius.select(*cell, "time", "received_at", value.alias("value")).withColumn("old", F.lag("value").over(steps))

    def change(of) -> Column:
        return F.sum(of(F.col("value")) - of(F.col("old")))

    by_delivery = changes.groupBy(*cell, "received_at").agg(
        change(lambda v: F.coalesce(v, F.lit(0.0))).alias("added"),
        change(lambda v: v.isNotNull().cast("long")).alias("more"))
    deliveries = Window.partitionBy(*cell).orderBy("received_at")
    count = F.sum("more").over(deliveries)
    return by_delivery.select(
        *cell, F.col("received_at").alias("known_from"), F.lead("received_at").over(deliveries).alias("known_to"),
        F.when(count > 0, F.sum("added").over(deliveries) / count).alias("temp_c"))


def grid_known_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The daily grid as it was known at ``moment``, from ``grid_history``."""
    current = (F.col("known_from") <= moment) & (F.col("known_to").isNull() | (F.col("known_to") > moment))
    return history.where(current).select("obs_date", "lat", "lon", "temp_c")


def write_daily_grid(daily: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store the daily grid partitioned by year, sorted by date and cell, so
    date-range filters prune partitions and coordinate filters skip row
    groups. Range partitioning on the date keeps each task to one or two
    year folders (few files) without funnelling a whole year into one task."""
    (daily.withColumn("year", year_of(F.col("obs_date")))
     .repartitionByRange("obs_date", "lat", "lon")
     .sortWithinPartitions("obs_date", "lat", "lon")
     .write.mode(mode).option("partitionOverwriteMode", "static").partitionBy("year").parquet(path))


def read_daily_grid(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.DAILY_GRID).parquet(path).select(schemas.DAILY_GRID.names)


def run_grid_ingest(spark: SparkSession, raw_path: str, out_dir: str,
                    unit: str = "auto") -> None:
    """Job: raw deliveries -> ``<out>/daily_grid`` (by year) and
    ``<out>/grid_quarantine`` (out-of-range readings with their reason)."""
    conformed = conform_readings(read_grid_readings(spark, raw_path))
    kelvin = unit_is_kelvin(conformed, unit)
    celsius = stage(to_celsius(latest_readings(conformed), kelvin))
    quarantined(celsius).write.mode("overwrite").parquet(f"{out_dir}/grid_quarantine")
    write_daily_grid(daily_means(celsius), f"{out_dir}/daily_grid")
