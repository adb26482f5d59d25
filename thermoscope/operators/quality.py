"""Validation reports on deliveries, the grid, cities and country files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoscope.functions.dates import year_of
from thermoscope.sources.grid import COORD_DECIMALS


def readings_quality_report(raw: DataFrame) -> DataFrame:
    """Per delivery file: ``n_rows, n_repeats, n_missing, n_superseded,
    n_cells, first_time, last_time``.

    Coordinates are rounded as in the ingest. Repeats are rows identical in
    every column (NULL equals NULL, NaN equals NaN). A row is superseded when
    any row of the whole table has the same time and cell and a later
    ``received_at``. One shuffle on ``(time, lat, lon)`` serves both the
    duplicate count and the supersession window; the per-file totals are
    combined map-side, so a file holding a third of all rows is no hot spot.
    """
    rows = raw.select(
        "source_file", "time",
        F.round("latitude", COORD_DECIMALS).alias("lat"),
        F.round("longitude", COORD_DECIMALS).alias("lon"),
        "t2m", "received_at")
    distinct_rows = (rows.repartition("time", "lat", "lon")
                     .groupBy("source_file", "time", "lat", "lon", "t2m", "received_at")
                     .agg(F.count(F.lit(1)).alias("_c")))
    latest = F.max("received_at").over(Window.partitionBy("time", "lat", "lon"))
    marked = distinct_rows.withColumn("_sup", F.col("received_at") < latest)
    missing = F.col("t2m").isNull() | F.isnan("t2m")
    return (marked.groupBy("source_file")
            .agg(F.sum("_c").alias("n_rows"),
                 (F.sum("_c") - F.count(F.lit(1))).alias("n_repeats"),
                 F.coalesce(F.sum(F.when(missing, F.col("_c"))), F.lit(0)).alias("n_missing"),
                 F.coalesce(F.sum(F.when(F.col("_sup"), F.col("_c"))), F.lit(0)).alias("n_superseded"),
                 F.count_distinct("lat", "lon").alias("n_cells"),
                 F.min("time").alias("first_time"),
                 F.max("time").alias("last_time"))
            .select("source_file", F.col("n_rows").cast("bigint"),
                    F.col("n_repeats").cast("bigint"), F.col("n_missing").cast("bigint"),
                    F.col("n_superseded").cast("bigint"), "n_cells", "first_time", "last_time"))


def grid_cell_coverage(daily: DataFrame) -> DataFrame:
    """Per cell and year: dates present, dates with a value, mean value."""
    return (daily.withColumn("year", year_of(F.col("obs_date")))
            .groupBy("lat", "lon", "year")
            .agg(F.count(F.lit(1)).alias("n_dates"),
                 F.count("temp_c").alias("n_valid"),
                 F.avg("temp_c").alias("mean_c")))


def daily_stats(daily: DataFrame, keys=("label",)) -> DataFrame:
    """Per key: dates with rows, dates with a NULL value, first and last date."""
    return daily.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.count_if(F.col("temp_c").isNull()).alias("n_null_dates"),
        F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"))


def city_data_coverage(cities: DataFrame, cells: DataFrame, day_stats: DataFrame) -> DataFrame:
    """Per distinct label: box width used, cell count, dates with rows and
    with NULL values, first and last date (``day_stats`` from
    ``daily_stats`` of the city series). Labels without data are listed with
    NULL width and zero counts."""
    labels = cities.select("label").distinct()
    cell_stats = cells.groupBy("label").agg(F.max("half_width").alias("half_width"),
                                            F.count(F.lit(1)).alias("n_cells"))
    return (labels.join(cell_stats, "label", "left").join(day_stats, "label", "left")
            .select("label", "half_width",
                    F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"),
                    F.coalesce("n_dates", F.lit(0)).cast("bigint").alias("n_dates"),
                    F.coalesce("n_null_dates", F.lit(0)).cast("bigint").alias("n_null_dates"),
                    "first_date", "last_date"))


def country_data_coverage(monthly: DataFrame) -> DataFrame:
    """Per country: first and last year, rows, rows without a value, and
    repeated months (rows minus distinct dates)."""
    return (monthly.groupBy("country")
            .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("temp_c").isNull()).alias("n_missing"),
                 F.count_distinct("obs_date").alias("_months"))
            .select("country", "first_year", "last_year", "n_rows",
                    F.col("n_missing").cast("bigint"),
                    (F.col("n_rows") - F.col("_months")).alias("n_repeated_months")))
