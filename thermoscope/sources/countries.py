"""Monthly national series ingest.

The source is shaped like a CSV export ``(dt, AverageTemperature, ...,
Country)``. Columns are found by header name, whatever else the file holds.
Rows are kept as delivered, repeats included; rows whose ``dt`` is not a
``YYYY-MM-DD`` date are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.functions.dates import year_of
from thermoscope.functions.units import nan_to_null

BAD_DATE = "unparseable_date"


def read_country_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The three used columns, by name. ``fmt='csv'`` reads a CSV with a header, in
    which quoted values may hold commas, line breaks and (doubled) quotes."""
    if fmt == "csv":
        raw = spark.read.csv(path, header=True, multiLine=True, escape='"')
    else:
        raw = spark.read.parquet(path)
    return raw.select(
        F.col("dt").cast("string").alias("dt"),
        F.col("AverageTemperature").try_cast("double").alias("AverageTemperature"),
        F.col("Country").cast("string").alias("Country"))


def _parsed(raw: DataFrame) -> DataFrame:
    return raw.withColumn("obs_date", F.try_to_date(F.col("dt"), "yyyy-MM-dd"))


def country_ingest(raw: DataFrame) -> DataFrame:
    """``(country, obs_date, year, temp_c)`` for rows with a valid date."""
    return (_parsed(raw).where(F.col("obs_date").isNotNull())
            .select(F.col("Country").alias("country"), "obs_date",
                    year_of(F.col("obs_date")).alias("year"),
                    nan_to_null(F.col("AverageTemperature")).alias("temp_c")))


def country_quarantine(raw: DataFrame) -> DataFrame:
    """Rows whose ``dt`` is not a valid date, with the reason."""
    return (_parsed(raw).where(F.col("obs_date").isNull())
            .select("dt", "AverageTemperature", "Country",
                    F.lit(BAD_DATE).alias("reason")))


def run_country_ingest(spark: SparkSession, raw_path: str, out_dir: str,
                       fmt: str = "parquet") -> None:
    """Job: ``<out>/country_monthly`` and ``<out>/country_quarantine``."""
    raw = read_country_records(spark, raw_path, fmt)
    country_quarantine(raw).write.mode("overwrite").parquet(f"{out_dir}/country_quarantine")
    country_ingest(raw).write.mode("overwrite").parquet(f"{out_dir}/country_monthly")
