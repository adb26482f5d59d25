"""Declared schemas of raw inputs and conformed tables."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DateType, DoubleType,
                               FloatType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

# Raw inputs, as delivered.

GRID_READINGS = StructType([
    StructField("time", TimestampType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("t2m", FloatType()),
    StructField("source_file", StringType()),
    StructField("received_at", TimestampType()),
])

GRID_SLABS = StructType([
    StructField("time", TimestampType()),
    StructField("latitude", ArrayType(DoubleType())),
    StructField("longitude", ArrayType(DoubleType())),
    StructField("Temperature_C", ArrayType(FloatType())),
    StructField("source_file", StringType()),
])

REGION_WEIGHTS = StructType([
    StructField("region", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("weights", DoubleType()),
])

CITY_POINTS = StructType([
    StructField("city_id", LongType()),
    StructField("label", StringType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
    StructField("Region_Assignee", StringType()),
])

# Conformed tables.

DAILY_GRID = StructType([
    StructField("obs_date", DateType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
    StructField("temp_c", DoubleType()),
])

WEIGHTS = StructType([
    StructField("region", StringType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
    StructField("weight", DoubleType()),
])

CITIES = StructType([
    StructField("row_id", LongType()),
    StructField("label", StringType()),
    StructField("lat", DoubleType()),
    StructField("lon", DoubleType()),
    StructField("region", StringType()),
])

COUNTRY_MONTHLY = StructType([
    StructField("country", StringType()),
    StructField("obs_date", DateType()),
    StructField("year", IntegerType()),
    StructField("temp_c", DoubleType()),
])
