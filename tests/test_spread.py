"""Reductions of the grid run in tasks of a bounded number of rows."""

import datetime as dt
import itertools

from pyspark.sql import functions as F

from thermoscope.operators import fanout, spatial
from thermoscope.sources.grid import latest_readings, round_coordinate


def _daily(spark, dates):
    return spark.createDataFrame([(dt.date(2000, 1, 1) + dt.timedelta(i), 45.0, 1.0, float(i)) for i in range(dates)],
                                 "obs_date date, lat double, lon double, temp_c double")


def test_readings_are_reduced_in_tasks_of_few_rows(spark, monkeypatch):
    monkeypatch.setattr(fanout, "ROWS_PER_TASK", 50)
    readings = _daily(spark, 400).select(
        "obs_date", "lat", "lon", F.col("obs_date").cast("timestamp").alias("time"),
        F.col("obs_date").cast("timestamp").alias("received_at"), F.col("temp_c").cast("float").alias("t2m"))
    latest = latest_readings(readings)
    assert latest.rdd.getNumPartitions() == 8
    assert latest.count() == 400


def test_cities_are_reduced_in_tasks_of_few_rows(spark, monkeypatch):
    monkeypatch.setattr(fanout, "ROWS_PER_TASK", 50)
    daily = _daily(spark, 400)
    cells = spark.createDataFrame([("A", 45.0, 1.0), ("B", 45.0, 1.0), ("B", 46.0, 1.0)], "_rep string, lat double, lon double")
    means = spatial.set_daily(cells, daily)
    assert means.rdd.getNumPartitions() == 8
    assert means.groupBy("_rep").agg(F.count("*").alias("n"), F.sum("temp_c").alias("s")).sort("_rep").collect() == [
        ("A", 400, 79800.0), ("B", 400, 79800.0)]


def test_a_day_without_values_has_a_mean_of_null(spark):
    day = dt.date(2000, 1, 1)
    daily = spark.createDataFrame([(day, 45.0, 1.0, None), (day, 45.0, 2.0, 4.0), (day, 45.0, 3.0, None)],
                                  "obs_date date, lat double, lon double, temp_c double")
    cells = spark.createDataFrame([("A", 45.0, 1.0), ("B", 45.0, 1.0), ("B", 45.0, 2.0)], "_rep string, lat double, lon double")
    assert sorted(spatial.set_daily(cells, daily).collect()) == [("A", day, None), ("B", day, 4.0)]


def test_a_cells_neighbouring_days_are_reduced_together(spark, monkeypatch):
    monkeypatch.setattr(fanout, "ROWS_PER_TASK", 50)
    readings = _daily(spark, 400).select(
        "obs_date", "lat", "lon", F.col("obs_date").cast("timestamp").alias("time"),
        F.col("obs_date").cast("timestamp").alias("received_at"), F.col("temp_c").cast("float").alias("t2m"))
    block = F.floor(F.unix_date("obs_date") / 16)
    places = latest_readings(readings).select(block.alias("block"), F.spark_partition_id().alias("task")).distinct().collect()
    assert len(places) == len({place.block for place in places})


def test_coordinates_are_rounded_as_round_does(spark):
    # 42.1 and -3.9 in single precision, values half-way between two steps, and values that are no numbers
    values = [42.1, 42.099998474121094, -3.9000000953674316, 0.00005, 1.00015, -2.00025, 12.34565, -0.00001, 0.0, 1e300,
              float("inf"), None]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    got = rows.select(round_coordinate(F.col("v")).alias("a"), F.round("v", 4).alias("b"))
    assert got.where("NOT a <=> b").isEmpty()


def test_boxes_across_squares_of_the_map_take_in_every_cell(spark, monkeypatch):
    monkeypatch.setattr(spatial, "VALUES_AT_ONCE", 5)  # a few dates at a time
    days = [dt.date(1999, 12, 31), dt.date(2000, 1, 1), dt.date(2000, 1, 2)]
    places = [(lat, lon) for lat in (-0.1, 0.0, 1.9, 2.0, 2.1) for lon in (-2.1, -2.0, 0.1)]
    value = {(day, *place): float(10 * i + j) for i, day in enumerate(days) for j, place in enumerate(places)}
    del value[days[2], -0.1, -2.1]
    sets = {"all": places, "corner": places[:2], "one": places[:1], "far": places[-4:]}
    daily = spark.createDataFrame([(*k, v) for k, v in value.items()], "obs_date date, lat double, lon double, temp_c double")
    cells = spark.createDataFrame([(name, *place) for name, own in sets.items() for place in own], "_rep string, lat double, lon double")
    expected = []
    for name, own in sets.items():
        for day in days:
            found = [value[day, *place] for place in own if (day, *place) in value]
            expected += [(name, day, sum(found) / len(found))] if found else []
    assert sorted(spatial.set_daily(cells, daily).collect()) == sorted(expected)


def test_means_do_not_depend_on_the_order_of_rows(spark):
    day, values = dt.date(2000, 1, 1), [(1.0, 1e16), (2.0, 1.0), (3.0, -1e16)]  # their sum depends on the order
    cells = spark.createDataFrame([("A", 45.0, lon) for lon, _ in values], "_rep string, lat double, lon double")
    means = {spatial.set_daily(cells, spark.createDataFrame(
        [(day, 45.0, lon, value) for lon, value in rows], "obs_date date, lat double, lon double, temp_c double").coalesce(1)
    ).first().temp_c for rows in itertools.permutations(values)}
    assert len(means) == 1
