"""Sources and operators on small made-up tables, with results worked out by hand."""

import datetime as dt

import pytest

from thermoscope import schemas
from thermoscope.operators import compare, series, spatial
from thermoscope.sources.slabs import slab_ingest, slab_quarantine

NAN = float("nan")
DAILY = "label string, obs_date date, temp_c double"


def day(text):
    return dt.date.fromisoformat(text)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_slabs_with_descending_rows_repeats_and_bad_shapes(spark):
    time = dt.datetime(2000, 1, 2)
    north_first = (time, [42.2, 42.0], [1.0, 1.2, 1.4], [1.0, 2.0, NAN, 4.0, 5.0, 6.0], "a")
    raw = spark.createDataFrame([north_first, north_first, (time, [50.0], [1.0, 2.0], [9.0], "cut")], schemas.GRID_SLABS)
    date = day("2000-01-02")
    assert rows(slab_ingest(raw)) == sorted([
        (date, 42.2, 1.0, 1.0), (date, 42.2, 1.2, 2.0), (date, 42.2, 1.4, None),
        (date, 42.0, 1.0, 4.0), (date, 42.0, 1.2, 5.0), (date, 42.0, 1.4, 6.0)], key=str)
    assert [r.source_file for r in slab_quarantine(raw).collect()] == ["cut"]


def test_first_row_of_a_name_gives_its_place(spark):
    cities = spark.createDataFrame([(5, "a", 2.0, 2.0), (3, "a", 1.0, 9.0), (4, "b", 3.0, 3.0)],
                                   "row_id long, label string, lat double, lon double")
    assert rows(spatial.resolve_cities(cities)) == [("a", 1.0, 9.0), ("b", 3.0, 3.0)]
    assert rows(spatial.resolve_cities(cities, ["b", "c"])) == [("b", 3.0, 3.0)]


def test_series_choices(spark):
    values = [("a", day("1999-12-31"), 1.0), ("a", day("2003-01-01"), 30.0), ("a", day("2003-01-31"), None),
              ("a", day("2004-01-01"), 33.0), ("b", day("2003-01-01"), -1.0)]
    daily = spark.createDataFrame(values, DAILY)
    assert rows(series.daily_zoom(daily)) == sorted([values[1], values[2], values[4]], key=str)
    assert rows(series.reference_year_zoom(daily)) == sorted([values[0], values[4]], key=str)
    assert rows(series.threshold_days(daily, above=30.0)) == [values[3]]
    assert rows(series.threshold_days(daily, below=1.0)) == [values[4]]
    assert rows(series.monthly_climatology(daily)) == [("a", 1, 31.5), ("a", 12, 1.0), ("b", 1, -1.0)]
    assert rows(series.monthly_climatology(daily, (2004, 2004))) == [("a", 1, 33.0)]


def test_hot_days_of_two_cities_side_by_side(spark):
    smoothed = spark.createDataFrame([("a", 2000, 3, 2.5), ("b", 2001, 4, 3.5)], "label string, year int, n_days long, smooth double")
    pairs = compare.as_pairs(spark, [("a", "b"), ("a", "b"), ("a", "?")])
    assert rows(compare.compare_hot_days(smoothed, pairs)) == sorted([
        ("a", "?", 2000, 3, None, 2.5, None), ("a", "b", 2000, 3, None, 2.5, None), ("a", "b", 2001, None, 4, None, 3.5)], key=str)
