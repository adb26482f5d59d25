"""The grid store survives stopped merges and follows corrections; pages run
from a stored grid. All readings are made up for the tests."""

import datetime as dt

import pytest

from thermoscope import schemas
from thermoscope.plans import local
from thermoscope.plans.inputs import Inputs
from thermoscope.sources.grid import write_daily_grid


def readings(spark, *rows):
    """Rows ``(date, kelvin, day received)`` of one cell."""
    return spark.createDataFrame(
        [(dt.datetime.fromisoformat(day), 42.0, 1.0, value, "f", dt.datetime.fromisoformat(received))
         for day, value, received in rows], schemas.GRID_READINGS)


def test_rewritten_grid_keeps_no_old_years(spark, tmp_path):
    days = [dt.date(1999, 1, 1), dt.date(2000, 1, 1)]
    grid = spark.createDataFrame([(d, 42.0, 1.0, 5.0) for d in days], schemas.DAILY_GRID)
    path = str(tmp_path / "grid")
    write_daily_grid(grid, path)
    write_daily_grid(grid.where("obs_date >= '2000-01-01'"), path)
    assert [r.year for r in spark.read.parquet(path).collect()] == [2000]


def test_pages_agree_on_stored_and_delivered_grids(spark, data_root, tmp_path):
    data_dir, path = f"{data_root}/sf0.001", str(tmp_path / "grid")
    delivered = Inputs(spark, data_dir)
    write_daily_grid(delivered.daily, path)
    stored = Inputs(spark, data_dir, stored_grid=path)
    for page in (local.city_kpis, local.list_years):
        assert sorted(page(spark, stored).collect()) == sorted(page(spark, delivered).collect())


def test_one_threshold_at_a_time(spark, data_root):
    with pytest.raises(ValueError):
        local.threshold_days(spark, f"{data_root}/sf0.001", above=35, below=0)
