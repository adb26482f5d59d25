"""What joins of growing tables send through the driver, and which side of them is moved."""

import datetime as dt
import re

from thermoscope.operators import areas, components, spatial


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_areas_are_put_together_without_the_driver(spark, monkeypatch):
    plans = []

    def staged(df, stage=areas.stage):
        plans.append(_plan(df))
        return stage(df)

    monkeypatch.setattr(areas, "stage", staged)
    monkeypatch.setattr(components, "stage", staged)
    days = [dt.date(2000, 7, d) for d in (1, 2, 3)]
    daily = spark.createDataFrame([(day, 45.0, 1.0 + i / 10, 31.0) for i, day in enumerate(days)],
                                  "obs_date date, lat double, lon double, temp_c double")
    found = areas.heatwave_areas(daily)
    plans.append(_plan(found))
    assert [(r.n_cells, r.n_cell_days, r.end_date) for r in found.collect()] == [(3, 3, days[2])]
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not [plan for plan in plans if "BroadcastExchange" in plan]


def test_the_grid_stays_in_place_when_masks_are_large(spark):
    day = dt.date(2000, 7, 1)
    daily = spark.createDataFrame([(day, 45.0, 1.0, 10.0), (day, 45.0, 2.0, 20.0)],
                                  "obs_date date, lat double, lon double, temp_c double")
    weights = spark.createDataFrame([("A", 45.0, 1.0, 1.0), ("A", 45.0, 2.0, 3.0), ("B", 45.0, 2.0, 0.0)],
                                    "region string, lat double, lon double, weight double")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as if the masks were too large for Spark to broadcast by itself
    try:
        means = spatial.region_daily(daily, weights)
        assert not re.search(r"SortMergeJoin \[[^\]]*\blat#", _plan(means))
        assert sorted(means.collect()) == [("A", day, 17.5), ("B", day, None)]
    finally:
        spark.conf.set(setting, before)
