"""Runs of hot days on made-up series, and their agreement with hot-day counts."""

import datetime as dt

from pyspark.sql import functions as F

from thermoscope.operators import series
from thermoscope.plans import local
from thermoscope.plans.inputs import Inputs


def test_runs_cross_new_year_and_end_at_gaps(spark):
    days = [("2000-12-30", 31.0), ("2000-12-31", 35.0), ("2001-01-01", 32.0), ("2001-01-02", 30.0),
            ("2001-01-03", 33.0), ("2001-01-04", None), ("2001-01-05", 33.0), ("2001-01-06", 33.0),
            ("2001-01-08", 33.0)]
    daily = spark.createDataFrame([("A", dt.date.fromisoformat(d), t) for d, t in days],
                                  "label string, obs_date date, temp_c double")
    assert [tuple(r) for r in series.heatwaves(daily).collect()] == [
        ("A", dt.date(2000, 12, 30), dt.date(2001, 1, 1), 3, 35.0)]
    assert sorted(r.n_days for r in series.heatwaves(daily, min_days=1).collect()) == [1, 1, 2, 3]


def test_single_days_add_up_to_the_hot_days(spark, data_root):
    inputs = Inputs(spark, f"{data_root}/sf0.001")

    def totals(days):
        return {tuple(r) for r in days.groupBy("label").agg(F.sum("n_days").alias("n")).where("n > 0").collect()}

    assert totals(local.heatwaves(spark, inputs, 20.0, min_days=1)) == totals(local.hot_days(spark, inputs, 20.0)) != set()
