"""Properties of the indicators on generated daily series (values are made
up for the tests): input order and partitioning change nothing, a constant
shift leaves anomalies unchanged, baseline anomalies average to zero,
counts are monotone in the threshold, and the staged plans keep Python out
of the hot path and never window over the whole table."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from thermoscope.operators import indicators, series, spatial

BASE = dt.date(1948, 1, 1)

day_values = st.lists(
    st.tuples(st.integers(0, 40 * 365), st.one_of(st.none(), st.floats(-30, 45, allow_nan=False))),
    min_size=1, max_size=60, unique_by=lambda t: t[0])


def frame(spark, values, label="X"):
    rows = [(label, BASE + dt.timedelta(days=d), v) for d, v in values]
    return spark.createDataFrame(rows, "label string, obs_date date, temp_c double")


def as_set(df):
    return sorted(tuple(None if v is None else (round(v, 9) if isinstance(v, float) else v)
                        for v in r) for r in df.collect())


@settings(max_examples=10, deadline=None)
@given(values=day_values)
def test_order_and_partitioning_change_nothing(spark, values):
    a = frame(spark, values)
    b = frame(spark, list(reversed(values))).repartition(3)
    for op in (series.annual_mean, series.hot_days, series.monthly_matrix, series.record_high):
        assert as_set(op(a)) == as_set(op(b))


@settings(max_examples=10, deadline=None)
@given(values=day_values, shift=st.floats(-10, 10, allow_nan=False))
def test_constant_shift_leaves_anomalies(spark, values, shift):
    a = indicators.annual_anomaly(series.annual_mean(frame(spark, values)))
    shifted = [(d, None if v is None else v + shift) for d, v in values]
    b = indicators.annual_anomaly(series.annual_mean(frame(spark, shifted)))
    ra = {r.year: r.anomaly_c for r in a.collect()}
    rb = {r.year: r.anomaly_c for r in b.collect()}
    assert ra.keys() == rb.keys()
    for y in ra:
        assert (ra[y] is None) == (rb[y] is None)
        if ra[y] is not None:
            assert abs(ra[y] - rb[y]) < 1e-6


@settings(max_examples=10, deadline=None)
@given(values=day_values)
def test_baseline_anomalies_average_to_zero(spark, values):
    a = indicators.annual_anomaly(series.annual_mean(frame(spark, values)))
    base = a.where(F.col("year").between(1950, 1980) & F.col("anomaly_c").isNotNull())
    mean = base.agg(F.avg("anomaly_c")).first()[0]
    assert mean is None or abs(mean) < 1e-6


@settings(max_examples=10, deadline=None)
@given(values=day_values, t=st.integers(-10, 40))
def test_counts_are_monotone_in_threshold(spark, values, t):
    d = frame(spark, values)
    lo = {r.year: r.n_days for r in series.hot_days(d, float(t)).collect()}
    hi = {r.year: r.n_days for r in series.hot_days(d, float(t + 1)).collect()}
    assert all(hi[y] <= lo[y] for y in lo)
    flo = {r.year: r.n_days for r in series.frost_days(d, float(t)).collect()}
    fhi = {r.year: r.n_days for r in series.frost_days(d, float(t + 1)).collect()}
    assert all(fhi[y] >= flo[y] for y in flo)


def test_plans_stay_in_the_jvm_and_partition_windows(spark):
    daily = spark.createDataFrame(
        [(BASE + dt.timedelta(days=i), 45.0 + (i % 3) / 10, 2.0, float(i % 40)) for i in range(90)],
        "obs_date date, lat double, lon double, temp_c double")
    resolved = spark.createDataFrame([("X", 45.1, 2.0)], "label string, lat double, lon double")
    cells = spatial.city_cells(resolved, daily)
    city = spatial.city_daily(cells, daily)
    for df in (city, indicators.warming_delta(series.annual_mean(city)),
               indicators.smoothed_hot_days(series.hot_days(city))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "SinglePartition" not in plan
