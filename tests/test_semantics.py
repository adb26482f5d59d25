"""Hand-worked cases for the rules that are easy to get wrong. All rows are
built here; names and values are made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermoscope.operators import compare, indicators, series, spatial
from thermoscope.operators.fanout import expand_to_members
from thermoscope.sources.cities import city_ingest
from thermoscope.sources.grid import grid_ingest
from thermoscope.schemas import CITY_POINTS, GRID_READINGS

D = dt.date
TS = dt.datetime


def daily_df(spark, rows, key="label"):
    return spark.createDataFrame(rows, f"{key} string, obs_date date, temp_c double")


def annual_df(spark, rows):
    return spark.createDataFrame(rows, "label string, year int, temp_c double")


def counts_df(spark, counts, first_year=2000):
    return spark.createDataFrame([("X", first_year + i, n) for i, n in enumerate(counts)],
                                 "label string, year int, n_days bigint")


def test_region_cleaning(spark):
    raw = spark.createDataFrame(
        [(1, "A", 0.0, 0.0, None), (2, "B", 0.0, 0.0, " Bretagne\t"), (3, "C", 0.0, 0.0, "  "),
         (4, "D", 0.0, 0.0, " Val d'Orbe "), (5, "E", 0.0, 0.0, "Haute  Sarvène")],
        CITY_POINTS)
    got = {r.label: r.region for r in city_ingest(raw).collect()}
    assert got == {"A": "Hors Region", "B": "Bretagne", "C": "", "D": "Val d'Orbe",
                   "E": "Haute  Sarvène"}


def readings(spark, rows):
    return spark.createDataFrame(rows, GRID_READINGS)


def test_grid_ingest_revisions_ties_and_units(spark):
    day = TS(2000, 1, 1)
    r1, r2 = TS(2024, 1, 1), TS(2025, 1, 1)
    rows = [
        (day, 42.099998474121094, 1.0, 280.0, "f1", r1),   # float32 spelling of 42.1
        (day, 42.1, 1.0, 290.0, "rev", r2),                # later revision wins
        (day, 42.2, 1.0, 281.0, "f1", r1),
        (day, 42.2, 1.0, 283.0, "f2", r1),                 # same delivery time: largest wins
        (day, 42.3, 1.0, float("nan"), "f1", r1),          # missing
        (day, 42.4, 1.0, 500.0, "f1", r1),                 # out of range once in Celsius
        (TS(2000, 1, 1, 12), 42.2, 1.0, 285.0, "st", r1),   # sub-daily reading, same date
    ]
    got = {(r.lat): r.temp_c for r in grid_ingest(readings(spark, rows)).collect()}
    k = lambda v: float(np.float32(v) - np.float32(273.15))
    assert got[42.1] == pytest.approx(k(290.0))
    assert got[42.2] == pytest.approx((k(283.0) + k(285.0)) / 2)
    assert got[42.3] is None and got[42.4] is None


def test_grid_ingest_celsius_input_is_left_alone(spark):
    rows = [(TS(2000, 1, 1), 42.0, 1.0, 12.5, "f", TS(2024, 1, 1)),
            (TS(2000, 1, 2), 42.0, 1.0, 80.0, "f", TS(2024, 1, 1))]
    got = sorted((r.obs_date, r.temp_c) for r in grid_ingest(readings(spark, rows)).collect())
    assert got == [(D(2000, 1, 1), 12.5), (D(2000, 1, 2), None)]


def test_city_cells_edge_and_widening(spark):
    resolved = spark.createDataFrame([("X", 45.0, 2.0)], "label string, lat double, lon double")
    near, far = (45.25, 2.0), (45.5, 2.0)

    def run(near_values):
        rows = [(D(2000, 1, i + 1), *near, v) for i, v in enumerate(near_values)]
        rows += [(D(2000, 1, i + 1), *far, 20.0) for i in range(len(near_values))]
        daily = spark.createDataFrame(rows, "obs_date date, lat double, lon double, temp_c double")
        cells = spatial.city_cells(resolved, daily)
        return sorted((r.obs_date, r.temp_c) for r in spatial.city_daily(cells, daily).collect())

    assert run([10.0, 10.0]) == [(D(2000, 1, 1), 10.0), (D(2000, 1, 2), 10.0)]
    assert run([None, None]) == [(D(2000, 1, 1), 20.0), (D(2000, 1, 2), 20.0)]
    assert run([None, 10.0]) == [(D(2000, 1, 1), None), (D(2000, 1, 2), 10.0)]


def test_region_daily_divides_by_whole_mask(spark):
    daily = spark.createDataFrame(
        [(D(2000, 1, 1), 1.0, 1.0, 10.0), (D(2000, 1, 1), 1.0, 2.0, 20.0),
         (D(2000, 1, 1), 1.0, 3.0, None), (D(2000, 1, 2), 1.0, 1.0, None),
         (D(2000, 1, 2), 1.0, 2.0, None), (D(2000, 1, 2), 1.0, 3.0, None)],
        "obs_date date, lat double, lon double, temp_c double")
    weights = spark.createDataFrame([("R", 1.0, 1.0, 1.0), ("R", 1.0, 2.0, 3.0), ("R", 1.0, 3.0, 4.0)],
                                    "region string, lat double, lon double, weight double")
    plain = {r.obs_date: r.temp_c for r in spatial.region_daily(daily, weights).collect()}
    renorm = {r.obs_date: r.temp_c for r in spatial.region_daily(daily, weights, True).collect()}
    assert plain == {D(2000, 1, 1): 8.75, D(2000, 1, 2): 0.0}
    assert renorm == {D(2000, 1, 1): 17.5, D(2000, 1, 2): None}


def test_annual_spine_and_long_term_mean(spark):
    d = daily_df(spark, [("X", D(2000, 1, 1), 0.0), ("X", D(2000, 1, 2), 0.0),
                         ("X", D(2000, 1, 3), 0.0), ("X", D(2002, 1, 1), 8.0)])
    annual = series.annual_mean(d)
    assert sorted((r.year, r.temp_c) for r in annual.collect()) == [(2000, 0.0), (2001, None), (2002, 8.0)]
    assert series.long_term_mean(annual).collect()[0].mean_c == 4.0


def test_record_high_earliest_date(spark):
    d = daily_df(spark, [("X", D(2000, 8, 1), None), ("X", D(2000, 8, 2), 35.0),
                         ("X", D(2000, 8, 3), 35.0)])
    r = series.record_high(d).collect()[0]
    assert (r.record_c, r.record_date, r.record_year) == (35.0, D(2000, 8, 2), 2000)


def test_hot_and_frost_days_are_strict(spark):
    d = daily_df(spark, [("X", D(2000, 1, i + 1), v) for i, v in enumerate([30.0, 30.5, None, 0.0, -0.5])])
    assert series.hot_days(d).collect()[0].n_days == 1
    assert series.frost_days(d).collect()[0].n_days == 1


def test_december_is_winter_of_its_own_year(spark):
    d = daily_df(spark, [("X", D(2000, 1, 1), 2.0), ("X", D(2000, 12, 1), 6.0), ("X", D(2001, 1, 1), 10.0)])
    got = {(r.year, r.season): r.temp_c for r in series.seasonal_means(d).collect()}
    assert got == {(2000, "Hiver"): 4.0, (2001, "Hiver"): 10.0}


def test_zoom_envelope(spark):
    d = daily_df(spark, [("X", D(1990, 1, 1), 0.0), ("X", D(1990, 6, 1), 20.0),
                         ("X", D(2003, 1, 1), 5.0), ("X", D(2003, 6, 1), 30.0)])
    r = series.zoom_envelope(d, 2003).collect()[0]
    assert (r.low_c, r.high_c) == (-2.0, 32.0)
    r = series.zoom_envelope(d, 2010).collect()[0]
    assert (r.low_c, r.high_c) == (0.0, 40.0)


def test_annual_anomaly_and_warming_delta(spark):
    a = annual_df(spark, [("X", 1950, 10.0), ("X", 1980, 12.0), ("X", 1981, 14.0)])
    got = sorted((r.year, r.anomaly_c, r.is_warm) for r in indicators.annual_anomaly(a).collect())
    assert got == [(1950, -1.0, False), (1980, 1.0, True), (1981, 3.0, True)]
    seven = annual_df(spark, [("X", 2000 + i, 10.0 + i) for i in range(7)])
    assert indicators.warming_delta(seven).collect()[0].delta_c == 2.0
    holed = annual_df(spark, [("X", 2000, None)] + [("X", 2000 + i, 10.0 + i) for i in range(1, 7)])
    assert indicators.warming_delta(holed).collect()[0].delta_c == 1.5


def test_hot_day_spans(spark):
    assert indicators.recent_hot_days(counts_df(spark, [0, 4, 0, 0, 6, 3, 0, 0])).collect()[0].n_days == 2
    assert indicators.recent_hot_days(counts_df(spark, [0, 0, 0])).collect()[0].n_days is None
    gain = indicators.summer_lengthening(counts_df(spark, [30, 17] + [10] * 10)).collect()[0]
    assert gain.gain_days == -2


def test_smoothed_hot_days(spark):
    got = sorted((r.year, r.smooth) for r in indicators.smoothed_hot_days(
        counts_df(spark, [0, 5, 10, 0, 5, 10])).collect())
    assert [s for _, s in got] == [None, None, 4.0, 6.0, None, None]


def test_monthly_anomaly_pools_baseline_days(spark):
    d = daily_df(spark, [("X", D(1950, 1, 1), 0.0), ("X", D(1950, 1, 2), 0.0), ("X", D(1950, 1, 3), 0.0),
                         ("X", D(1951, 1, 1), 4.0), ("X", D(2000, 1, 1), 5.0)])
    got = sorted((r.year, r.anomaly_c) for r in indicators.monthly_anomaly(d).collect())
    assert got == [(1950, -1.0), (1951, 3.0), (2000, 4.0)]


def monthly_df(spark, rows):
    return spark.createDataFrame([(c, D(y, 1, 1), y, t) for c, y, t in rows],
                                 "country string, obs_date date, year int, temp_c double")


def test_swapping_a_pair_swaps_columns(spark):
    annual = annual_df(spark, [("P", 2000, 1.0), ("P", 2001, 2.0), ("Q", 2001, 5.0)])
    ab = compare.compare_annual(annual, compare.as_pairs(spark, [("P", "Q")])).collect()
    ba = compare.compare_annual(annual, compare.as_pairs(spark, [("Q", "P")])).collect()
    assert sorted((r.year, r.temp_a, r.temp_b) for r in ab) == \
        sorted((r.year, r.temp_b, r.temp_a) for r in ba) == [(2000, 1.0, None), (2001, 2.0, 5.0)]


def test_salted_expansion_equals_plain_join(spark):
    series_df = spark.createDataFrame([(k, t) for k in range(3) for t in range(4)], "k int, t int")
    members = spark.createDataFrame([(0, f"m{i}") for i in range(50)] + [(1, "x"), (5, "orphan")],
                                    "k int, m string")
    salted = expand_to_members(series_df, members, ["k"], members_per_task=7)
    plain = series_df.join(members, "k")
    assert sorted(salted.select("k", "t", "m").collect()) == sorted(plain.select("k", "t", "m").collect())


def test_percentiles_are_ranks_of_the_values(spark):
    values = [float((i * 37) % 101) for i in range(500)] + [None]
    d = daily_df(spark, [("X", D(2000, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)])
    r = series.daily_percentiles(d).collect()[0]
    ordered = sorted(v for v in values if v is not None)
    n = len(ordered)
    for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
        ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
        assert any(abs(i - q * n) <= 0.01 * n + 1 for i in ranks)
    assert r.p10 <= r.p50 <= r.p90


def test_unit_probe_skips_a_first_day_whose_winners_are_missing(spark):
    # Day 1's only value is superseded by a missing revision, so the first
    # kept value is day 2's 281 K: the table is in kelvin.
    rows = [(TS(2000, 1, 1), 42.0, 1.0, 12.0, "f", TS(2024, 1, 1)),
            (TS(2000, 1, 1), 42.0, 1.0, float("nan"), "rev", TS(2025, 1, 1)),
            (TS(2000, 1, 2), 42.0, 1.0, 281.0, "f", TS(2024, 1, 1))]
    got = sorted((r.obs_date, r.temp_c) for r in grid_ingest(readings(spark, rows)).collect())
    assert got[0] == (D(2000, 1, 1), None)
    assert got[1][1] == pytest.approx(float(np.float32(281.0) - np.float32(273.15)))


def test_a_box_across_two_bands_of_latitude_is_one_mean(spark):
    edge = 45.0
    daily = spark.createDataFrame([(dt.date(2000, 1, 1), edge + d, 1.0, t) for d, t in ((-0.1, 3.0), (0.0, 6.0), (0.1, 12.0))],
                                  "obs_date date, lat double, lon double, temp_c double")
    cells = daily.select(F.lit("A").alias("label"), "lat", "lon")
    assert [r.temp_c for r in spatial.city_daily(cells, daily).collect()] == [7.0]
