"""Trends, breaks, rare heat, heatwave areas and the grid's history on small made-up
series and grids, against plain versions in Python."""

import datetime as dt
import math
import random
from itertools import combinations, groupby
from statistics import mean, median

import pytest

from thermoscope.operators import areas, trends
from thermoscope.plans import trends as jobs
from thermoscope.plans.inputs import Inputs
from thermoscope.sources import grid

ANNUAL = "label string, year int, temp_c double"


def yearly_rows():
    draw = random.Random(1)
    rows = [("warm", 1950 + i, 10 + 0.05 * i + draw.random()) for i in range(40)]
    rows += [("gaps", y, float(draw.randint(0, 3))) for y in range(1900, 1960) if draw.random() < 0.6]
    rows += [("flat", 2000 + i, 5.0) for i in range(6)] + [("two", 2000, 1.0), ("two", 2010, None), ("two", 2020, 2.0)]
    return [*rows, ("one", 2000, 3.0), ("jump", 2001, 1.0), ("jump", 2002, 1.0), ("jump", 2003, 4.0), ("jump", 2004, 4.0)]


def series_of(rows):
    known = sorted(r for r in rows if r[2] is not None)
    return {label: [(y, t) for _, y, t in own] for label, own in groupby(known, key=lambda r: r[0])}


def test_trends_and_breaks(spark):
    rows = yearly_rows()
    annual = spark.createDataFrame(rows, ANNUAL)
    found = {r.label: r for r in trends.warming_significance(annual).collect()}
    breaks = {r.label: r for r in trends.climate_breaks(annual).collect()}
    known = {label: own for label, own in series_of(rows).items() if len(own) > 1}
    assert found.keys() == breaks.keys() == known.keys() == {"warm", "gaps", "flat", "two", "jump"}
    for label, own in known.items():
        n, temps = len(own), [round(t, 6) for _, t in own]
        pairs = list(combinations(own, 2))
        s = sum((b[1] > a[1]) - (b[1] < a[1]) for a, b in pairs)
        v = (n * (n - 1) * (2 * n + 5) - sum(g * (g - 1) * (2 * g + 5) for g in map(temps.count, set(temps)))) / 18
        z = (s - (s > 0) + (s < 0)) / math.sqrt(v) if s else 0
        row = found[label]
        assert (row.n_years, row.significant) == (n, abs(z) > 1.96)
        assert (row.decade_c, row.z) == pytest.approx((10 * median((b[1] - a[1]) / (b[0] - a[0]) for a, b in pairs), z))
        ranks = [sum(u < t for u in temps) + (temps.count(t) + 1) / 2 for t in temps]
        u = [2 * sum(ranks[:k]) - k * (n + 1) for k in range(1, n)]
        k = max(range(1, n), key=lambda k: (abs(u[k - 1]), -k))
        row = breaks[label]
        if len(set(temps)) == 1:
            assert tuple(row)[1:] == (None, None, None, 1.0)
        else:
            assert row.break_year == own[k][0]
            assert tuple(row)[2:] == pytest.approx((mean(t for _, t in own[:k]), mean(t for _, t in own[k:]),
                                                    min(1, 2 * math.exp(-6 * u[k - 1] ** 2 / (n ** 3 + n ** 2)))))
    assert breaks["jump"].break_year == 2003


def test_return_levels(spark):
    draw = random.Random(2)
    rows = [("a", dt.date(1950 + i % 76, 7, 1 + i // 76), 30 + draw.gauss(0, 2)) for i in range(300)]
    rows += [("b", dt.date(1960 + i, 7, 1), 30.0) for i in range(5)] + [("c", dt.date(1960, 7, 1), 1.0)]
    daily = spark.createDataFrame(rows, "label string, obs_date date, temp_c double")
    found = {(r.label, r.period): tuple(r)[2:] for r in trends.return_levels(daily).collect()}
    assert found.keys() == {("a", "past"), ("a", "recent"), ("b", "past")} and found["b", "past"] == (5, None, None)
    for period, (first, last) in {"past": (1950, 1980), "recent": (1995, 2025)}.items():
        xs = sorted(max(t for label, d, t in rows if label == "a" and d.year == y) for y in range(first, last + 1))
        n = len(xs)
        b0, b1 = mean(xs), mean(x * i / (n - 1) for i, x in enumerate(xs))
        b2 = mean(x * i * (i - 1) / ((n - 1) * (n - 2)) for i, x in enumerate(xs))
        s = 2 * b1 - b0
        c = 2 / (3 + (6 * b2 - 6 * b1 + b0) / s) - math.log(2) / math.log(3)
        k = 7.859 * c + 2.9554 * c * c
        a = s * k / ((1 - 2 ** -k) * math.gamma(1 + k))
        m = b0 - a * (1 - math.gamma(1 + k)) / k
        assert found["a", period] == pytest.approx((n, *[m + a * (1 - (-math.log(1 - 1 / t)) ** k) / k for t in (20, 50)]))


def test_heatwave_areas(spark):
    draw = random.Random(4)
    start = dt.date(2000, 1, 25)
    rows = {(start + dt.timedelta(d), round(42 + y / 10, 4), round(-0.3 + x / 10, 4)): draw.choice([20.0, 30.0, None, 31.0 + d / 7])
            for d in range(14) for y in range(7) for x in range(7) if draw.random() < 0.45}
    hot = {key: t for key, t in rows.items() if t and t > 30}
    left, expected = set(hot), set()
    while left:
        area, edge = set(), [left.pop()]
        while edge:
            day, lat, lon = edge.pop()
            area.add((day, lat, lon))
            near = {p for p in left if abs((p[0] - day).days) <= 1 and round(abs(p[1] - lat), 4) <= 0.1
                    and round(abs(p[2] - lon), 4) <= 0.1}
            left -= near
            edge += near
        first, last = min(area), max(d for d, _, _ in area)
        ends = [[mean(p[i] for p in area if p[0] == day) for i in (1, 2)] for day in (first[0], last)]
        expected.add((*first, last, len({p[1:] for p in area}), len(area), max(hot[p] for p in area),
                      *[round(c, 6) for end in ends for c in end]))
    daily = spark.createDataFrame([(*key, t) for key, t in rows.items()], "obs_date date, lat double, lon double, temp_c double")
    found = areas.heatwave_areas(daily).collect()
    assert {(*r[:7], *[round(c, 6) for c in r[7:]]) for r in found} == expected and len(expected) > 3
    assert areas.heatwave_areas(daily.where("false")).count() == 0


def test_history_gives_every_past_grid(spark):
    draw = random.Random(6)
    moments = [dt.datetime(2001, 1, 1, h) for h in range(6)]
    rows = [(dt.datetime(2000, 1, draw.randint(1, 2), draw.choice([0, 0, 6, 12])), 40.0 + draw.randint(0, 1) / 10, 3.0,
             draw.choice([280.5, 290.25, 300.0, 999.0, None, float("nan")]), "f", draw.choice(moments)) for _ in range(120)]
    raw = spark.createDataFrame(rows, "time timestamp, latitude double, longitude double, t2m float, source_file string, received_at timestamp")
    history = grid.grid_history(raw, "K").cache()
    for moment in [moments[0] - dt.timedelta(1), *moments]:
        then = {tuple(r) for r in grid.grid_known_at(history, moment).collect()}
        assert then == {tuple(r) for r in grid.grid_ingest(raw.where(raw.received_at <= moment), "K").collect()}
    assert history.where("known_to IS NULL").count() == grid.grid_ingest(raw, "K").count()


def test_rankings_and_restated_figures_keep_their_bounds(spark, data_root):
    inputs = Inputs(spark, f"{data_root}/sf0.001")
    ranked = jobs.region_city_ranking(spark, inputs).collect()
    assert ranked and all(1 <= rank <= r.n_cities for r in ranked for rank in (r.mean_rank, r.delta_rank, r.hot_rank) if rank)
    for r in ranked:
        assert r.mean_rank == 1 + sum(o.region == r.region and round(o.mean_c, 6) > round(r.mean_c, 6) for o in ranked)
    late = jobs.restated_figures(spark, f"{data_root}/sf0.001", dt.datetime(2100, 1, 1)).collect()
    assert late and not any(r.restated for r in late) and all(r.then_hot == r.now_hot for r in late)
