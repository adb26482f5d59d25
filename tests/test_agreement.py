"""The coarse grid against the fine one: made-up cells, and a plain search over all pairs."""

import datetime as dt

import pytest

from thermoscope.operators.agreement import source_agreement
from thermoscope.plans import audits
from thermoscope.plans.inputs import Inputs

GRID = "obs_date date, lat double, lon double, temp_c double"


def test_days_with_both_values_count(spark):
    one, two, three = (dt.date(2001, 1, day) for day in (1, 2, 3))
    coarse = [(one, 42.0, -0.5, 10.0), (two, 42.0, -0.5, 14.0), (three, 42.0, -0.5, None), (one, 50.0, 3.0, 1.0)]
    fine = [(one, 41.75, -0.5, 8.0), (one, 42.25, -0.25, 10.0), (one, 42.5, -0.5, 99.0), (one, 42.0, -0.5, None),
            (two, 42.0, -0.75, 17.0), (three, 42.0, -0.5, 5.0)]
    row, = source_agreement(spark.createDataFrame(coarse, GRID), spark.createDataFrame(fine, GRID), 0.25).collect()
    assert tuple(row) == (42.0, -0.5, 2001, 2, -1.0, pytest.approx(5 ** 0.5))


def test_equals_a_search_over_all_pairs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    Inputs(spark, folder, grid="slabs").daily.createOrReplaceTempView("coarse")
    Inputs(spark, folder).daily.createOrReplaceTempView("fine")
    expected = spark.sql("""
        with pair as (select c.lat, c.lon, c.obs_date, c.temp_c - avg(f.temp_c) as off from coarse c join fine f
                      on c.obs_date = f.obs_date and f.lat between c.lat - 0.3D and c.lat + 0.3D
                      and f.lon between c.lon - 0.3D and c.lon + 0.3D
                      where c.temp_c is not null and f.temp_c is not null group by c.lat, c.lon, c.obs_date, c.temp_c)
        select lat, lon, year(obs_date), count(*), avg(off), sqrt(avg(off * off)) from pair group by 1, 2, 3""")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in audits.source_agreement(spark, folder).collect()}
    wanted = {tuple(r)[:3]: tuple(r)[3:] for r in expected.collect()}
    assert found.keys() == wanted.keys() and found
    assert all(found[key] == pytest.approx(wanted[key], abs=1e-9) for key in found)
