"""Nearest cities, climate analogues and briefing texts on small made-up tables."""

import math
import random

from pyspark.sql import functions as F
from thermoscope.operators import nearest, spatial


def km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return round(2 * 6371 * math.asin(math.sqrt(min(h, 1))), 3)


def test_nearest_cities_match_brute_force(spark):
    draw = random.Random(1)
    places = {f"p{i}": (round(40 + draw.random(), 5), round(draw.random(), 5)) for i in range(60)}
    places |= {"east": (-10.0, 180.0), "west": (-10.0, -180.0), "twin a": (40.5, 0.5), "twin b": (40.5, 0.5),
               "twin c": (40.5, 0.5), "pole": (-90.0, 12.0)}
    expected = {(a, *min((km(p, q), b) for b, q in places.items() if b != a)[::-1]) for a, p in places.items()}
    table = spark.createDataFrame([(n, *p) for n, p in places.items()], "label string, lat double, lon double")
    assert {tuple(r) for r in nearest.nearest_cities(table).collect()} == expected
    assert nearest.nearest_cities(table.where("label = 'pole'")).count() == 0
    assert [r.distance_km for r in nearest.nearest_cities(table.where("label in ('pole', 'east')")).collect()] == [
        km(places["pole"], places["east"])] * 2


def test_analogues_need_twelve_months(spark):
    def climate(rows):
        return spark.createDataFrame([(label, m, value + m) for label, value, months in rows for m in range(1, months + 1)],
                                     "label string, month int, temp_c double")

    past = nearest.climate_profiles(climate([("a", 10.0, 12), ("b", 12.0, 12), ("c", 12.0, 12), ("d", 14.0, 11)]))
    recent = nearest.climate_profiles(climate([("a", 12.5, 12), ("b", 13.0, 11), ("d", 50.0, 12)]))
    rows = {tuple(r) for r in nearest.climate_analogues(past, recent).collect()}
    assert rows == {("a", "b", 0.5, 2.5), ("d", "b", 38.0, None)}


def test_the_nearest_masked_cell_names_the_region(spark):
    cities = spark.createDataFrame([(1, "x", 45.0, 5.0, "North"), (2, "x", 45.25, 5.0, "North"), (3, "y", 50.0, 5.0, None)],
                                   "row_id long, label string, lat double, lon double, region string")
    weights = spark.createDataFrame(
        [("South", 45.0, 5.0, 0.25), ("North", 45.0, 5.0, 0.75), ("East", 45.1, 5.0, 1.0), ("West", 45.0, 5.0, 0.0)],
        "region string, lat double, lon double, weight double")
    assert {tuple(r)[0::3] + (r.agrees,) for r in spatial.mask_region_of_cities(cities, weights).collect()} == {
        (1, "North", True), (2, "East", False), (3, None, False)}


def test_partners_farther_than_one_already_met_are_not_compared(spark):
    def points(name, rows):
        return spark.createDataFrame([(n, x, [x, 0.0, 0.0]) for n, x in rows], f"{name} string, data double, at array<double>")

    away = F.abs(F.col("data") - F.col("partner_data"))
    gap = F.when(away > 0.3, F.raise_error(F.lit("too far to be compared"))).otherwise(away)
    found = nearest.nearest(points("seeker", [("s", 0.0)]), points("partner", [("a", 0.15), ("b", 0.5)]), gap, 4, 0.1, 10.0)
    assert found.collect() == [("s", "a", 0.15)]
