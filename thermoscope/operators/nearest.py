"""Nearest partner searches without comparing all pairs.

Points are put into cubes of a small edge, and each looks for partners in its own
cube and the 26 around it. Those that find none near enough look again with a larger
edge. Points that are still looking are by then far from all others, so few of
them share a cube, and large cubes don't mean many comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.staging import stage

EARTH_RADIUS_KM = 6371.0
_GROWTH = 4


def _cube(edge: float, steps: tuple[Column, ...] | None = None) -> Column:
    places = [F.floor(F.col("at")[i] / edge) for i in range(3)]
    return F.struct(*[(p + s if steps else p).alias(f"c{i}")
                      for i, (p, s) in enumerate(zip(places, steps or (None,) * 3))])


def nearest(seekers: DataFrame, targets: DataFrame, gap: Column, decimals: int, edge: float,
            extent: float) -> DataFrame:
    """``(seeker, partner, gap)``: each seeker's target with the smallest gap, rounded
    to ``decimals``; of equal ones, the smallest name.

    ``seekers`` has ``seeker`` and ``targets`` has ``partner``; both have ``at``, three
    coordinates, and ``data``. ``gap`` compares ``data`` with ``partner_data``. It may not be
    smaller than the distance of the coordinates nor larger than ``extent``; null
    rules a pair out. Seekers without any partner are left out.
    """
    steps = F.array(*[F.lit(s) for s in (-1, 0, 1)])
    partners = targets.select("partner", F.col("data").alias("partner_data"), "at")
    # Whoever has met a partner only looks at those whose coordinates are no farther away than its gap.
    looking, found = seekers.select("seeker", "data", "at", F.lit(float("inf")).alias("within")), None
    apart = F.sqrt(sum(((F.col("at")[i] - F.col("partner_at")[i]) ** 2 for i in range(3)), F.lit(0.0)))
    while True:
        around = (looking.withColumn("_x", F.explode(steps)).withColumn("_y", F.explode(steps))
                  .withColumn("_z", F.explode(steps))
                  .select("seeker", "data", "at", "within", _cube(edge, (F.col("_x"), F.col("_y"), F.col("_z"))).alias("cube")))
        pairs = (around.join(partners.select("partner", "partner_data", F.col("at").alias("partner_at"),
                                             _cube(edge).alias("cube")), "cube")
                 .where(apart <= F.col("within")))
        best = stage(pairs.select("seeker", "partner", F.round(gap, decimals).alias("gap")).where("gap is not null")
                     .groupBy("seeker").agg(F.min(F.struct("gap", "partner")).alias("best"))
                     .select("seeker", "best.partner", "best.gap"))
        # Anything closer than the edge was compared; so were all that round to the same gap.
        settled = best if edge > extent else best.where(F.col("gap") + 10.0 ** -decimals < edge)
        found = settled if found is None else found.union(settled)
        if edge > extent:
            return found
        met = best.select("seeker", (F.col("gap") + 10.0 ** -decimals).alias("met"))
        looking = stage(looking.join(settled, "seeker", "left_anti").join(met, "seeker", "left")
                        .select("seeker", "data", "at", F.coalesce("met", "within").alias("within")))
        if looking.isEmpty():
            return found
        edge *= _GROWTH


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on a sphere of the Earth's mean radius."""
    half_lat = F.sin(F.radians(lat_b - lat_a) / 2)
    half_lon = F.sin(F.radians(lon_b - lon_a) / 2)
    h = half_lat * half_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_lon * half_lon
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_cities(resolved: DataFrame) -> DataFrame:
    """``(label_a, label_b, distance_km)``: each label's nearest other label, however
    far away. Labels in one place are searched for once; a label's own place offers
    it the smallest other label there."""
    lat, lon = F.radians("lat"), F.radians("lon")
    places = stage(resolved.groupBy("lat", "lon").agg(F.min("label").alias("first")).select(
        "first", F.struct("lat", "lon").alias("data"),
        F.array(*[EARTH_RADIUS_KM * c for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]).alias("at")))
    data, other = F.col("data"), F.col("partner_data")
    gap = F.when(F.col("seeker") != F.col("partner"),
                 great_circle_km(data["lat"], data["lon"], other["lat"], other["lon"]))
    away = nearest(places.withColumnRenamed("first", "seeker"), places.withColumnRenamed("first", "partner"),
                   gap, 3, 0.1, 4 * EARTH_RADIUS_KM)
    labels = resolved.join(places.select("first", "data.lat", "data.lon"), ["lat", "lon"]).select("label", "first")
    second = (labels.where("label <> first").groupBy("first").agg(F.min("label").alias("second")))
    here = F.when(F.col("label") != F.col("first"), F.col("first")).otherwise(F.col("second"))
    options = F.array_compact(F.array(
        F.when(here.isNotNull(), F.struct(F.lit(0.0).alias("km"), here.alias("label_b"))),
        F.when(F.col("partner").isNotNull(), F.struct(F.col("gap").alias("km"), F.col("partner").alias("label_b")))))
    return (labels.join(second, "first", "left").join(away.withColumnRenamed("seeker", "first"), "first", "left")
            .select(F.col("label").alias("label_a"), F.array_min(options).alias("best")).where("best is not null")
            .select("label_a", "best.label_b", F.col("best.km").alias("distance_km")))


def climate_profiles(climatology: DataFrame) -> DataFrame:
    """``(label, data, at)``: the twelve monthly values of labels that have them all. ``at``
    holds their mean and yearly wave, scaled so that two profiles are never
    closer than these are."""
    months = F.transform(F.array_sort(F.collect_list(F.struct("month", "temp_c"))), lambda m: m["temp_c"])
    profiles = (climatology.where("temp_c is not null").groupBy("label").agg(months.alias("data"))
                .where(F.size("data") == 12))

    def along(weight) -> Column:
        return F.aggregate(F.sequence(F.lit(0), F.lit(11)), F.lit(0.0),
                           lambda total, i: total + F.get("data", i) * weight(i) / 12)

    turn = 3.141592653589793 / 6
    return profiles.select("label", "data", F.array(
        along(lambda i: F.lit(1.0)), along(lambda i: F.sqrt(F.lit(2.0)) * F.cos(i * turn)),
        along(lambda i: F.sqrt(F.lit(2.0)) * F.sin(i * turn))).alias("at"))


def _profile_gap(a: Column, b: Column) -> Column:
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, s: total + s) / 12)


def climate_analogues(past: DataFrame, recent: DataFrame) -> DataFrame:
    """``(label, analogue, gap_c, own_gap_c)``: for each recent profile, the label whose
    past profile is most like it, and the gap to the label's own past."""
    gap = _profile_gap(F.col("data"), F.col("partner_data"))
    best = nearest(recent.withColumnRenamed("label", "seeker"), past.withColumnRenamed("label", "partner"),
                   gap, 4, 0.1, 1000.0)
    own = (recent.join(past.select("label", F.col("data").alias("partner_data")), "label")
           .select("label", F.round(gap, 4).alias("own_gap_c")))
    return (best.select(F.col("seeker").alias("label"), F.col("partner").alias("analogue"), F.col("gap").alias("gap_c"))
            .join(own, "label", "left"))
