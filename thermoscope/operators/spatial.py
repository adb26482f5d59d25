"""Spatial operators: boxes around points, city and region reductions.

A city's value is the plain mean of the grid cells in a square box around it
(edges included): the narrow box (0.25 degrees) when it holds any data on any
date, otherwise the wide one (0.8). Regions use mask weights instead.

Cells are matched to cities with a bucketed range join (equi-join on coarse
spatial buckets, then the exact box test) against the distinct cells only,
never against the daily fact table. Cities with identical cell sets share one
daily reduction, so the large join's fan-out is bounded by geometry.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoscope.functions.dates import year_of
from thermoscope.operators.fanout import expand_to_members, tasks
from thermoscope.staging import stage

DEFAULT_HALF_WIDTHS = (0.25, 0.8)
SQUARE_DEGREES = 2.0
VALUES_AT_ONCE = 4_000_000
_BOX_MEANS = pa.schema([("_rep", pa.string()), ("obs_date", pa.date32()), ("temp_c", pa.float64())])


def grid_box(daily: DataFrame, lat: float, lon: float, half_width: float = 0.25) -> DataFrame:
    """Grid rows whose cell lies in the square of ``half_width`` degrees
    around (lat, lon), edges included, compared in double precision."""
    return daily.where(
        F.col("lat").between(F.lit(lat) - F.lit(half_width), F.lit(lat) + F.lit(half_width))
        & F.col("lon").between(F.lit(lon) - F.lit(half_width), F.lit(lon) + F.lit(half_width)))


def resolve_cities(cities: DataFrame, labels=None) -> DataFrame:
    """``(label, lat, lon)`` of the first row (smallest row_id) per label.

    ``labels``: None for all, a list of names, or a one-column DataFrame.
    Matching is exact; a namesake elsewhere may win.
    """
    cities = _restrict_labels(cities, labels)
    return (cities.groupBy("label")
            .agg(F.min_by("lat", "row_id").alias("lat"),
                 F.min_by("lon", "row_id").alias("lon")))


def _restrict_labels(df: DataFrame, labels) -> DataFrame:
    if labels is None:
        return df
    if isinstance(labels, DataFrame):
        return df.join(labels.select(F.col(labels.columns[0]).alias("label")).distinct(),
                       "label", "left_semi")
    return df.where(F.col("label").isin(list(labels)))


def grid_cells(daily: DataFrame) -> DataFrame:
    """Distinct cells ``(lat, lon, has_value)``: has any non-null value."""
    return daily.groupBy("lat", "lon").agg(
        F.bool_or(F.col("temp_c").isNotNull()).alias("has_value"))


def _inside(h: float) -> Column:
    return (F.col("lat").between(F.col("c_lat") - F.lit(h), F.col("c_lat") + F.lit(h))
            & F.col("lon").between(F.col("c_lon") - F.lit(h), F.col("c_lon") + F.lit(h)))


def city_cells(resolved: DataFrame, daily: DataFrame,
               half_widths: Sequence[float] = DEFAULT_HALF_WIDTHS) -> DataFrame:
    """``(label, lat, lon, half_width)``: cells of each label's chosen box."""
    return choose_cells(resolved, grid_cells(daily), half_widths)


def choose_cells(resolved: DataFrame, known_cells: DataFrame,
                 half_widths: Sequence[float] = DEFAULT_HALF_WIDTHS) -> DataFrame:
    """``city_cells`` from the grid's cells ``(lat, lon, has_value)``.

    The chosen width is the smallest whose box holds a non-null value on some
    date; labels with no value in the widest box get no rows.
    """
    hs = sorted(float(h) for h in half_widths)
    h_max = hs[-1]
    bucket = h_max
    cells = (known_cells
             .withColumn("_bl", F.floor(F.col("lat") / bucket))
             .withColumn("_bo", F.floor(F.col("lon") / bucket)))
    points = (resolved.select(
        "label", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"))
        .withColumn("_bl", F.explode(F.sequence(F.floor((F.col("c_lat") - h_max) / bucket),
                                                F.floor((F.col("c_lat") + h_max) / bucket))))
        .withColumn("_bo", F.explode(F.sequence(F.floor((F.col("c_lon") - h_max) / bucket),
                                                F.floor((F.col("c_lon") + h_max) / bucket)))))
    cell_h = F.lit(None).cast("double")
    for h in reversed(hs):
        cell_h = F.when(_inside(h), F.lit(h)).otherwise(cell_h)
    candidates = (points.join(cells, ["_bl", "_bo"])
                  .withColumn("_cell_h", cell_h)
                  .where(F.col("_cell_h").isNotNull()))
    by_label = Window.partitionBy("label")
    chosen = F.min(F.when(F.col("has_value"), F.col("_cell_h"))).over(by_label)
    return (candidates.withColumn("half_width", chosen)
            .where(F.col("_cell_h") <= F.col("half_width"))
            .select("label", "lat", "lon", "half_width"))


def mask_region_of_cities(cities: DataFrame, weights: DataFrame, half_width: float = 0.25) -> DataFrame:
    """``(row_id, label, listed_region, mask_region, agrees)``: the region whose mask
    has the cell nearest to each gazetteer row, within a square around it. Of equally
    near cells, the larger weight wins, then the smaller name."""
    def bucket(value: Column) -> Column:
        return F.floor(value / half_width)

    def around(centre: str) -> Column:
        return F.explode(F.sequence(bucket(F.col(centre) - half_width), bucket(F.col(centre) + half_width)))

    cells = weights.where("weight > 0").withColumn("_bl", bucket(F.col("lat"))).withColumn("_bo", bucket(F.col("lon")))
    points = (cities.where("lat is not null and lon is not null")
              .select("row_id", F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"))
              .withColumn("_bl", around("c_lat")).withColumn("_bo", around("c_lon")))
    away = F.round(F.hypot(F.col("lat") - F.col("c_lat"), F.col("lon") - F.col("c_lon")), 6)
    nearest = (points.join(cells, ["_bl", "_bo"]).where(_inside(half_width)).groupBy("row_id")
               .agg(F.min(F.struct(away.alias("away"), (-F.col("weight")).alias("order"), "region")).alias("best"))
               .select("row_id", F.col("best.region").alias("mask_region")))
    return cities.join(nearest, "row_id", "left").select(
        "row_id", "label", F.col("region").alias("listed_region"), "mask_region",
        F.coalesce(F.col("region") == F.col("mask_region"), F.lit(False)).alias("agrees"))


def cell_sets(cells: DataFrame, labels=None) -> tuple[DataFrame, DataFrame]:
    """Group labels by identical cell sets.

    Returns ``members (_rep, label)`` and ``set_cells (_rep, lat, lon)``, where
    ``_rep`` is the smallest label of each set. Every label's series equals
    its set's, so series are computed once per set and copied to members at
    the end. The cell list collected per label is bounded by the box size.
    """
    cells = _restrict_labels(cells, labels)
    sets = cells.groupBy("label").agg(
        F.sort_array(F.collect_list(F.struct("lat", "lon"))).alias("_cells"))
    reps = sets.groupBy("_cells").agg(F.min("label").alias("_rep"))
    members = sets.join(reps, "_cells").select("_rep", "label")
    set_cells = (reps.select("_rep", F.explode("_cells").alias("_c"))
                 .select("_rep", F.col("_c.lat").alias("lat"), F.col("_c.lon").alias("lon")))
    return members, set_cells


def _box_means(sets: pa.Table, values: pa.Table) -> pa.Table:
    """Means of the cell sets ``(_rep, _cells)`` on each date of ``values (_cell, _day, temp_c)``.

    The values become a table of cells by dates, and a set adds up its rows there, always
    in the order of its cells, so the same grid gives the same means to the last digit.
    """
    cell, (dates, date) = values["_cell"].to_numpy(), np.unique(values["_day"].to_numpy(), return_inverse=True)
    temp, known = values["temp_c"].to_numpy(), values["temp_c"].is_valid().to_numpy()
    lists = sets["_cells"].combine_chunks()
    members, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    n_cells = 1 + max(cell.max(initial=0), members.max(initial=0))
    place = cell.astype(np.int64) * len(dates) + date
    rows, counts, sums = (np.bincount(place, weights, n_cells * len(dates)).reshape(n_cells, len(dates))
                          for weights in (None, known, np.where(known, temp, 0.0)))
    parts = [_BOX_MEANS.empty_table()]
    step = max(1, VALUES_AT_ONCE // max(1, len(members)))
    for first in range(0, len(dates), step):
        some = slice(first, first + step)
        present, n, total = (np.add.reduceat(of[members, some], starts, axis=0) for of in (rows, counts, sums))
        which, when = np.nonzero(present)
        n, total = n[which, when], total[which, when]
        parts.append(pa.table([
            sets["_rep"].combine_chunks().take(pa.array(which)), pa.array(dates[some][when], pa.int32()).cast(pa.date32()),
            pa.array(total / np.maximum(n, 1), mask=n == 0, from_pandas=False)], schema=_BOX_MEANS))
    return pa.concat_tables(parts)


def set_daily(set_cells: DataFrame, daily: DataFrame) -> DataFrame:
    """``(_rep, obs_date, temp_c)``: plain mean of each cell set per date.

    Neighbouring boxes overlap heavily, so joining values with sets would copy each
    value into every box that contains it. Instead the map is cut into squares of
    ``SQUARE_DEGREES``; a set belongs to the square of its south-western corner. The
    values that a square's sets need come together year by year, and all means of
    that square and year are formed at once. Only values near an edge are copied, and
    the work of one task depends on neither the size of the map nor the number of years.

    The squares of each cell are broadcast: they grow with the map, not with the days.
    """
    corner = Window.partitionBy("_rep")
    square = [F.floor(F.min(c).over(corner) / SQUARE_DEGREES).cast("int").alias(f"_{c}") for c in ("lat", "lon")]
    number = F.dense_rank().over(Window.partitionBy("_lat", "_lon").orderBy("lat", "lon")).alias("_cell")
    placed = stage(set_cells.select("_rep", "lat", "lon", *square).select("*", number))
    year = year_of(F.col("obs_date")).alias("_year")
    sets = (placed.groupBy("_lat", "_lon", "_rep").agg(F.sort_array(F.collect_list("_cell")).alias("_cells"))
            .crossJoin(daily.select(year).distinct()).toDF("_set_lat", "_set_lon", "_rep", "_cells", "_set_year"))
    cells = placed.select("lat", "lon", "_lat", "_lon", "_cell").distinct()
    values = daily.join(F.broadcast(cells), ["lat", "lon"]).select(
        "_lat", "_lon", year, "_cell", F.unix_date("obs_date").alias("_day"), "temp_c")
    n_tasks, by_set, by_value = tasks(daily), ("_set_lat", "_set_lon", "_set_year"), ("_lat", "_lon", "_year")
    return (sets.repartition(n_tasks, *by_set).groupBy(*by_set)
            .cogroup(values.repartition(n_tasks, *by_value).groupBy(*by_value)).applyInArrow(_box_means, "_rep string, obs_date date, temp_c double"))


def to_members(per_set: DataFrame, members: DataFrame, key: str = "label") -> DataFrame:
    """Copy a result keyed by set (its ``key`` column holds the set's
    representative label) to every member label, keeping the column order.
    A salted expansion keeps a crowded set from overloading one task."""
    cols = per_set.columns
    renamed = per_set.withColumnRenamed(key, "_rep")
    out = expand_to_members(renamed, members, ["_rep"])
    return out.select(*[F.col("label").alias(key) if c == key else F.col(c) for c in cols])


def city_daily(cells: DataFrame, daily: DataFrame, labels=None) -> DataFrame:
    """``(label, obs_date, temp_c)``: plain mean of the label's cells per date.

    Labels with the same cell set are reduced once (see ``cell_sets``)."""
    members, set_cells = cell_sets(cells, labels)
    per_set = set_daily(set_cells, daily).withColumnRenamed("_rep", "label")
    return to_members(per_set, members).select("label", "obs_date", "temp_c")


def region_cells(daily: DataFrame, weights: DataFrame) -> DataFrame:
    """Grid rows aligned with mask rows on exact (rounded) coordinates."""
    return (daily.join(weights, ["lat", "lon"])
            .select("region", "obs_date", "lat", "lon", "temp_c", "weight"))


def mask_totals(weights: DataFrame) -> DataFrame:
    """Sum of each region's non-null weights over its whole mask."""
    return weights.groupBy("region").agg(F.sum("weight").alias("mask_total"))


def region_daily(daily: DataFrame, weights: DataFrame, renormalize: bool = False) -> DataFrame:
    """``(region, obs_date, temp_c)``: mask-weighted daily mean.

    The numerator skips missing cells; by default the divisor is the whole
    mask's weight (missing cells pull toward 0, an all-missing day gives 0.0).
    ``renormalize`` divides by the contributing weights instead. A zero
    divisor gives NULL. A region has a row for every date on which any cell
    of its mask (of any weight) has a grid row.

    Masks are dense and mostly zero, so the work is split: only cells with a
    non-zero weight join the grid for the weighted sums, while the dates a
    region covers come from cell classes (cells covered by the same set of
    masks), each grid row joining exactly one class. Both are reduced where the
    grid lies, so only partial results by region and date are shuffled. For this the
    masks' cells are broadcast, however large: they grow with the map, not with the days.
    """
    contributing = weights.where(F.col("weight").isNotNull() & (F.col("weight") != 0))
    both = F.col("temp_c").isNotNull()
    sums = (daily.join(F.broadcast(contributing), ["lat", "lon"])
            .groupBy("region", "obs_date")
            .agg(F.sum(F.when(both, F.col("temp_c") * F.col("weight"))).alias("_num"),
                 F.sum(F.when(both, F.col("weight"))).alias("_used")))
    cell_regions = (weights.groupBy("lat", "lon")
                    .agg(F.sort_array(F.collect_set("region")).alias("_regions")))
    # A class is named by its smallest cell, an exact and stable id.
    classes = (cell_regions.groupBy("_regions")
               .agg(F.min(F.struct("lat", "lon")).alias("_first"))
               .select("_regions", F.col("_first.lat").alias("_clat"),
                       F.col("_first.lon").alias("_clon")))
    cell_class = cell_regions.join(classes, "_regions").select("lat", "lon", "_clat", "_clon")
    class_regions = classes.select("_clat", "_clon", F.explode("_regions").alias("region"))
    covered = (daily.join(F.broadcast(cell_class), ["lat", "lon"])
               .select("_clat", "_clon", "obs_date").distinct()
               .join(class_regions, ["_clat", "_clon"])
               .select("region", "obs_date").distinct())
    days = covered.join(sums, ["region", "obs_date"], "left")
    num = F.coalesce(F.col("_num"), F.lit(0.0))
    if renormalize:
        return days.select("region", "obs_date", F.try_divide(num, F.col("_used")).alias("temp_c"))
    return (days.join(mask_totals(weights), "region")
            .select("region", "obs_date", F.try_divide(num, F.col("mask_total")).alias("temp_c")))


def masked_regions(daily: DataFrame, weights: DataFrame) -> DataFrame:
    """Regions whose mask shares at least one cell with the grid (those with
    regional rows); from the distinct cells, not the daily rows."""
    cells = daily.select("lat", "lon").distinct()
    return weights.join(cells, ["lat", "lon"], "left_semi").select("region").distinct()


def domain_daily(daily: DataFrame) -> DataFrame:
    """``(obs_date, temp_c)``: plain mean of every non-null cell per date."""
    return daily.groupBy("obs_date").agg(F.avg("temp_c").alias("temp_c"))
