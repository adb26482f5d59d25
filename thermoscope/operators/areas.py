"""Heatwaves as areas that grow, shrink and move over the map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoscope.operators import series
from thermoscope.operators.components import components
from thermoscope.staging import stage

CELL = ("lat", "lon")


def _touching_runs(runs: DataFrame, step: float) -> DataFrame:
    """Pairs of runs in neighbouring cells (at most ``step`` apart both ways) that share a
    day or follow each other. Runs meet by month and by square of cells, so no cell's
    history is compared with that of another as a whole."""
    width = step + 0.001  # neighbours are in the same square or in adjacent ones
    lasting = runs.withColumn("until", F.date_add("end_date", 1)).select(
        "run", "lat", "lon", "start_date", "until", F.floor(F.col("lat") / width).alias("y"),
        F.floor(F.col("lon") / width).alias("x"),
        F.explode(F.sequence(F.trunc("start_date", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH")))
        .alias("month"))
    around = F.explode(F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"))
                                 for dy in (-1, 0, 1) for dx in (-1, 0, 1)]))
    moved = lasting.withColumn("by", around).select(
        *[F.col(c).alias(f"other_{c}") for c in ("run", "lat", "lon", "start_date", "until")], "month",
        (F.col("y") + F.col("by.dy")).alias("y"), (F.col("x") + F.col("by.dx")).alias("x"))

    def near(coordinate: str):
        return F.abs(F.round(F.col(coordinate) - F.col(f"other_{coordinate}"), 4)) <= step

    return (lasting.join(moved.hint("merge"), ["month", "y", "x"])
            .where((F.col("run") < F.col("other_run")) & near("lat") & near("lon")
                   & (F.col("start_date") <= F.col("other_until")) & (F.col("other_start_date") <= F.col("until")))
            .select("run", "other_run"))


def heatwave_areas(daily: DataFrame, threshold: float = 30.0, step: float = 0.1) -> DataFrame:
    """One row per area of days strictly above ``threshold`` that hang together: cells at most
    ``step`` degrees apart both ways, on the same date or on consecutive ones.

    Gives ``start_date, first_lat, first_lon`` (its first cell, the southernmost, then the
    westernmost), ``end_date, n_cells, n_cell_days, peak_c`` and the mean place of its cells
    on the first (``from_*``) and on the last date (``to_*``). A cell's consecutive hot days are
    one run, so areas are put together from runs, not from days. Runs and areas grow with the
    grid, so their joins shuffle both sides and send none through the driver.
    """
    runs = stage(series.heatwaves(daily, threshold, min_days=1, keys=CELL).withColumn("run", F.monotonically_increasing_id()))
    areas = components(_touching_runs(runs, step)).select(F.col("node").alias("run"), F.col("component"))
    placed = stage(runs.join(areas.hint("merge"), "run", "left").withColumn("area", F.coalesce("component", "run")))
    whole = placed.groupBy("area").agg(
        F.min(F.struct("start_date", *CELL)).alias("first"), F.max("end_date").alias("end_date"),
        F.count_distinct(*CELL).alias("n_cells"), F.sum("n_days").alias("n_cell_days"), F.max("peak_c").alias("peak_c"))

    def mean_place(date: str, pick, name: str) -> DataFrame:
        by_date = placed.groupBy("area", date).agg(*[F.avg(c).alias(f"{name}_{c}") for c in CELL])
        return by_date.groupBy("area").agg(*[pick(f"{name}_{c}", date).alias(f"{name}_{c}") for c in CELL])

    return (whole.join(mean_place("start_date", F.min_by, "from").hint("merge"), "area")
            .join(mean_place("end_date", F.max_by, "to").hint("merge"), "area")
            .select("first.start_date", F.col("first.lat").alias("first_lat"), F.col("first.lon").alias("first_lon"),
                    "end_date", "n_cells", "n_cell_days", "peak_c", "from_lat", "from_lon", "to_lat", "to_lon"))
