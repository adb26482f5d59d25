"""How well two gridded sources of different spacing agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.functions.dates import year_of


def source_agreement(coarse: DataFrame, fine: DataFrame, half_width: float = 0.3) -> DataFrame:
    """``lat, lon, year, n_days, bias_c, rmse_c`` of each coarse cell against the mean of the
    fine cells in the square of ``half_width`` degrees around it, edges included.

    Only dates on which both have a value count, each with the same weight. ``bias_c`` is
    the mean of coarse minus fine. A fine cell on a shared edge counts for every square.
    """
    def tile(degrees: Column) -> Column:
        return F.floor(degrees / (2 * half_width)).cast("int")

    def tiles(centre: str) -> Column:
        return F.explode(F.sequence(tile(F.col(centre) - half_width), tile(F.col(centre) + half_width)))

    def inside(name: str) -> Column:
        return F.col(f"f.{name}").between(F.col(f"c.{name}") - half_width, F.col(f"c.{name}") + half_width)

    # Squares are matched with cells once, not on every date.
    squares = coarse.select("lat", "lon").distinct().withColumn("y", tiles("lat")).withColumn("x", tiles("lon"))
    cells = fine.select("lat", "lon").distinct().withColumn("y", tile(F.col("lat"))).withColumn("x", tile(F.col("lon")))
    pairs = squares.alias("c").join(cells.alias("f"), ["y", "x"]).where(inside("lat") & inside("lon")).select(
        F.col("f.lat").alias("lat"), F.col("f.lon").alias("lon"), F.struct("c.lat", "c.lon").alias("square"))
    means = (fine.where("temp_c is not null").join(pairs, ["lat", "lon"])
             .groupBy("obs_date", "square.lat", "square.lon").agg(F.avg("temp_c").alias("fine_c")))
    off = F.col("temp_c") - F.col("fine_c")
    return (coarse.where("temp_c is not null").join(means, ["obs_date", "lat", "lon"])
            .groupBy("lat", "lon", year_of(F.col("obs_date")).alias("year"))
            .agg(F.count("*").alias("n_days"), F.avg(off).alias("bias_c"), F.sqrt(F.avg(off * off)).alias("rmse_c")))
