"""Whether and when a climate changed, and its rare heat, from yearly values.

A key's years are few, so each operator gathers them in one array per key and works
within the row. Values that are equal after rounding to 6 decimals count as equal.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from thermoscope.functions.dates import year_of
from thermoscope.operators.series import LABEL

PERIODS = {"past": (1950, 1980), "recent": (1995, 2025)}


def _by_key(annual: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``years``: each key's non-null yearly values in order, with ``n`` of at least 2."""
    value = F.struct("year", "temp_c", F.round("temp_c", 6).alias("rounded"))
    return (annual.where("temp_c IS NOT NULL").groupBy(*keys)
            .agg(F.sort_array(F.collect_list(value)).alias("years"))
            .withColumn("n", F.size("years").cast("long")).where("n >= 2"))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _median(values: Column) -> Column:
    ordered, n = F.array_sort(values), F.size(values)
    return (ordered[F.floor((n - 1) / 2).cast("int")] + ordered[F.floor(n / 2).cast("int")]) / 2


def warming_significance(annual: DataFrame, keys: Sequence[str] = LABEL) -> DataFrame:
    """``(<keys>, n_years, decade_c, z, significant)``: the median warming per decade over all
    pairs of years (Theil-Sen), and the Mann-Kendall test of a trend, corrected for ties."""
    pairs = F.flatten(F.transform("years", lambda a, i: F.transform(
        F.slice("years", i + 2, F.size("years")), lambda b: F.struct(
            ((b["temp_c"] - a["temp_c"]) / (b["year"] - a["year"])).alias("slope"),
            F.signum(b["rounded"] - a["rounded"]).alias("sign")))))

    def tied(a: Column) -> Column:  # summed over the g members of a group: g (g - 1) (2 g + 5)
        g = F.size(F.filter("years", lambda b: b["rounded"] == a["rounded"]))
        return ((g - 1) * (2 * g + 5)).cast("double")

    n, s = F.col("n"), F.col("s")
    variance = (n * (n - 1) * (2 * n + 5) - _sum(F.transform("years", tied))) / 18
    z = F.when(s == 0, 0.0).otherwise((s - F.signum(s)) / F.sqrt(variance))
    return (_by_key(annual, keys).withColumn("pairs", pairs).withColumn("s", _sum(F.col("pairs.sign")))
            .select(*keys, n.alias("n_years"), (_median(F.col("pairs.slope")) * 10).alias("decade_c"), z.alias("z"))
            .withColumn("significant", F.abs("z") > 1.96))


def climate_breaks(annual: DataFrame, keys: Sequence[str] = LABEL) -> DataFrame:
    """``(<keys>, break_year, before_c, after_c, p_value)``: the first year of the new climate by
    Pettitt's test. Where all years are equal there is no break and ``p_value`` is 1."""
    def twice_rank(a: Column) -> Column:
        return (2 * F.size(F.filter("years", lambda b: b["rounded"] < a["rounded"]))
                + F.size(F.filter("years", lambda b: b["rounded"] == a["rounded"])) + 1).cast("double")

    n, k, u = F.col("n"), F.col("best.k"), -F.col("best.least")
    candidates = F.transform(F.sequence(F.lit(1), F.size("years") - 1), lambda k: F.struct(
        (-F.abs(_sum(F.slice("ranks", F.lit(1), k)) - k * (n + 1))).alias("least"), k.alias("k")))
    values = F.col("years.temp_c")
    found = u > 0
    return (_by_key(annual, keys).withColumn("ranks", F.transform("years", twice_rank))
            .withColumn("best", F.array_min(candidates))
            .select(*keys, F.when(found, F.get("years", k)["year"]).alias("break_year"),
                    F.when(found, _sum(F.slice(values, F.lit(1), k)) / k).alias("before_c"),
                    F.when(found, _sum(F.slice(values, k + 1, F.size("years"))) / (n - k)).alias("after_c"),
                    F.least(F.lit(1.0), 2 * F.exp(-6 * u * u / (n * n * n + n * n))).alias("p_value")))


@F.pandas_udf(DoubleType())
def _gamma(values: pd.Series) -> pd.Series:
    return values.map(math.gamma, na_action="ignore")


def return_levels(daily: DataFrame, keys: Sequence[str] = LABEL, levels: Sequence[int] = (20, 50)) -> DataFrame:
    """``(<keys>, period, n_years, level_20_c, level_50_c)``: the daily heat expected once in so many
    years, from each year's highest value in the ``PERIODS``. A generalized extreme value distribution is
    fitted by L-moments, which single records move little. Null where all years are equal."""
    year = F.col("year")
    period = F.array_compact(F.array(*[F.when(year.between(*span), F.lit(name)) for name, span in PERIODS.items()]))
    highest = (daily.groupBy(*keys, year_of(F.col("obs_date")).alias("year")).agg(F.max("temp_c").alias("x"))
               .where("x IS NOT NULL").select(*keys, F.explode(period).alias("period"), "x"))
    n, k, s = F.col("n_years"), F.col("k"), F.col("s")
    b0, b1, b2 = F.col("b0"), F.col("b1"), F.col("b2")
    fitted = (highest.groupBy(*keys, "period").agg(F.sort_array(F.collect_list("x")).alias("xs"))
              .withColumn("n_years", F.size("xs").cast("long")).where("n_years >= 3")
              .withColumn("b0", _sum(F.col("xs")) / n)
              .withColumn("b1", _sum(F.transform("xs", lambda x, i: x * i / (n - 1))) / n)
              .withColumn("b2", _sum(F.transform("xs", lambda x, i: x * i * (i - 1) / ((n - 1) * (n - 2)))) / n)
              .withColumn("s", F.when(F.round(F.element_at("xs", 1), 6) < F.round(F.element_at("xs", -1), 6), 2 * b1 - b0))
              .withColumn("c", 2 / (3 + (6 * b2 - 6 * b1 + b0) / s) - math.log(2) / math.log(3))
              .withColumn("k", 7.859 * F.col("c") + 2.9554 * F.col("c") * F.col("c"))
              .withColumn("g", _gamma(1 + k))
              .withColumn("a", s * k / ((1 - F.pow(F.lit(2.0), -k)) * F.col("g")))
              .withColumn("m", b0 - F.col("a") * (1 - F.col("g")) / k))
    return fitted.select(*keys, "period", "n_years", *[
        (F.col("m") + F.col("a") * (1 - F.pow(F.lit(-math.log(1 - 1 / years)), k)) / k).alias(f"level_{years}_c")
        for years in levels])
