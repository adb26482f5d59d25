"""Warming indicators built on yearly series.

Each function is keyed (default ``("label",)``) and windows are always
partitioned by the key, so no window ever runs over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoscope.functions.dates import month_of
from thermoscope.operators.series import LABEL, count_above, fill_years, with_year, yearly

BASELINE = (1950, 1980)


def annual_anomaly(annual: DataFrame, baseline: tuple[int, int] = BASELINE,
                   keys: Sequence[str] = LABEL) -> DataFrame:
    """``(<keys>, year, temp_c, anomaly_c, is_warm)``: each annual mean minus
    the mean of the baseline years' annual means; warm only when above 0."""
    lo, hi = baseline
    base = F.avg(F.when(F.col("year").between(lo, hi), F.col("temp_c"))).over(Window.partitionBy(*keys))
    anomaly = F.col("temp_c") - base
    return annual.select(*keys, "year", "temp_c", anomaly.alias("anomaly_c")).withColumn(
        "is_warm", F.coalesce(F.col("anomaly_c") > 0, F.lit(False)))


def warming_summary(annual: DataFrame, n: int = 5, keys: Sequence[str] = LABEL) -> DataFrame:
    """``(<keys>, mean_c, delta_c)``: mean of the annual means, and the mean
    of the last ``n`` annual rows minus that of the first ``n``. Rows are
    taken by position (a NULL year uses a slot; the ends overlap when there
    are fewer than 2n rows). One sort per key, one aggregate."""
    ordered = Window.partitionBy(*keys).orderBy("year")
    whole = Window.partitionBy(*keys)
    ranked = (annual.withColumn("_rn", F.row_number().over(ordered))
              .withColumn("_cnt", F.count(F.lit(1)).over(whole)))
    first = F.avg(F.when(F.col("_rn") <= n, F.col("temp_c")))
    last = F.avg(F.when(F.col("_rn") > F.col("_cnt") - n, F.col("temp_c")))
    return ranked.groupBy(*keys).agg(F.avg(F.col("temp_c")).alias("mean_c"), (last - first).alias("delta_c"))


def warming_delta(annual: DataFrame, n: int = 5, keys: Sequence[str] = LABEL) -> DataFrame:
    """``(<keys>, delta_c)``: see ``warming_summary``."""
    return warming_summary(annual, n, keys).select(*keys, "delta_c")


def _span_means(counts: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """Per key: the span from the first to the last year with a count above 0,
    and the mean counts of its first and last ``n`` years (NULL when no year
    qualifies). Zero years inside the span count, those outside do not. One
    window and one aggregate, both on the key's partitioning."""
    whole = Window.partitionBy(*keys)
    positive = F.when(F.col("n_days") > 0, F.col("year"))
    spanned = (counts.withColumn("_first", F.min(positive).over(whole))
               .withColumn("_last", F.max(positive).over(whole)))
    in_span = F.col("year").between(F.col("_first"), F.col("_last"))
    early = in_span & (F.col("year") <= F.col("_first") + (n - 1))
    late = in_span & (F.col("year") >= F.col("_last") - (n - 1))
    return spanned.groupBy(*keys).agg(
        F.avg(F.when(early, F.col("n_days"))).alias("_early"),
        F.avg(F.when(late, F.col("n_days"))).alias("_late"))


def recent_hot_days(counts: DataFrame, n: int = 5, keys: Sequence[str] = LABEL) -> DataFrame:
    """``(<keys>, n_days)``: mean count over the last ``n`` years of the span
    of years with a hot day, truncated toward zero; NULL with no hot day."""
    return _span_means(counts, n, keys).select(
        *keys, F.col("_late").cast("int").alias("n_days"))


def summer_lengthening(counts: DataFrame, n: int = 10, keys: Sequence[str] = LABEL) -> DataFrame:
    """``(<keys>, gain_days)``: mean count of the span's last ``n`` years minus
    that of its first ``n``, truncated toward zero; NULL if no day qualifies."""
    return _span_means(counts, n, keys).select(
        *keys, (F.col("_late") - F.col("_early")).cast("int").alias("gain_days"))


def smoothed_hot_days(counts: DataFrame, window: int = 5, keys: Sequence[str] = LABEL) -> DataFrame:
    """``(<keys>, year, n_days, smooth)``: centred ``window``-year mean, NULL
    unless every year of the window is among the key's years."""
    half = window // 2
    w = Window.partitionBy(*keys).orderBy("year").rangeBetween(-half, half)
    full = F.count(F.col("n_days")).over(w) == window
    return counts.select(*keys, "year", "n_days",
                         F.when(full, F.avg(F.col("n_days")).over(w)).alias("smooth"))


def monthly_anomaly(daily: DataFrame, baseline: tuple[int, int] = BASELINE,
                    keys: Sequence[str] = LABEL) -> DataFrame:
    """``(<keys>, year, month, anomaly_c)``: monthly mean minus the mean of all
    daily values of that calendar month in the baseline years (days pooled)."""
    lo, hi = baseline
    monthly = (with_year(daily).withColumn("month", month_of(F.col("obs_date")))
               .groupBy(*keys, "year", "month")
               .agg(F.sum(F.col("temp_c")).alias("_s"), F.count(F.col("temp_c")).alias("_c")))
    in_base = F.col("year").between(lo, hi)
    per_month = Window.partitionBy(*keys, "month")
    base = F.try_divide(F.sum(F.when(in_base, F.col("_s"))).over(per_month),
                        F.sum(F.when(in_base, F.col("_c"))).over(per_month).cast("double"))
    mean = F.try_divide(F.col("_s"), F.col("_c").cast("double"))
    return monthly.select(*keys, "year", "month", (mean - base).alias("anomaly_c"))


def yearly_counts(daily: DataFrame, thresholds: dict[str, float],
                  keys: Sequence[str] = LABEL) -> DataFrame:
    """Several above-threshold day counts per key and year in one aggregate,
    zero-filled over the key's years."""
    return fill_years(yearly(daily, keys, **{k: count_above(v) for k, v in thresholds.items()}),
                      keys, {k: 0 for k in thresholds})
