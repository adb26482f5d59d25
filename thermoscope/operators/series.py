"""Time-series operators over daily series ``(<keys>, obs_date, temp_c)``.

Every operator takes ``keys`` (default ``("label",)``) so the same code
serves cities, regions and the whole domain. Yearly results follow the year
spine of the daily series: one row per year from the key's first to its last
year, a year without any value being present with NULL (or 0 for counts).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermoscope.functions.calendar import season_of
from thermoscope.functions.dates import in_year, month_of, year_of

LABEL = ("label",)



def with_year(daily: DataFrame) -> DataFrame:
    return daily.withColumn("year", year_of(F.col("obs_date")))


def fill_years(by_year: DataFrame, keys: Sequence[str],
               fills: dict[str, object] | None = None) -> DataFrame:
    """Insert the missing years between each key's first and last year.

    ``by_year`` has one row per key and year present. A window over the key
    (sorted by year) looks at the next present year and emits the gap years
    after each row; their value columns are NULL or ``fills[col]``. One
    shuffle by key, no join.
    """
    keys = list(keys)
    values = [c for c in by_year.columns if c not in keys and c != "year"]
    fills = fills or {}
    w = Window.partitionBy(*keys).orderBy("year")
    nxt = F.lead("year").over(w)
    spread = by_year.withColumn("_to", F.coalesce(nxt - 1, F.col("year")))
    spread = spread.select(*keys, "year", *values,
                           F.explode(F.sequence(F.col("year"), F.col("_to"))).alias("_y"))
    own = F.col("_y") == F.col("year")
    out = [F.col(k) for k in keys] + [F.col("_y").alias("year")]
    for v in values:
        gap = F.lit(fills[v]) if fills.get(v) is not None else F.lit(None)
        out.append(F.when(own, F.col(v)).otherwise(gap.cast(by_year.schema[v].dataType)).alias(v))
    return spread.select(*out)


def yearly(daily: DataFrame, keys: Sequence[str] = LABEL, **measures: Column) -> DataFrame:
    """Per key and year present: the given aggregate measures (partial
    aggregation before the shuffle)."""
    return with_year(daily).groupBy(*keys, "year").agg(
        *[expr.alias(name) for name, expr in measures.items()])


def annual_mean(daily: DataFrame, keys: Sequence[str] = LABEL) -> DataFrame:
    """``(<keys>, year, temp_c)``: mean of each year's non-null daily values,
    every year of the span present (NULL when it has none)."""
    return fill_years(yearly(daily, keys, temp_c=F.avg(F.col("temp_c"))), keys)


def count_above(threshold: float) -> Column:
    return F.count_if(F.col("temp_c") > F.lit(threshold))


def count_below(threshold: float) -> Column:
    return F.count_if(F.col("temp_c") < F.lit(threshold))


def hot_days(daily: DataFrame, threshold: float = 30.0, keys: Sequence[str] = LABEL) -> DataFrame:
    """``(<keys>, year, n_days)``: days strictly above ``threshold``, 0-filled
    over the key's years. Equal and NULL values never count."""
    return fill_years(yearly(daily, keys, n_days=count_above(threshold)), keys, {"n_days": 0})


def heatwaves(daily: DataFrame, threshold: float = 30.0, min_days: int = 3,
              keys: Sequence[str] = LABEL) -> DataFrame:
    """``(<keys>, start_date, end_date, n_days, peak_c)``: the longest possible runs of
    ``min_days`` or more consecutive dates, each strictly above ``threshold``. A missing date or value
    ends a run; a new year doesn't. Dates minus their rank agree within a run."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("obs_date"))
    return (daily.where(F.col("temp_c") > F.lit(threshold))
            .withColumn("_run", F.date_sub("obs_date", rank))
            .groupBy(*keys, "_run")
            .agg(F.min("obs_date").alias("start_date"), F.max("obs_date").alias("end_date"),
                 F.count("*").alias("n_days"), F.max("temp_c").alias("peak_c"))
            .where(F.col("n_days") >= min_days).drop("_run"))


def frost_days(daily: DataFrame, threshold: float = 0.0, keys: Sequence[str] = LABEL) -> DataFrame:
    """``(<keys>, year, n_days)``: days strictly below ``threshold``, 0-filled."""
    return fill_years(yearly(daily, keys, n_days=count_below(threshold)), keys, {"n_days": 0})


def threshold_sweep(daily: DataFrame, thresholds: Sequence[int], above: bool,
                    keys: Sequence[str] = LABEL) -> DataFrame:
    """``(threshold, <keys>, year, n_days)`` for many thresholds in one pass:
    one aggregate computes every count, then the columns are unpivoted."""
    count = count_above if above else count_below
    names = {f"_n{i}": t for i, t in enumerate(thresholds)}
    wide = fill_years(yearly(daily, keys, **{n: count(t) for n, t in names.items()}),
                      keys, {n: 0 for n in names})
    stacked = F.explode(F.array(*[
        F.struct(F.lit(int(t)).alias("threshold"), F.col(n).alias("n_days"))
        for n, t in names.items()])).alias("_s")
    return (wide.select(*keys, "year", stacked)
            .select("_s.threshold", *keys, "year", "_s.n_days"))


def daily_zoom(daily: DataFrame, year: int = 2003) -> DataFrame:
    """Rows of one calendar year, NULL values included."""
    return daily.where(in_year(F.col("obs_date"), year))


def reference_year_zoom(daily: DataFrame, keys: Sequence[str] = LABEL) -> DataFrame:
    """Rows in each key's first year on record."""
    y = year_of(F.col("obs_date"))
    first = F.min(y).over(Window.partitionBy(*keys))
    return (daily.withColumn("_first", first)
            .where(y == F.col("_first")).drop("_first"))


def threshold_days(daily: DataFrame, above: float | None = None,
                   below: float | None = None) -> DataFrame:
    """Days strictly above ``above`` or strictly below ``below`` (exactly one)."""
    if (above is None) == (below is None):
        raise ValueError("give exactly one of above= or below=")
    return daily.where(F.col("temp_c") > F.lit(above)) if above is not None else daily.where(F.col("temp_c") < F.lit(below))


def long_term_mean(annual: DataFrame, keys: Sequence[str] = LABEL) -> DataFrame:
    """``(<keys>, mean_c)``: mean of the annual means (each year weighs the same)."""
    return annual.groupBy(*keys).agg(F.avg(F.col("temp_c")).alias("mean_c"))


def record_high(daily: DataFrame, keys: Sequence[str] = LABEL) -> DataFrame:
    """``(<keys>, record_c, record_date, record_year)``: highest value and its
    earliest date; keys without any value have no row."""
    top = F.max(F.col("temp_c")).over(Window.partitionBy(*keys))
    return (daily.where(F.col("temp_c").isNotNull())
            .withColumn("_top", top)
            .where(F.col("temp_c") == F.col("_top"))
            .groupBy(*keys)
            .agg(F.max("_top").alias("record_c"), F.min("obs_date").alias("record_date"))
            .withColumn("record_year", year_of(F.col("record_date"))))


def monthly_matrix(daily: DataFrame, keys: Sequence[str] = LABEL) -> DataFrame:
    """``(<keys>, year, m01..m12)``: monthly means, months as columns, one
    conditional aggregate per month in a single pass."""
    m = month_of(F.col("obs_date"))
    return yearly(daily, keys, **{f"m{i:02d}": F.avg(F.when(m == i, F.col("temp_c"))) for i in range(1, 13)})


def monthly_climatology(daily: DataFrame, period: tuple[int, int] | None = None,
                        keys: Sequence[str] = LABEL) -> DataFrame:
    """``(<keys>, month, temp_c)``: daily values of each calendar month pooled
    over all years (or the inclusive ``period``)."""
    if period is not None:
        lo, hi = period
        daily = daily.where((F.col("obs_date") >= F.make_date(F.lit(lo), F.lit(1), F.lit(1)))
                            & (F.col("obs_date") < F.make_date(F.lit(hi + 1), F.lit(1), F.lit(1))))
    return (daily.withColumn("month", month_of(F.col("obs_date")))
            .groupBy(*keys, "month").agg(F.avg(F.col("temp_c")).alias("temp_c")))


def seasonal_means(daily: DataFrame, keys: Sequence[str] = LABEL) -> DataFrame:
    """``(<keys>, year, season, temp_c)``; December is winter of its own year."""
    return (with_year(daily)
            .withColumn("season", season_of(month_of(F.col("obs_date"))))
            .groupBy(*keys, "year", "season").agg(F.avg(F.col("temp_c")).alias("temp_c")))


def zoom_envelope(daily: DataFrame, year: int = 2003, keys: Sequence[str] = LABEL,
                  margin: float = 2.0, default: tuple[float, float] = (0.0, 40.0)) -> DataFrame:
    """``(<keys>, low_c, high_c)``: common y-range of the reference-year and
    chosen-year charts; ``default`` when either year has no value."""
    y = year_of(F.col("obs_date"))
    ref = F.min(y).over(Window.partitionBy(*keys))
    marked = daily.withColumn("_y", y).withColumn("_ref", ref)
    pick = (F.col("_y") == F.col("_ref")) | (F.col("_y") == F.lit(year))
    agg = marked.groupBy(*keys).agg(
        F.min(F.when(pick, F.col("temp_c"))).alias("_lo"), F.max(F.when(pick, F.col("temp_c"))).alias("_hi"),
        F.count(F.when(F.col("_y") == F.col("_ref"), F.col("temp_c"))).alias("_n_ref"),
        F.count(F.when(F.col("_y") == F.lit(year), F.col("temp_c"))).alias("_n_sel"))
    ok = (F.col("_n_ref") > 0) & (F.col("_n_sel") > 0)
    return agg.select(*keys,
                      F.when(ok, F.col("_lo") - margin).otherwise(F.lit(default[0])).alias("low_c"),
                      F.when(ok, F.col("_hi") + margin).otherwise(F.lit(default[1])).alias("high_c"))


def daily_percentiles(daily: DataFrame, keys: Sequence[str] = LABEL,
                      accuracy: int = 10000) -> DataFrame:
    """``(<keys>, p10, p50, p90)``: approximate percentiles of the non-null
    daily values (a mergeable sketch, so it aggregates partially)."""
    q = F.percentile_approx(F.col("temp_c"), [0.1, 0.5, 0.9], accuracy)
    return (daily.where(F.col("temp_c").isNotNull()).groupBy(*keys).agg(q.alias("_q"))
            .select(*keys, F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))
