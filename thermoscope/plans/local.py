"""The local-climate page for every city at once, and its building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.functions import display
from thermoscope.operators import catalog, indicators, nearest, regions, series, spatial
from thermoscope.plans.ingest import new_folder
from thermoscope.plans.inputs import Inputs
from thermoscope.staging import stage

BRIEFING_TITLE = "RAPPORT CLIMATIQUE : "
SUMMER_THRESHOLD = 25.0


def cities_in_region(spark: SparkSession, data_dir: str, region: str | None = None) -> DataFrame:
    return catalog.cities_in_region(Inputs.of(spark, data_dir).cities, region)


def list_cities(spark: SparkSession, data_dir: str, region: str | None = None) -> DataFrame:
    return catalog.list_cities(Inputs.of(spark, data_dir).cities, region)


def list_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.list_regions(Inputs.of(spark, data_dir).cities)


def list_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.list_years(Inputs.of(spark, data_dir).dates)


def city_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.city_namesakes(Inputs.of(spark, data_dir).cities)


def resolve_cities(spark: SparkSession, data_dir: str, labels=None) -> DataFrame:
    return spatial.resolve_cities(Inputs.of(spark, data_dir).cities, labels)


def city_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs.of(spark, data_dir).cells


def city_daily(spark: SparkSession, data_dir: str, labels=None) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    if labels is None:
        return inp.city_daily
    return spatial.city_daily(inp.cells, inp.daily, labels)


def city_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs.of(spark, data_dir).city_annual


# Per-city indicators are computed once per distinct cell set (``set_daily``,
# ``set_annual``) and then copied to every label of the set.

def daily_zoom(spark: SparkSession, data_dir: str, year: int = 2003) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    return inp.for_cities(series.daily_zoom(inp.set_daily, year))


def reference_year_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    return inp.for_cities(series.reference_year_zoom(inp.set_daily))


def threshold_days(spark: SparkSession, data_dir: str, above: float | None = None,
                   below: float | None = None) -> DataFrame:
    """City-days beyond one threshold; above 30 degrees when none is given."""
    if above is None and below is None:
        above = 30.0
    inp = Inputs.of(spark, data_dir)
    return inp.for_cities(series.threshold_days(inp.set_daily, above, below))


def long_term_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    return inp.for_cities(series.long_term_mean(inp.set_annual))


def record_high(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    return inp.for_cities(series.record_high(inp.set_daily))


def hot_days(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    return inp.for_cities(series.hot_days(inp.set_daily, threshold))


def heatwaves(spark: SparkSession, data_dir: str, threshold: float = 30.0, min_days: int = 3) -> DataFrame:
    """Every city's runs of consecutive hot days, with their length and peak."""
    inp = Inputs.of(spark, data_dir)
    return inp.for_cities(series.heatwaves(inp.set_daily, threshold, min_days))


def frost_days(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    return inp.for_cities(series.frost_days(inp.set_daily, threshold))


def hot_days_threshold_sweep(spark: SparkSession, data_dir: str,
                             thresholds=range(25, 41)) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    return inp.for_cities(series.threshold_sweep(inp.set_daily, list(thresholds), above=True))


def frost_days_threshold_sweep(spark: SparkSession, data_dir: str,
                               thresholds=range(-20, 1)) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    return inp.for_cities(series.threshold_sweep(inp.set_daily, list(thresholds), above=False))


def monthly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    return inp.for_cities(series.monthly_matrix(inp.set_daily))


def monthly_climatology(spark: SparkSession, data_dir: str, period=None) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    return inp.for_cities(series.monthly_climatology(inp.set_daily, period))


def seasonal_means(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    return inp.for_cities(series.seasonal_means(inp.set_daily))


def zoom_envelope(spark: SparkSession, data_dir: str, year: int = 2003) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    return inp.for_cities(series.zoom_envelope(inp.set_daily, year))


def annual_anomaly(spark: SparkSession, data_dir: str,
                   baseline=indicators.BASELINE) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    return inp.for_cities(indicators.annual_anomaly(inp.set_annual, baseline))


def city_warming_stripes(spark: SparkSession, data_dir: str,
                         baseline=indicators.BASELINE) -> DataFrame:
    """Flagship: every city's annual means and departures from the baseline."""
    return annual_anomaly(spark, data_dir, baseline)


def map_warming_stripes(spark: SparkSession, data_dir: str,
                        baseline=indicators.BASELINE) -> DataFrame:
    """Warming stripes of every city computed from the coarse map product
    instead of the fine grid, the archive's other gridded source."""
    inp = Inputs(spark, data_dir, grid="slabs")
    return inp.for_cities(indicators.annual_anomaly(inp.set_annual, baseline))


def warming_delta(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    return inp.for_cities(indicators.warming_delta(inp.set_annual, n))


def recent_hot_days(spark: SparkSession, data_dir: str, threshold: float = 30.0,
                    n: int = 5) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    counts = series.hot_days(inp.set_daily, threshold)
    return inp.for_cities(indicators.recent_hot_days(counts, n))


def summer_lengthening(spark: SparkSession, data_dir: str, threshold: float = SUMMER_THRESHOLD,
                       n: int = 10) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    counts = series.hot_days(inp.set_daily, threshold)
    return inp.for_cities(indicators.summer_lengthening(counts, n))


def smoothed_hot_days(spark: SparkSession, data_dir: str, threshold: float = 30.0,
                      window: int = 5) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    counts = series.hot_days(inp.set_daily, threshold)
    return inp.for_cities(indicators.smoothed_hot_days(counts, window))


def monthly_anomaly(spark: SparkSession, data_dir: str,
                    baseline=indicators.BASELINE) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    return inp.for_cities(indicators.monthly_anomaly(inp.set_daily, baseline))


def city_daily_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    return inp.for_cities(series.daily_percentiles(inp.set_daily))


def grid_box(spark: SparkSession, data_dir: str, lat, lon, half_width: float = 0.25) -> DataFrame:
    """Grid values in a square around a point (floats or scalar Columns)."""
    return spatial.grid_box(Inputs.of(spark, data_dir).daily, lat, lon, half_width)


# KPI and briefing tables.

def kpis_from(city_daily_df: DataFrame, annual: DataFrame) -> DataFrame:
    """``(label, mean_c, record_c, record_date, delta_c)``."""
    summary = indicators.warming_summary(annual, 5)
    return (series.record_high(city_daily_df).join(summary, "label")
            .select("label", "mean_c", "record_c", "record_date", "delta_c"))


def briefing_from(city_daily_df: DataFrame, annual: DataFrame, threshold: float = 30.0) -> DataFrame:
    """``(label, delta_c, n_days, gain_days, record_c, record_year)``; see
    ``with_title`` for the title. The hot-day and summer-day counts come from
    one yearly aggregate."""
    counts = indicators.yearly_counts(city_daily_df, {"hot": threshold,
                                                      "summer": SUMMER_THRESHOLD})
    recent = indicators.recent_hot_days(
        counts.select("label", "year", F.col("hot").alias("n_days")), 5)
    gain = indicators.summer_lengthening(
        counts.select("label", "year", F.col("summer").alias("n_days")), 10)
    delta = indicators.warming_delta(annual, 5)
    record = series.record_high(city_daily_df)
    return (record.join(delta, "label").join(recent, "label", "left")
            .join(gain, "label", "left")
            .select("label", "delta_c", "n_days", "gain_days", "record_c", "record_year"))


def with_title(briefing: DataFrame) -> DataFrame:
    """Adds the briefing title, the label in upper case (full Unicode case
    mapping)."""
    title = F.concat(F.lit(BRIEFING_TITLE), F.upper(F.col("label"))).alias("title")
    return briefing.select("label", title, "delta_c", "n_days", "gain_days", "record_c",
                           "record_year")


def city_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    return inp.for_cities(kpis_from(inp.set_daily, inp.set_annual))


def city_briefing(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    inp = Inputs.of(spark, data_dir)
    return with_title(inp.for_cities(briefing_from(inp.set_daily, inp.set_annual, threshold)))


def briefing_texts(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """The briefing of every city as finished French text."""
    return display.briefing_texts(city_briefing(spark, data_dir, threshold))


# Cities compared with all others.

def city_nearest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city with data and its nearest other one: the pairs that the two-city
    page offers first."""
    inp = Inputs.of(spark, data_dir)
    return nearest.nearest_cities(stage(inp.resolved.join(inp.members, "label", "left_semi")))


def climate_analogues(spark: SparkSession, data_dir: str, past=indicators.BASELINE, recent=(1995, 2025)) -> DataFrame:
    """For every city, the city whose past climate is most like this one's today."""
    inp = Inputs.of(spark, data_dir)
    profiles = [stage(nearest.climate_profiles(series.monthly_climatology(inp.set_daily, period)))
                for period in (past, recent)]
    return inp.for_cities(nearest.climate_analogues(*profiles))


def city_mask_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gazetteer row's listed region beside the one whose mask covers it."""
    inp = Inputs.of(spark, data_dir)
    return spatial.mask_region_of_cities(inp.cities, inp.weights)


def yearly_table(inp: Inputs, region_annual: DataFrame, heat: float = 30.0,
                 frost: float = 0.0, baseline=indicators.BASELINE) -> DataFrame:
    """The local-climate yearly table from staged inputs: city series per
    cell set, copied to labels, then joined with each label's home region."""
    per_year = series.fill_years(
        series.yearly(inp.set_daily, series.LABEL, temp_c=F.avg(F.col("temp_c")),
                      hot_days=series.count_above(heat), frost_days=series.count_below(frost)),
        series.LABEL, {"hot_days": 0, "frost_days": 0})
    anomaly = indicators.annual_anomaly(per_year.select("label", "year", "temp_c"), baseline)
    per_set = anomaly.join(per_year.select("label", "year", "hot_days", "frost_days"),
                           ["label", "year"])
    home = inp.cities.groupBy("label").agg(F.min_by("region", "row_id").alias("region"))
    ra = region_annual.select("region", "year", F.col("temp_c").alias("region_c"))
    return (inp.for_cities(per_set)
            .join(home, "label")
            .join(ra, ["region", "year"], "left")
            .select("label", "year", "region", F.col("temp_c").alias("city_c"), "region_c",
                    "anomaly_c", "is_warm", "hot_days", "frost_days"))


def region_annual_from(inp: Inputs) -> DataFrame:
    """Regional annual series of the city regions (masks of other regions
    are never reduced)."""
    city_regions = inp.cities.select("region").distinct()
    weights = inp.weights.join(city_regions, "region", "left_semi")
    masked = stage(regions.masked_region_annual(inp.daily, weights))
    return regions.region_annual(inp.cities, masked, regions.domain_annual(inp.daily))


def local_climate_yearly(spark: SparkSession, data_dir: str, heat: float = 30.0,
                         frost: float = 0.0, out_dir: str | None = None) -> DataFrame:
    """Every city's yearly page: city and regional means, anomaly, hot and frost days.

    The page's other tables, ``city_kpis`` and ``city_briefing``, are written beside it.
    Without ``out_dir`` they go to a new folder below the checkpoint folder."""
    out = out_dir or new_folder(spark)
    run_local_climate(spark, data_dir, out, heat, frost)
    return spark.read.parquet(f"{out}/local_climate_yearly")


def run_local_climate(spark: SparkSession, data_dir: str, out_dir: str,
                      heat: float = 30.0, frost: float = 0.0) -> None:
    """Job: write the yearly table, the KPI table and the briefing table."""
    inp = Inputs.of(spark, data_dir)
    yearly_table(inp, region_annual_from(inp), heat, frost).write.mode("overwrite") \
        .parquet(f"{out_dir}/local_climate_yearly")
    inp.for_cities(kpis_from(inp.set_daily, inp.set_annual)).write.mode("overwrite") \
        .parquet(f"{out_dir}/city_kpis")
    with_title(inp.for_cities(briefing_from(inp.set_daily, inp.set_annual, heat))) \
        .write.mode("overwrite").parquet(f"{out_dir}/city_briefing")
