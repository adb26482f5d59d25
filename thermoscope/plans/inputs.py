"""Conformed inputs of one job, built once and staged.

The daily grid feeds several branches of most jobs (cell discovery, city
reduction, regional reduction). It is computed once per job and written as a
staged Parquet table in the cluster's shared checkpoint folder, so no branch
recomputes the ingest and a lost executor only costs a re-read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope import schemas
from thermoscope.functions.dates import utc_date
from thermoscope.operators import series, spatial
from thermoscope.sources.cities import city_ingest, read_city_points
from thermoscope.sources.countries import country_ingest, read_country_records
from thermoscope.sources.grid import grid_ingest, read_daily_grid, read_grid_readings
from thermoscope.sources.masks import mask_ingest, read_region_weights
from thermoscope.sources.slabs import read_grid_slabs, slab_ingest
from thermoscope.sources.tables import table_path
from thermoscope.staging import stage


class Inputs:
    """Lazily built, staged inputs of a job over ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, unit: str = "auto",
                 half_widths=spatial.DEFAULT_HALF_WIDTHS, grid: str = "readings",
                 stored_grid: str | None = None):
        """``grid``: 'readings' (the fine grid deliveries) or 'slabs' (the
        coarse map product); either becomes the same conformed daily grid.
        ``stored_grid``: path of a daily grid written by an ingest job, which
        is then read as it is instead of ingesting the deliveries again."""
        if grid not in ("readings", "slabs"):
            raise ValueError(f"grid must be 'readings' or 'slabs', not {grid!r}")
        self.spark = spark
        self.data_dir = data_dir
        self.unit = unit
        self.half_widths = half_widths
        self.grid = grid
        self.stored_grid = stored_grid

    @classmethod
    def of(cls, spark: SparkSession, source: str | Inputs) -> Inputs:
        """The inputs of a folder of tables, or ``source`` itself when it is
        such inputs already: pages that share them share their ingest."""
        return source if isinstance(source, cls) else cls(spark, source)

    @classmethod
    def stored(cls, spark: SparkSession, folder: str) -> Inputs:
        """The tables that the ingest jobs wrote to ``folder``; no delivery is read."""
        inputs = cls(spark, folder, stored_grid=f"{folder}/daily_grid")
        inputs.cities = spark.read.schema(schemas.CITIES).parquet(f"{folder}/cities")
        inputs.weights = spark.read.schema(schemas.WEIGHTS).parquet(f"{folder}/weights")
        inputs.monthly = spark.read.schema(schemas.COUNTRY_MONTHLY).parquet(f"{folder}/country_monthly")
        return inputs

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    @cached_property
    def raw_readings(self) -> DataFrame:
        return read_grid_readings(self.spark, self.path("grid_readings"))

    @cached_property
    def daily(self) -> DataFrame:
        """Conformed daily grid ``(obs_date, lat, lon, temp_c)``, stored or staged."""
        if self.stored_grid:
            return read_daily_grid(self.spark, self.stored_grid)
        if self.grid == "slabs":
            raw = read_grid_slabs(self.spark, self.path("grid_slabs"))
            return stage(slab_ingest(raw, self.unit))
        return stage(grid_ingest(self.raw_readings, self.unit))

    @property
    def dates(self) -> DataFrame:
        """``obs_date`` of the daily grid's rows, without building it."""
        if self.stored_grid or self.grid == "slabs":
            return self.daily.select("obs_date")
        return self.raw_readings.select(utc_date(F.col("time")).alias("obs_date"))

    @cached_property
    def cities(self) -> DataFrame:
        return city_ingest(read_city_points(self.spark, self.path("city_points")))

    @cached_property
    def weights(self) -> DataFrame:
        return mask_ingest(read_region_weights(self.spark, self.path("region_weights")))

    @cached_property
    def monthly(self) -> DataFrame:
        return country_ingest(read_country_records(self.spark, self.path("country_records")))

    @cached_property
    def resolved(self) -> DataFrame:
        return spatial.resolve_cities(self.cities)

    @cached_property
    def cells(self) -> DataFrame:
        """Each label's chosen cells, staged (small: labels x box cells)."""
        return stage(spatial.city_cells(self.resolved, self.daily, self.half_widths))

    @cached_property
    def _sets(self) -> tuple[DataFrame, DataFrame]:
        members, set_cells = spatial.cell_sets(self.cells)
        return stage(members), set_cells

    @property
    def members(self) -> DataFrame:
        """``(_rep, label)``: each label with the representative of its cell set."""
        return self._sets[0]

    @cached_property
    def set_daily(self) -> DataFrame:
        """Daily series per distinct cell set, keyed ``label`` by the set's
        representative label; staged. Per-city indicators are computed on
        this and copied to member labels with ``for_cities``."""
        per_set = spatial.set_daily(self._sets[1], self.daily)
        return stage(per_set.withColumnRenamed("_rep", "label"))

    def for_cities(self, per_set: DataFrame) -> DataFrame:
        """Copy a per-set result (keyed ``label``) to every member label."""
        return spatial.to_members(per_set, self.members)

    @cached_property
    def city_daily(self) -> DataFrame:
        """``(label, obs_date, temp_c)`` for every label with data."""
        return self.for_cities(self.set_daily)

    @cached_property
    def set_annual(self) -> DataFrame:
        return series.annual_mean(self.set_daily)

    @cached_property
    def city_annual(self) -> DataFrame:
        return self.for_cities(self.set_annual)
