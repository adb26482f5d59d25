"""Temperature unit handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A first value above this is taken as kelvin.
KELVIN_PROBE_LIMIT = 200.0
# Offset between kelvin and Celsius.
KELVIN_OFFSET = 273.15
# Plausible Celsius range; values outside it count as missing.
CELSIUS_RANGE = (-100.0, 70.0)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that means skip it and thresholds never match it."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def kelvin_to_celsius_single(c: Column) -> Column:
    """Subtract 273.15 in single precision, then widen to double.

    Subtracting in double from a float32 input leaves float noise
    (273.15f is not 273.15), which can turn 0 °C into a false frost day.
    """
    return (c.cast("float") - F.lit(KELVIN_OFFSET).cast("float")).cast("double")


def in_celsius_range(c: Column) -> Column:
    lo, hi = CELSIUS_RANGE
    return c.between(lo, hi)
