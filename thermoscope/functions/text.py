"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (spaces, tabs, no-break spaces...).
# Spark's trim() only removes ASCII spaces.
_EDGE_WHITE_SPACE = r"(?U)^\s+|\s+$"


def strip_white_space(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_WHITE_SPACE, "")
