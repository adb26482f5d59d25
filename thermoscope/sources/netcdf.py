"""Gridded NetCDF files (classic format, CF conventions) as grid readings.

Files come with their content in a manifest. A file's header says how its values are
stored: their type and packing, the units of time, the order of latitudes and whether
time grows by records. Files are decoded where Spark holds them, step by step.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Value types of the format by their number: byte, character, short, int, float, double.
_TYPES = {1: ">i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}
_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}
_SINCE = re.compile(r"(second|minute|hour|day)s? since (\d+)-(\d+)-(\d+)(?:[ T](\d+):(\d+)(?::(\d+))?)?")
_AXES = ("time", "latitude", "longitude")
_ROWS = 1 << 17  # values handed on at once; a single time step may hold more
_READING = "time timestamp, latitude double, longitude double, t2m float, source_file string, received_at timestamp"


@dataclass
class _Content:
    data: bytes
    at: int = 4
    variables: dict[str, tuple[list[str], dict, np.ndarray]] = field(default_factory=dict)

    def number(self) -> int:
        self.at += 4
        return struct.unpack_from(">i", self.data, self.at - 4)[0]

    def values(self, kind: str, count: int) -> np.ndarray:
        found = np.frombuffer(self.data, kind, count, self.at)
        self.at += -(-found.nbytes // 4) * 4
        return found

    def text(self) -> str:
        return self.values("S1", self.number()).tobytes().decode()

    def count(self) -> int:
        """Length of the list that follows its tag."""
        self.number()
        return self.number()

    def attributes(self) -> dict:
        found = {}
        for _ in range(self.count()):
            name, kind = self.text(), _TYPES[self.number()]
            values = self.values(kind, self.number())
            found[name] = values.tobytes().decode() if kind == "S1" else values[0] if len(values) else None
        return found


def read_variables(data: bytes) -> dict[str, tuple[list[str], dict, np.ndarray]]:
    """Each variable's dimensions, attributes and values (a view of ``data``)."""
    if data[:4] != b"CDF\x01":
        raise ValueError("not a NetCDF file of the classic format")
    content = _Content(data)
    records = content.number()
    dimensions = [(content.text(), content.number()) for _ in range(content.count())]
    content.attributes()
    layout = []
    for _ in range(content.count()):
        name = content.text()
        own = [dimensions[content.number()] for _ in range(content.number())]
        attributes, kind = content.attributes(), np.dtype(_TYPES[content.number()])
        content.number()  # the size, which follows from the shape
        layout.append((name, own, attributes, kind, content.number()))

    def record_bytes(own: list, kind: np.dtype) -> int:
        return kind.itemsize * int(np.prod([n for _, n in own[1:]], dtype=np.int64))

    growing = [record_bytes(own, kind) for _, own, _, kind, _ in layout if own and own[0][1] == 0]
    # Records of several variables take turns, each filled up to four bytes.
    stride = growing[0] if len(growing) == 1 else sum(-(-size // 4) * 4 for size in growing)
    for name, own, attributes, kind, begin in layout:
        shape = [n or records for _, n in own]
        strides = [kind.itemsize * int(np.prod(shape[i + 1:], dtype=np.int64)) for i in range(len(shape))]
        if own and own[0][1] == 0:
            strides[0] = stride
        content.variables[name] = ([n for n, _ in own], attributes, np.ndarray(shape, kind, data, begin, strides))
    return content.variables


def _times(values: np.ndarray, units: str) -> np.ndarray:
    found = _SINCE.match(units)
    if not found:
        raise ValueError(f"unknown unit of time: {units}")
    year, month, day, hour, minute, second = (int(part or 0) for part in found.groups()[1:])
    start = np.datetime64(f"{year:04}-{month:02}-{day:02}T{hour:02}:{minute:02}:{second:02}", "us")
    return start + np.round(values.astype("f8") * _SECONDS[found[1]] * 1e6).astype("timedelta64[us]")


def decode(data: bytes, variable: str = "t2m") -> Iterator[pd.DataFrame]:
    """``time, latitude, longitude, t2m`` of every step and cell, NaN where missing."""
    variables = read_variables(data)
    axes, attributes, stored = variables[variable]
    stored = stored.transpose([axes.index(axis) for axis in _AXES])
    times = _times(variables["time"][2], variables["time"][1]["units"])
    latitude, longitude = (variables[axis][2].astype("f8") for axis in _AXES[1:])
    missing = [attributes[name] for name in ("_FillValue", "missing_value") if name in attributes]
    steps = max(1, _ROWS // max(1, latitude.size * longitude.size))
    for start in range(0, len(times), steps):
        packed = stored[start:start + steps]
        values = packed * float(attributes.get("scale_factor", 1)) + float(attributes.get("add_offset", 0))
        values = np.where(np.isin(packed, missing), np.nan, values).astype("f4")
        yield pd.DataFrame({
            "time": np.repeat(times[start:start + steps], latitude.size * longitude.size),
            "latitude": np.tile(np.repeat(latitude, longitude.size), len(values)),
            "longitude": np.tile(longitude, latitude.size * len(values)), "t2m": values.ravel()})


@F.pandas_udf(StringType())
def _problem(content: pd.Series, n_bytes: pd.Series) -> pd.Series:
    def of(data: bytes | None, size: int) -> str | None:
        if data is None or len(data) < size:
            return "incomplete"
        try:
            next(decode(data), None)
        except (ValueError, KeyError, IndexError, TypeError, struct.error) as error:
            return f"unreadable: {error}"
        return None

    return pd.Series([of(*row) for row in zip(content, n_bytes)], dtype=object)


def check_files(files: DataFrame) -> DataFrame:
    """The manifest with ``reason``: why a file can't be used, null if it can."""
    return files.withColumn("reason", _problem("content", "n_bytes"))


def netcdf_readings(files: DataFrame) -> DataFrame:
    """The usable files' values in the form of ``grid_readings``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, name, received in zip(batch["content"], batch["file_name"], batch["received_at"]):
                for rows in decode(data):
                    yield rows.assign(source_file=name, received_at=received)

    return files.select("content", "file_name", "received_at").mapInPandas(read, _READING)
