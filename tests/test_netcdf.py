"""NetCDF files that the test writes itself, read back in every way of storing them."""

import datetime as dt
import struct

import numpy as np
import pytest
from thermoscope.sources.netcdf import decode

CODES = {"S1": 2, ">i2": 3, ">i4": 4, ">f4": 5, ">f8": 6}


def padded(data):
    return data + b"\0" * (-len(data) % 4)


def text(value):
    return struct.pack(">i", len(value)) + padded(value.encode())


def attributes(values):
    out = struct.pack(">ii", 12 if values else 0, len(values))
    for name, value in values.items():
        kind, data = ("S1", value.encode()) if isinstance(value, str) else (value.dtype.str, value.tobytes())
        count = len(data) // np.dtype(kind).itemsize
        out += text(name) + struct.pack(">ii", CODES[kind], count) + padded(data)
    return out


def write(times, units, latitude, longitude, values, packing, grows):
    """A file of the classic format. With ``grows``, time is the record dimension."""
    sizes = {"time": len(times), "latitude": len(latitude), "longitude": len(longitude)}
    variables = [("latitude", ["latitude"], {}, latitude), ("longitude", ["longitude"], {}, longitude),
                 ("time", ["time"], {"units": units}, times), ("t2m", list(sizes), packing, values)]
    dims = b"".join(text(n) + struct.pack(">i", 0 if grows and n == "time" else size) for n, size in sizes.items())
    head = b"CDF\x01" + struct.pack(">iii", len(times) if grows else 0, 10, 3) + dims + attributes({"Conventions": "CF-1.7"})

    def header(begins):
        out = head + struct.pack(">ii", 11, len(variables))
        for (name, own, about, data), begin in zip(variables, begins):
            out += text(name) + struct.pack(">i", len(own)) + b"".join(struct.pack(">i", list(sizes).index(d)) for d in own)
            out += attributes(about) + struct.pack(">iii", CODES[data.dtype.str], 0, begin)
        return out

    at, begins, body = len(header([0] * 4)), [], b""
    for _, own, _, data in variables:
        begins.append(at + len(body))
        if not (grows and own[0] == "time"):
            body += padded(data.tobytes())
    if grows:
        begins[2:] = [at + len(body), at + len(body) + len(padded(times[:1].tobytes()))]
        body += b"".join(padded(t.tobytes()) + padded(v.tobytes()) for t, v in zip(times[:, None], values))
    return header(begins) + body


FLOATS = np.array([[[280.5, 281.0, np.nan]], [[282.0, -999.0, 283.25]]], dtype=">f4")
EXPECTED = [280.5, 281.0, None, 282.0, None, 283.25]


def made_file(packed=False, grows=False, values=FLOATS):
    packing = {"_FillValue": np.array([-999.0], dtype=">f4")}
    if packed:
        missing = np.isnan(values) | (values == -999)
        packing = {"scale_factor": np.array([0.25]).astype(">f8"), "add_offset": np.array([270.0]).astype(">f8"),
                   "_FillValue": np.array([-32767], dtype=">i2")}
        values = np.where(missing, -32767, (np.where(missing, 270, values) - 270) * 4).astype(">i2")
    times, units = (np.array([24.0, 48.0]), "hours since 1999-12-31 00:00:00") if packed else (
        np.array([0, 1]), "days since 2000-01-01")
    return write(times.astype(">f8" if packed else ">i4"), units, np.array([42.1], dtype=">f4"),
                 np.array([1.0, 1.2, 1.4], dtype=">f8"), values, packing, grows)


@pytest.mark.parametrize("packed", [False, True])
@pytest.mark.parametrize("grows", [False, True])
def test_values_come_back_however_they_are_stored(packed, grows):
    (rows,) = decode(made_file(packed, grows))
    assert [None if np.isnan(v) else v for v in rows["t2m"]] == EXPECTED
    assert rows["time"].dt.strftime("%Y-%m-%d").tolist() == ["2000-01-01"] * 3 + ["2000-01-02"] * 3
    assert rows["longitude"].tolist() == [1.0, 1.2, 1.4] * 2


def test_wide_maps_are_handed_on_in_parts_of_bounded_size():
    values = np.arange(8 * 200 * 200).reshape(8, 200, 200).astype(">f4")  # made up
    places = np.arange(200).astype(">f8")
    parts = list(decode(write(np.arange(8).astype(">i4"), "days since 2000-01-01", places, places, values, {}, False)))
    assert max(len(part) for part in parts) <= 1 << 17
    assert np.concatenate([part["t2m"] for part in parts]).tolist() == values.ravel().tolist()
