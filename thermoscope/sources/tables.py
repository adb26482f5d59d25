"""Locating input tables in a data folder."""

from __future__ import annotations


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
