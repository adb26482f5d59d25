"""One-to-many expansion joins that stay balanced when one key is hot.

Several operators copy a keyed series to every member of its key: a shared
cell set to every city using it, a city's series to every pair naming it.
If one key has a large share of the members, a plain join writes
``rows(key) x members(key)`` rows from one task. Here a hot key's members are
split into chunks of at most ``members_per_task`` by a hash salt, and the
series rows of that key are copied once per chunk, so the output of one key
spreads over many tasks. Keys with few members get a single salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MEMBERS_PER_TASK = 2048
ROWS_PER_TASK = 250_000


def spread_rows(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` partitioned by ``keys`` into tasks of about ``ROWS_PER_TASK`` rows.

    A reduction that keeps most of its rows needs a hash table as large as its task.
    Left to itself, adaptive execution merges partitions by their compressed size,
    up to millions of rows, and the tables outgrow the task's memory. The number of
    tasks follows the rows instead, which are counted first.
    """
    return df.repartition(tasks(df), *keys)


def spread_ranges(df: DataFrame, *keys: str) -> DataFrame:
    """``spread_rows`` by ranges of ``keys``, so that a task holds neighbouring keys."""
    return df.repartitionByRange(tasks(df), *keys)


def tasks(df: DataFrame) -> int:
    """The number of tasks in which ``df`` has about ``ROWS_PER_TASK`` rows each."""
    return max(2, -(-df.count() // ROWS_PER_TASK))


def expand_to_members(series: DataFrame, members: DataFrame, keys: Sequence[str],
                      members_per_task: int = DEFAULT_MEMBERS_PER_TASK) -> DataFrame:
    """Inner join of ``series`` and ``members`` on ``keys``, hot keys salted."""
    keys = list(keys)
    member_cols = [c for c in members.columns if c not in keys]
    sizes = (members.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_chunks", F.greatest(F.lit(1), F.ceil(
                 F.col("_n") / F.lit(members_per_task)).cast("int"))))
    salted_members = (members.join(sizes.select(*keys, "_chunks"), keys)
                      .withColumn("_salt", F.pmod(F.xxhash64(*member_cols),
                                                  F.col("_chunks")).cast("int"))
                      .drop("_chunks"))
    salts = sizes.select(*keys, F.explode(F.sequence(
        F.lit(0), F.col("_chunks") - 1)).alias("_salt"))
    salted_series = series.join(salts, keys)
    return salted_series.join(salted_members, keys + ["_salt"]).drop("_salt")
