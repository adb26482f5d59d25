"""Intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from thermoscope.session import checkpoint_root

_staged: list[str] = []


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder (read from
    the session's ``spark.checkpoint.dir``) and read it back.

    This cuts the lineage (a lost executor costs a re-read, not a rerun) and,
    unlike an RDD checkpoint, gives the optimizer real file sizes for join
    planning plus column pruning and filter pushdown on re-reads.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/stage-{uuid.uuid4().hex}"
    df.write.parquet(path)
    _staged.append(path)
    return spark.read.schema(df.schema).parquet(path)


def release_staged(spark: SparkSession) -> int:
    """Delete the folders that ``stage`` wrote in this process, and return
    their number. Call it once the results built on them are written: results
    are lazy and still read the staged tables until then."""
    released = 0
    while _staged:
        path = spark._jvm.org.apache.hadoop.fs.Path(_staged.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        released += 1
    return released
