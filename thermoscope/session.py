"""Spark session settings and the shared folder for lineage cuts."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution (runtime
# coalescing, skew splitting and broadcast decisions on measured sizes) and
# Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "thermoscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    On a cluster, leave ``master`` unset and let the launcher decide; size
    ``spark.sql.shuffle.partitions`` to the data through ``conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Jobs
    stage intermediate tables below it, so they survive the loss of any
    executor. On a cluster it must be set by whoever runs the job; only a
    single-machine ``local`` session without one gets a fresh folder of its
    own, since there every task shares that machine's disk.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a shared folder "
                "(for example an object-store prefix) visible to every executor")
        root = tempfile.mkdtemp(prefix="thermoscope-checkpoints-")
        sc.setCheckpointDir(root)
    return str(root).rstrip("/")
