"""End-to-end jobs over a folder of input tables.

Every public function here takes ``(spark, data_dir, **params)``, reads the
raw tables stored as ``<data_dir>/<name>.parquet`` and returns the result as
a DataFrame; the ``run_*`` functions also write their tables.
"""
