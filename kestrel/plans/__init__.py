"""End-to-end jobs.

Each job has the form ``job(spark, data_dir) -> DataFrame``: it reads the tables
it needs from ``data_dir`` (``<data_dir>/<table>.parquet``), runs its transforms,
writes its outputs into a new folder below the session's shared work folder
(``spark.checkpoint.dir``) and returns the result.  ``kestrel.plans.catalog``
lists them by name.
"""
