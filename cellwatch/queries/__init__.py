"""Predefined reports and job runs, each a function of ``(spark, data_dir)``.

``data_dir`` contains the input tables as ``<table>.parquet``. Queries that write tables use a new
directory under ``spark.checkpoint.dir``; to set the location, call the job in ``cellwatch.plans``.
The ``sql`` directory contains reference SQL for the queries, independent of the Spark code.
"""
