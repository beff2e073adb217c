"""End-to-end jobs: each is ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the event tables as ``<name>.parquet``. Jobs that write
(derived tables, stream outputs, models) place their files under the
session's work folder (see :mod:`epiflow.session`). Where a job's result
can be stated in SQL, a reference query sits beside it as a ``*_SQL``
constant, written for DuckDB over the same tables registered as views.
"""
