"""The event store: events appended by the stream consumers.

Two back ends: a Parquet folder (the default, and what the tests use) and
any JDBC database reachable through a driver on the class path. Appends
are idempotent per micro-batch: a Parquet batch lands in its own
``batch_id=<n>`` folder and is skipped when that folder is already
complete; a JDBC batch carries its ``batch_id`` column so that a replayed
batch can be recognised.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.session import list_dir, move_path, path_exists

# The five stored event fields, in store order.
STORE_COLUMNS = ("event_type", "event_time", "location", "severity", "details")


def read_event_store(spark: SparkSession, path: str | None = None, *,
                     url: str | None = None, table: str = "health_events",
                     partition_column: str | None = None, lower_bound=None,
                     upper_bound=None, num_partitions: int | None = None,
                     properties: dict | None = None) -> DataFrame:
    """Scan the stored events from a Parquet folder or a JDBC table.

    For JDBC, give a numeric ``partition_column`` with bounds so the scan
    runs as ``num_partitions`` parallel range queries instead of one.
    """
    if url is None:
        return spark.read.parquet(path)
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column,
                               lowerBound=lower_bound, upperBound=upper_bound,
                               numPartitions=num_partitions or 8,
                               properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


def append_batch(df: DataFrame, path: str, batch_id: int,
                 partition_by: list[str] | None = None) -> bool:
    """Append one micro-batch to a Parquet folder exactly once.

    The batch is written to a hidden folder first and becomes
    ``<path>/batch_id=<n>`` with one rename, so readers see all of it or
    nothing. If that folder is complete, the batch is a replay after a restart
    and is skipped; an incomplete one is kept under ``_unfinished``, which
    readers pass over. Returns whether anything was written.
    """
    spark = df.sparkSession
    name, attempt = f"batch_id={int(batch_id)}", uuid.uuid4().hex[:12]
    if path_exists(spark, f"{path}/{name}/_SUCCESS"):
        return False
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/_writing/{attempt}")
    if path_exists(spark, f"{path}/{name}"):
        move_path(spark, f"{path}/{name}", f"{path}/_unfinished/{attempt}")
    move_path(spark, f"{path}/_writing/{attempt}", f"{path}/{name}")
    return True


def write_event_store(df: DataFrame, path: str | None = None, *, batch_id: int = 0,
                      url: str | None = None, table: str = "health_events",
                      typed: bool = True, properties: dict | None = None) -> None:
    """Append events to the store (creating it when absent).

    ``typed=False`` stores the time as text, as some stores keep it. In a
    JDBC store each batch is written in one transaction and tagged with its
    ``batch_id``; a batch id already present is not written again.
    """
    out = df
    if not typed and "event_time" in out.columns:
        out = out.withColumn("event_time",
                             F.date_format("event_time", "yyyy-MM-dd HH:mm:ss"))
    if url is None:
        append_batch(out, path, batch_id)
        return
    props = dict(properties or {})
    props.setdefault("batchsize", "10000")
    spark = df.sparkSession
    try:
        seen = spark.read.jdbc(
            url, f"(SELECT COUNT(*) AS n FROM {table} WHERE batch_id = {int(batch_id)}) seen",
            properties=props).collect()[0][0]
    except Exception:  # the table does not exist yet; the write creates it
        seen = 0
    if seen:
        return  # a replayed batch: its rows are already stored
    # one partition is one transaction, so a batch is stored whole or not at all
    (out.withColumn("batch_id", F.lit(int(batch_id))).coalesce(1)
     .write.mode("append").jdbc(url, table, properties=props))


def _versions(spark: SparkSession, path: str) -> list[str]:
    """The complete versions of a table, oldest first."""
    return [name for name in list_dir(spark, path)
            if name.startswith("version=") and path_exists(spark, f"{path}/{name}/_SUCCESS")]


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of a table written by :func:`replace_table`."""
    versions = _versions(spark, path)
    return spark.read.parquet(f"{path}/{versions[-1]}") if versions else None


def replace_table(df: DataFrame, path: str, tag: str, partition_by: list[str] | None = None) -> bool:
    """Replace a table as a whole while its readers keep the old version.

    The rows are written to a hidden folder and become the newest version with
    one rename, so a run that stops halfway leaves the old version in place.
    Nothing is written if the newest version carries the same ``tag``, which
    stands for the state of the input. Returns whether the table changed. Old
    versions stay for running readers; remove them when none is left.
    """
    spark = df.sparkSession
    versions = _versions(spark, path)
    if versions and versions[-1].endswith(f"-{tag}"):
        return False
    number = int(versions[-1].split("=")[1].split("-")[0]) + 1 if versions else 0
    writing = f"{path}/_writing/{uuid.uuid4().hex[:12]}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(writing)
    move_path(spark, writing, f"{path}/version={number:06d}-{tag}")
    return True
