"""The event tables, one Parquet table per name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("event_history", "event_messages", "event_lines", "stored_events",
          "predicted_anomalies", "predicted_outbreaks", "event_scores")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``; filters and projections applied
    later are pushed into the scan by the optimizer."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the table ``name``, one file or a folder of files, as a stream."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # as a pattern, since a plain path of a stream has to be a folder
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")
