"""Reading the routed topics back as one decoded event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from epiflow.operators.ingest import decode_messages, event_columns
from epiflow.streaming.common import start


def decode_routed(routed: DataFrame) -> DataFrame:
    """``(topic, value)`` payloads as ``(topic, five event fields)``."""
    dec = decode_messages(routed)
    return dec.select(*event_columns(dec, keep=("topic",)))


def merge_routed_topics(routed: DataFrame, out_path: str, checkpoint: str,
                        trigger: dict | None = None):
    """Decode the merged topic stream into a Parquet file sink."""
    writer = (decode_routed(routed).writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return start(writer, trigger)
