"""Continuous ingest: validate, route, publish and store topic records."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.operators.ingest import (
    decode_messages, event_columns, rejection_reason, route_topic,
)
from epiflow.sources.store import append_batch
from epiflow.sources.topics import write_topics
from epiflow.streaming.common import start


def ingest_routed_events(records: DataFrame, topics_path: str, store_path: str,
                         quarantine_path: str, checkpoint: str,
                         trigger: dict | None = None, topic_sink=None):
    """Route every accepted record to one topic and append it to the store.

    Per micro-batch, in one pass over the batch:

    * accepted payloads, unchanged, go to ``topics_path`` partitioned by
      topic (or to ``topic_sink(df_of_topic_value, batch_id)``, e.g. a
      Kafka writer);
    * accepted events (msg_id, topic and the five fields) are appended to
      the store at ``store_path``;
    * rejected records go to ``quarantine_path`` with their reason.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        dec = decode_messages(batch).withColumn("reason", rejection_reason())
        dec = dec.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ok = dec.where(F.col("reason").isNull()).withColumn("topic", route_topic())
            if topic_sink is not None:
                topic_sink(ok.select("topic", "value"), batch_id)
            else:
                write_topics(ok, topics_path, batch_id=batch_id)
            append_batch(ok.select(*event_columns(ok, keep=("msg_id", "topic"))),
                         store_path, batch_id)
            append_batch(dec.where(F.col("reason").isNotNull())
                         .select("msg_id", "value", "reason"), quarantine_path, batch_id)
        finally:
            dec.unpersist()

    writer = records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def load_event_store(records: DataFrame, store_path: str, checkpoint: str,
                     trigger: dict | None = None, url: str | None = None,
                     table: str = "health_events", properties: dict | None = None):
    """Store every decodable record as a typed event row, without routing.

    Appends go to a Parquet store (one folder per batch, replays skipped)
    or, with ``url``, to a JDBC table in one transaction per batch.
    """
    from epiflow.sources.store import write_event_store

    def handle(batch: DataFrame, batch_id: int) -> None:
        dec = decode_messages(batch)
        rows = dec.where("is_object").select(*event_columns(dec, keep=("msg_id",)))
        write_event_store(rows, store_path, batch_id=batch_id, url=url, table=table,
                          properties=properties)

    writer = records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return start(writer, trigger)
