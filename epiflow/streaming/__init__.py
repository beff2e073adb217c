"""Structured Streaming jobs over the raw topic records.

Every job takes a streaming DataFrame of records (see
:func:`epiflow.sources.read_topic_stream`), an output folder and a
checkpoint folder, and returns the started query. Jobs with several
outputs use one ``foreachBatch`` so the source is scanned once per
micro-batch; each output of a batch lands in its own ``batch_id=<n>``
folder and a replayed batch is skipped, which makes the outputs
exactly-once on top of the checkpoint's at-least-once replay.
"""
from epiflow.streaming.ingest import ingest_routed_events, load_event_store
from epiflow.streaming.state import load_deduplicated_events, raise_outbreak_alerts

__all__ = [
    
    "ingest_routed_events", "load_event_store",
    
    
    
    "load_deduplicated_events", "raise_outbreak_alerts",
]
