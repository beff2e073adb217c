"""Readers and writers for the event tables, files, topics and stores."""

from epiflow.sources.tables import read_table, TABLES
from epiflow.sources.files import (
    HISTORY_CSV_SCHEMA, read_events_csv, read_lines, write_key_counts,
    read_key_count_lines, materialize,
)
from epiflow.sources.store import (
    STORE_COLUMNS, read_event_store, write_event_store, append_batch,
)

__all__ = [
    "read_table", "TABLES", "HISTORY_CSV_SCHEMA", "read_events_csv", "read_lines",
    "write_key_counts", "read_key_count_lines", "materialize",
    
    "STORE_COLUMNS", "read_event_store", "write_event_store", "append_batch",
    
]
