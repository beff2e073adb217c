"""Jobs over delimited event lines and the stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiflow.operators import ingest, lines
from epiflow.plans.common import canon_sql, table
from epiflow.session import job_dir
from epiflow.sources.files import read_key_count_lines, write_key_counts

C = canon_sql


def event_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and location counts in one key space, written as key<TAB>count."""
    counts = lines.key_counts(table(spark, data_dir, "event_lines"))
    out = job_dir(spark, "event_key_counts", data_dir, fresh=True)
    write_key_counts(counts, out)
    return read_key_count_lines(spark, out)


_STRIPPED = "trim(line, ' ' || chr(9) || chr(13) || chr(10))"
EVENT_KEY_COUNTS_SQL = f"""
WITH f AS (SELECT string_split({_STRIPPED}, ',') AS p FROM event_lines WHERE {_STRIPPED} <> ''),
     k AS (SELECT p[2] AS key FROM f WHERE len(p) >= 4 UNION ALL SELECT p[4] FROM f WHERE len(p) >= 4)
SELECT key, count(*) AS count FROM k GROUP BY 1
"""


def line_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each white-space separated word over all delimited lines."""
    return lines.word_count(table(spark, data_dir, "event_lines"))


# Unicode white space (and the ASCII separators 0x1C-0x1F), in RE2 syntax.
LINE_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(line, '[\p{Z}\t\n\x{0B}\x{0C}\r\x{85}\x{1C}-\x{1F}]+')) AS word
      FROM event_lines)
WHERE word <> '' GROUP BY 1
"""


def normalize_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events with canonical category text and a parsed UTC time."""
    return ingest.normalize_stored_events(table(spark, data_dir, "stored_events"))


_TS = "trim(event_ts, ' ' || chr(9) || chr(13) || chr(10))"
NORMALIZE_STORED_EVENTS_SQL = f"""
SELECT store_id, {C('event_type')} AS event_type,
       coalesce(try_strptime({_TS}, '%Y-%m-%d %H:%M:%S'), try_strptime({_TS}, '%Y-%m-%dT%H:%M:%S')) AS event_time,
       {C('location')} AS location, {C('severity')} AS severity, details
FROM stored_events
"""


def quarantine_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be routed or stored, with the first reason that applies."""
    return ingest.quarantine(table(spark, data_dir, "event_messages"))


def fan_out_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted record's type topic and severity topic, or the catch-all topic."""
    return ingest.fan_out_events(table(spark, data_dir, "event_messages"))


# DuckDB spelling of record validation: the field a key check applies to
# is the PascalCase key when present, else the snake_case key.
def _pick_sql(pascal: str, snake: str) -> str:
    return (f"CASE WHEN json_type(value, '$.{pascal}') IS NOT NULL THEN '$.{pascal}' "
            f"ELSE '$.{snake}' END")


_CHECKED_SQL = f"""
WITH j AS (
  SELECT msg_id, value, CASE WHEN coalesce(json_valid(value), false) THEN value ELSE '0' END AS jv
  FROM event_messages),
m AS (SELECT msg_id, value, jv, json_type(jv) = 'OBJECT' AS obj FROM j),
o AS (SELECT msg_id, value AS raw, obj, CASE WHEN obj THEN jv ELSE '{{}}' END AS value FROM m),
c AS (
  SELECT msg_id, raw AS value, obj,
         CASE WHEN obj THEN json_type(value, {_pick_sql('EventType', 'event_type')}) END AS tt,
         CASE WHEN obj THEN json_type(value, {_pick_sql('Severity', 'severity')}) END AS st,
         CASE WHEN obj THEN json_extract_string(value, {_pick_sql('EventType', 'event_type')}) END AS t,
         CASE WHEN obj THEN json_extract_string(value, {_pick_sql('Severity', 'severity')}) END AS s
  FROM o),
r AS (
  SELECT *, CASE WHEN NOT obj THEN 'malformed'
                 WHEN tt IS NOT NULL AND tt <> 'VARCHAR' THEN 'bad_event_type'
                 WHEN st IS NOT NULL AND st <> 'VARCHAR' THEN 'bad_severity' END AS reason
  FROM c)
"""
QUARANTINE_INVALID_MESSAGES_SQL = _CHECKED_SQL + """
SELECT msg_id, value, reason FROM r WHERE reason IS NOT NULL
"""
FAN_OUT_EVENTS_SQL = _CHECKED_SQL + """
, a AS (SELECT msg_id, lower(t) AS t, lower(coalesce(s, 'low')) AS s FROM r WHERE reason IS NULL),
  x AS (SELECT msg_id, t AS topic FROM a WHERE t IN ('hospital_admission', 'emergency_incident', 'vaccination')
        UNION ALL SELECT msg_id, s FROM a WHERE s IN ('low', 'medium', 'high')
        UNION ALL SELECT msg_id, 'general_events' FROM a
          WHERE coalesce(t NOT IN ('hospital_admission', 'emergency_incident', 'vaccination'), true)
            AND s NOT IN ('low', 'medium', 'high'))
SELECT DISTINCT msg_id, topic FROM x
"""
