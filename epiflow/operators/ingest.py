"""Decoding, validation and routing of raw topic records.

A record's ``value`` is parsed once into a VARIANT. That keeps what a
plain ``from_json`` loses: whether a key is absent, present with JSON
null, or present with a non-string value. Each event field is taken from
its PascalCase key when that key is present, else from its snake_case key
(keys match case-sensitively).

Validation (first reason that applies):

* ``malformed``      -- the value is null or not a JSON object;
* ``bad_event_type`` -- the type field is present but null or not a string;
* ``bad_severity``   -- likewise for severity.

Routing gives each accepted event one topic, type before severity:
``t = lower(type)`` (``'other'`` when absent) and ``s = lower(severity)``
(``'low'`` when absent), without trimming. A type or severity name is its
own topic, ``other`` and everything unmatched go to ``general_events``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiflow.functions import canonical, parse_event_time

# Event fields: (output column, PascalCase key, snake_case key).
EVENT_FIELDS = (
    ("event_type", "EventType", "event_type"),
    ("event_time", "Timestamp", "timestamp"),
    ("location", "Location", "location"),
    ("severity", "Severity", "severity"),
    ("details", "Details", "details"),
)

# Topics named after event types, and after severities.
TYPE_TOPICS = ("hospital_admission", "emergency_incident", "vaccination")
SEVERITY_TOPICS = ("low", "medium", "high")
CATCH_ALL_TOPIC = "general_events"


def decode_messages(msgs: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``is_object``, per-field presence/type flags and string values.

    For each field F: ``F`` (the text when the value is a JSON string, else
    null) and ``F__ok`` (absent or a string: the field does not reject).
    """
    # of repeated keys the last one counts, as in most JSON readers
    msgs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # the parser stops after one value and takes any text behind it; in a list
    # that must end with the text's own digest, which no text holds, such text
    # is an error or a further element
    text = F.col(value_col)
    marker = F.sha2(text, 256)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(', "'), marker, F.lit('"]')))
    whole = F.try_variant_get(listed, "$[1]", "string") == marker
    # exploding keeps the optimizer from repeating the parse in every filter
    out = msgs.select("*", F.explode(F.array(F.when(whole, F.variant_get(listed, "$[0]", "variant")))).alias("__v"))
    vv = F.col("__v")
    out = out.withColumn("is_object", F.coalesce(
        F.schema_of_variant(vv).startswith("OBJECT"), F.lit(False)))
    for name, pascal, snake in EVENT_FIELDS:
        raw = F.when(F.variant_get(vv, f"$.{pascal}", "variant").isNotNull(),
                     F.variant_get(vv, f"$.{pascal}", "variant")).otherwise(
            F.variant_get(vv, f"$.{snake}", "variant"))
        out = out.withColumn(f"__{name}", raw)
        is_str = F.coalesce(F.schema_of_variant(F.col(f"__{name}")) == "STRING", F.lit(False))
        out = out.withColumn(f"{name}__present", F.col(f"__{name}").isNotNull())
        out = out.withColumn(f"{name}__ok", ~F.col(f"{name}__present") | is_str)
        out = out.withColumn(name + "__text", F.when(
            is_str, F.variant_get(F.col(f"__{name}"), "$", "string")))
    drop = ["__v"] + [f"__{n}" for n, _, _ in EVENT_FIELDS]
    return out.drop(*drop)


def event_columns(decoded: DataFrame, keep=("msg_id",)) -> list[Column]:
    """The five event columns of a decoded record (time parsed, UTC)."""
    return [*[F.col(k) for k in keep],
            F.col("event_type__text").alias("event_type"),
            parse_event_time("event_time__text").alias("event_time"),
            F.col("location__text").alias("location"),
            F.col("severity__text").alias("severity"),
            F.col("details__text").alias("details")]


def rejection_reason() -> Column:
    return (F.when(~F.col("is_object"), F.lit("malformed"))
            .when(~F.col("event_type__ok"), F.lit("bad_event_type"))
            .when(~F.col("severity__ok"), F.lit("bad_severity")))


def with_reason(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("reason", rejection_reason())


def route_topic() -> Column:
    """One topic per accepted record: type first, then severity."""
    t = F.coalesce(F.lower(F.col("event_type__text")), F.lit("other"))
    s = F.coalesce(F.lower(F.col("severity__text")), F.lit("low"))
    own = list(TYPE_TOPICS) + list(SEVERITY_TOPICS)
    return (F.when(t.isin(own), t)
            .when(t == "other", F.lit(CATCH_ALL_TOPIC))
            .when(s.isin(list(SEVERITY_TOPICS)), s)
            .otherwise(F.lit(CATCH_ALL_TOPIC)))


def fan_out_topics() -> Column:
    """Type topic and severity topic of an accepted record, or the catch-all."""
    t = F.lower(F.col("event_type__text"))
    s = F.coalesce(F.lower(F.col("severity__text")), F.lit("low"))
    tt = F.when(t.isin(list(TYPE_TOPICS)), t)
    st = F.when(s.isin(list(SEVERITY_TOPICS)), s)
    both = F.array_compact(F.array(tt, st))
    return F.when(F.size(both) == 0, F.array(F.lit(CATCH_ALL_TOPIC))).otherwise(
        F.array_distinct(both))


def split_invalid(msgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``; rejected rows carry ``reason``."""
    dec = with_reason(decode_messages(msgs))
    return dec.where(F.col("reason").isNull()), dec.where(F.col("reason").isNotNull())


def quarantine(msgs: DataFrame) -> DataFrame:
    _, rejected = split_invalid(msgs)
    return rejected.select("msg_id", "value", "reason")


def route_events(msgs: DataFrame) -> DataFrame:
    """Accepted records with their topic and event fields."""
    accepted, _ = split_invalid(msgs)
    return accepted.select("msg_id", route_topic().alias("topic"),
                           *event_columns(accepted, keep=()), "value")


def fan_out_events(msgs: DataFrame) -> DataFrame:
    accepted, _ = split_invalid(msgs)
    return accepted.select("msg_id", F.explode(fan_out_topics()).alias("topic"))


def typed_events(msgs: DataFrame, keep=("msg_id",)) -> DataFrame:
    """Every record whose value is a JSON object, as a typed event row.

    Non-string field values become null; no record is rejected for them.
    """
    dec = decode_messages(msgs)
    return dec.where("is_object").select(*event_columns(dec, keep=keep))


def parse_events(raw: DataFrame, labelled: bool = False, keep=("msg_id",)) -> DataFrame:
    """JSON records to the five event columns, plus ``is_anomaly`` when
    ``labelled`` (from ``Is_Anomaly`` or ``is_anomaly``; a number, else null)."""
    dec = decode_messages(raw)
    cols = event_columns(dec, keep=keep)
    if labelled:
        v = F.try_parse_json(F.col("value"))
        lab = F.coalesce(F.try_variant_get(v, "$.Is_Anomaly", "int"),
                         F.try_variant_get(v, "$.is_anomaly", "int"))
        cols.append(lab.alias("is_anomaly"))
    return dec.where("is_object").select(*cols)


def normalize_stored_events(stored: DataFrame) -> DataFrame:
    """Canonical category text and a parsed time for stored rows."""
    return stored.select(
        "store_id",
        canonical("event_type").alias("event_type"),
        parse_event_time("event_ts", strip=True).alias("event_time"),
        canonical("location").alias("location"),
        canonical("severity").alias("severity"),
        "details")

