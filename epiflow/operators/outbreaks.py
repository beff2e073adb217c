"""Anomaly and outbreak reports over labelled history and predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiflow.functions import canonical, parse_event_time
from epiflow.operators.reports import count_by, filter_anomalies, rank_rows


def combine_events(history: DataFrame, stored: DataFrame) -> DataFrame:
    """Bag union of labelled history and stored events by column name.

    ``source`` tells the two apart and ``id`` carries event_id or store_id;
    stored rows get their text time parsed and a null label.
    """
    h = history.select(F.lit("history").alias("source"), F.col("event_id").alias("id"),
                       "event_type", "event_time", "location", "severity", "details",
                       "is_anomaly")
    s = stored.select(F.lit("store").alias("source"), F.col("store_id").alias("id"),
                      "event_type",
                      parse_event_time("event_ts", strip=True).alias("event_time"),
                      "location", "severity", "details")
    return h.unionByName(s, allowMissingColumns=True)


def past_outbreaks(events: DataFrame) -> DataFrame:
    """Anomalous events per UTC date and canonical location."""
    flagged = filter_anomalies(events)
    return (count_by(flagged, {"date": F.to_date("event_time"),
                               "location": canonical("location")})
            .withColumnRenamed("count", "n_anomalies"))


def outbreak_episodes(history: DataFrame) -> DataFrame:
    """Runs of a location's anomalies that lie at most 24 hours apart.

    Anomalies of one UTC day always belong together, so they are first reduced
    to one row per location and day; the window that finds the gaps holds days,
    never events. A single anomaly is an episode of its own.
    """
    flagged = filter_anomalies(history).where(F.col("event_time").isNotNull() & F.col("location").isNotNull())
    days = (flagged.groupBy(canonical("location").alias("location"), F.to_date("event_time").alias("date"))
            .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("location").orderBy("date")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) > 24 * 3600 * 1_000_000
    return (days.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("episode", F.sum("starts").over(order))
            .groupBy("location", "episode")
            .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("n_anomalies"))
            .drop("episode"))


def location_anomaly_rates(history: DataFrame) -> DataFrame:
    labelled = history.where(F.col("is_anomaly").isNotNull())
    per_loc = (labelled.select(canonical("location").alias("location"), "is_anomaly")
               .groupBy("location")
               .agg(F.count(F.lit(1)).alias("n_events"),
                    F.count_if(F.col("is_anomaly") == 1).cast("bigint").alias("n_anomalies")))
    rated = per_loc.withColumn("rate", F.col("n_anomalies") / F.col("n_events"))
    return rank_rows(rated, F.desc("rate"), F.desc("n_events"), F.asc_nulls_last("location"))


def monthly_top_locations(history: DataFrame, n: int = 3) -> DataFrame:
    """Per month, the n locations with the most anomalies (ties by name)."""
    flagged = filter_anomalies(history).where(F.col("event_time").isNotNull() & F.col("location").isNotNull())
    counts = (count_by(flagged, {"month": F.trunc(F.to_date("event_time"), "month"),
                                 "location": canonical("location")})
              .withColumnRenamed("count", "n_anomalies"))
    w = Window.partitionBy("month").orderBy(F.desc("n_anomalies"), F.asc("location"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n).select("month", "rank", "location", "n_anomalies"))


def is_flagged_text(c) -> F.Column:
    """A stored label such as '1', '1.0' or ' 1 ' counts as flagged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.btrim(col).try_cast("double") == F.lit(1.0), F.lit(False))


def predicted_outbreak_counts(pred: DataFrame) -> DataFrame:
    """Scored and flagged risk predictions per location and severity."""
    return (pred.select(canonical("location").alias("location"),
                        canonical("severity").alias("severity"),
                        is_flagged_text("is_anomaly").alias("flag"))
            .groupBy("location", "severity")
            .agg(F.count(F.lit(1)).alias("n_scored"),
                 F.count_if("flag").cast("bigint").alias("n_flagged")))


def predicted_anomaly_counts(pred: DataFrame) -> DataFrame:
    """Scored and flagged anomaly predictions per location and type."""
    return (pred.select(canonical("location").alias("location"),
                        canonical("event_type").alias("event_type"),
                        (F.col("is_anomaly").cast("double") == 1.0).alias("flag"))
            .groupBy("location", "event_type")
            .agg(F.count(F.lit(1)).alias("n_scored"),
                 F.count_if("flag").cast("bigint").alias("n_flagged")))
