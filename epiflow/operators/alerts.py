"""Alert thresholds learned from past days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiflow.functions import canonical


def daily_anomalies(history: DataFrame) -> DataFrame:
    """Anomalies per canonical location and UTC date that has events, ``(location, date, n)``.

    Rows without a time or location are left out.
    """
    return (history.where(F.col("event_time").isNotNull() & F.col("location").isNotNull())
            .groupBy(canonical("location").alias("location"), F.to_date("event_time").alias("date"))
            .agg(F.count_if(F.col("is_anomaly") == 1).alias("n")))


def date_span(daily: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """The first and the last date of the rows."""
    return tuple(daily.agg(F.min("date"), F.max("date")).first())


def alert_thresholds(history: DataFrame, percent: int = 5) -> DataFrame:
    """Per location, the daily anomaly count above which to raise an alarm.

    The threshold is the smallest count that at most ``percent`` percent of all
    past days exceed. Days without anomalies count as 0 but are never written
    out: with ``k`` alarms allowed, the threshold is the count of the location's
    day number ``k + 1``, busiest first, or 0 if it has fewer days. Past days
    run from the first date to the end of the month before the latest one; the
    days of the latest month check the threshold. Without past days the
    threshold and both alarm counts are null. A window holds one row per day of
    a location, never events.
    """
    daily = daily_anomalies(history)
    first, last = date_span(daily)
    check_start = last.replace(day=1) if last else None
    past_days = (check_start - first).days if last and first < check_start else 0
    check_days = (last - max(first, check_start)).days + 1 if last else 0
    is_past = F.col("date") < F.lit(check_start)
    busiest = Window.partitionBy("location").orderBy(F.desc("past"), F.desc("n"))
    allowed = percent * past_days // 100
    limit = F.coalesce(F.max(F.when(F.col("past") & (F.col("place") == allowed + 1), F.col("n")))
                       .over(Window.partitionBy("location")), F.lit(0))
    placed = (daily.withColumn("past", is_past).withColumn("place", F.row_number().over(busiest))
              .withColumn("threshold", limit if past_days else F.lit(None).cast("bigint")))
    alarm = F.col("n") > F.col("threshold")
    known = F.col("threshold").isNotNull()
    return (placed.groupBy("location", "threshold")
            .agg(F.count_if(alarm & F.col("past")).alias("past"), F.count_if(alarm & ~F.col("past")).alias("check"))
            .select("location", F.col("threshold").cast("bigint").alias("threshold"), F.lit(past_days).cast("bigint").alias("past_days"),
                    F.when(known, F.col("past")).alias("past_alarms"), F.lit(check_days).cast("bigint").alias("check_days"),
                    F.when(known, F.col("check")).alias("check_alarms")))
