"""Streaming summaries of fixed size.

A summary approximates an answer about all rows without keeping them, and two
summaries merge into the summary of both, so hours add up to days and months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.functions import canonical
from epiflow.streaming.common import append_to_folder
from epiflow.streaming.counts import decoded_events

LEVELS = ("hour", "day", "month")


def store_location_sketches(records: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None, log_size: int = 12):
    """Keep a summary of the distinct locations that report in each hour.

    The state holds one HyperLogLog sketch of ``2 ** log_size`` cells for each
    hour. A micro-batch appends the new sketches of the hours that it touched,
    late rows included; :func:`distinct_locations` merges the versions of an
    hour. Null locations are not counted, and rows without a time are left out.
    """
    # an empty text is a value too, which the sketch would pass over
    place = F.concat(F.lit("="), canonical("location"))
    sketches = (decoded_events(records).where(F.col("event_time").isNotNull())
                .groupBy(F.date_trunc("hour", "event_time").alias("hour"))
                .agg(F.hll_sketch_agg(place, F.lit(log_size)).alias("locations")))
    return append_to_folder(sketches, out_path, checkpoint, trigger, mode="update")


def distinct_locations(sketches: DataFrame) -> DataFrame:
    """Approximate distinct locations per hour, day and month, from the stored summaries alone.

    Returns ``(level, period_start, n_locations)``. A location that reports in
    several hours counts once in their day and month.
    """
    periods = F.explode(F.array(*(F.struct(F.lit(level).alias("level"), F.date_trunc(level, "hour").alias("period_start"))
                                  for level in LEVELS))).alias("period")
    return (sketches.select(periods, "locations").groupBy("period.level", "period.period_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("locations")).alias("n_locations")))


def count_frequent_locations(records: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None, tracked: int = 10_000):
    """Keep a summary of fixed size of the locations that report most, and the number of rows.

    The summary follows at most ``tracked`` locations, however many report, and
    is off by less than ``5 / tracked`` of all rows. Each micro-batch writes the
    present summary; a restarted stream goes on from its checkpoint.
    """
    place = canonical("location")
    summary = decoded_events(records).select(place.alias("location")).where(F.col("location").isNotNull()).agg(
        F.expr(f"approx_top_k_accumulate(location, {int(tracked)})").alias("summary"), F.count(F.lit(1)).alias("n_rows"))
    return append_to_folder(summary, out_path, checkpoint, trigger, mode="complete")


def frequent_locations(summary: DataFrame, share: float = 0.02) -> DataFrame:
    """``(location, n_events)`` of the locations with at least about ``share`` of all rows.

    The bound lies 5 % below the share, so that an estimate that is slightly too
    low does not hide a frequent location.
    """
    bound = 0.95 * share
    listed = summary.select(F.explode(F.expr(f"approx_top_k_estimate(summary, {int(1 / bound) + 1})")).alias("found"), "n_rows")
    return listed.where(F.col("found.count") > bound * F.col("n_rows")).select(
        F.col("found.item").alias("location"), F.col("found.count").alias("n_events"))
