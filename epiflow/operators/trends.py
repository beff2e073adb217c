"""What was going on before an event, and which words are new."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiflow.functions import canonical

DAY_MICROS = 24 * 3600 * 1_000_000
# Look-back of the trend columns, in days.
LOOK_BACK = (1, 7)


def location_trends(history: DataFrame) -> DataFrame:
    """Events and anomalies of the same location shortly before each event.

    Returns one row per ``event_id`` with ``events_<n>d`` and ``anomalies_<n>d``
    for each look-back of n days; events at the same moment do not count. The
    counts are null if the event has no time or location.

    The number of events before a moment is asked for at the event's time and at
    the start of each look-back; the differences are the counts. A window holds
    the events and questions of one location and UTC day, and the totals of
    earlier days are added, so a busy location is spread over its days.
    """
    events = history.dropDuplicates(["event_id"]).select(
        "event_id", canonical("location").alias("location"), F.unix_micros("event_time").alias("at"),
        F.coalesce((F.col("is_anomaly") == 1).cast("int"), F.lit(0)).alias("anomaly"))
    placed = events.where(F.col("at").isNotNull() & F.col("location").isNotNull())
    asked = placed.select("event_id", "location", F.explode(F.array(*(
        F.struct(F.lit(days).alias("days"), (F.col("at") - days * DAY_MICROS).alias("at")) for days in (0, *LOOK_BACK)))).alias("ask"))
    points = (placed.select(F.lit(None).cast("bigint").alias("event_id"), "location", F.lit(None).cast("int").alias("days"), "at",
                            F.lit(1).alias("event"), "anomaly")
              .union(asked.select("event_id", "location", "ask.days", "ask.at", F.lit(0), F.lit(0)))
              .withColumn("day", F.floor(F.col("at") / DAY_MICROS)))
    keys = ["location", "day"]
    earlier = Window.partitionBy("location").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = points.groupBy(*keys).agg(F.sum("event").alias("events"), F.sum("anomaly").alias("anomalies")).select(
        *keys, *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("events", "anomalies")))
    # questions come before events of the same moment
    so_far = Window.partitionBy(*keys).orderBy("at", "event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answers = (points.withColumns({"events": F.sum("event").over(so_far), "anomalies": F.sum("anomaly").over(so_far)})
               .where("event = 0").join(totals, keys)
               .select("event_id", "days", *((F.col(c) + F.col(f"{c}_before")).alias(c) for c in ("events", "anomalies"))))
    known = {(c, days): F.max(F.when(F.col("days") == days, F.col(c))) for c in ("events", "anomalies") for days in (0, *LOOK_BACK)}
    trends = answers.groupBy("event_id").agg(*(
        (known[c, 0] - known[c, days]).alias(f"{c}_{days}d") for days in LOOK_BACK for c in ("events", "anomalies")))
    return events.select("event_id").join(trends, "event_id", "left")


def emerging_terms(history: DataFrame, most: int = 10) -> DataFrame:
    """For each week, the terms of event details that exceed their share of the four weeks before most.

    Terms are runs of letters and marks, lower-cased and counted once per event.
    ``score`` is the excess over the expected number, in units of its standard
    deviation. Weeks without four earlier ones, or without events in them, are
    left out. Everything runs on one row per week and term.
    """
    rows = history.where(F.col("event_time").isNotNull() & F.col("details").isNotNull()).select(
        F.to_date(F.date_trunc("week", "event_time")).alias("week"), "details")
    words = F.array_distinct(F.transform(F.regexp_extract_all("details", F.lit(r"[\p{L}\p{M}]+"), F.lit(0)), F.lower))
    terms = rows.select("week", F.explode(words).alias("term")).groupBy("week", "term").agg(F.count(F.lit(1)).alias("n"))
    weeks = rows.groupBy("week").agg(F.count(F.lit(1)).alias("n"))

    def with_past(counts: DataFrame, *keys: str) -> DataFrame:
        """Each week's count beside the sum of the four weeks before."""
        turns = F.explode(F.sequence(F.lit(0), F.lit(4))).alias("turn")
        later = counts.select("week", *keys, "n", turns).withColumn("week", F.date_add("week", 7 * F.col("turn")))
        return later.groupBy("week", *keys).agg(F.sum(F.when(F.col("turn") == 0, F.col("n"))).alias("n"),
                                                F.coalesce(F.sum(F.when(F.col("turn") > 0, F.col("n"))), F.lit(0)).alias("past")).where("n > 0")

    totals = (with_past(weeks).withColumn("first", F.min("week").over(Window.partitionBy()))
              .where("past > 0 and datediff(week, first) >= 28").select("week", F.col("n").alias("rows"), F.col("past").alias("past_rows")))
    expected = F.col("rows") * F.col("past") / F.col("past_rows")
    scored = (with_past(terms, "term").join(totals, "week").withColumn("expected", expected)
              .withColumn("score", (F.col("n") - F.col("expected")) / F.sqrt(F.col("expected") + 1)).where("score > 0"))
    order = Window.partitionBy("week").orderBy(F.desc(F.round("score", 9)), "term")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        F.col("week").alias("week_start"), "rank", "term", F.col("n").alias("n_events"), "expected", "score")
