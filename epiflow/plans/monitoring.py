"""Monitoring jobs: outbreak spikes per location, and stream lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiflow.functions import canonical, parse_event_time
from epiflow.operators.ingest import decode_messages
from epiflow.operators.quantiles import exact_percentiles_by
from epiflow.plans.common import canon_sql, date_sql, table

C = canon_sql


def anomaly_spike_days(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Days on which a location's anomalies jump above its recent baseline.

    Per canonical location and UTC date with labelled events: events,
    anomalies, and ``baseline`` = anomalies over the previous ``days``
    calendar days divided by ``days`` (days without events count as 0).
    ``spike`` is true when the day has at least 2 anomalies and more than
    ``baseline + 3 * sqrt(baseline)``, a three-sigma Poisson bound. It is
    null during a location's first ``days`` days, which have no full baseline. The
    window runs over one row per location and day, never over raw events.
    """
    h = table(spark, data_dir, "event_history").where(
        F.col("is_anomaly").isNotNull() & F.col("event_time").isNotNull()
        & F.col("location").isNotNull())
    daily = (h.select(canonical("location").alias("location"),
                      F.to_date("event_time").alias("date"), "is_anomaly")
             .groupBy("location", "date")
             .agg(F.count(F.lit(1)).alias("n_events"),
                  F.count_if(F.col("is_anomaly") == 1).cast("bigint").alias("n_anomalies")))
    day_no = F.datediff(F.col("date"), F.lit("1970-01-01"))
    w = (Window.partitionBy("location").orderBy(day_no).rangeBetween(-days, -1))
    base = F.coalesce(F.sum("n_anomalies").over(w), F.lit(0)) / F.lit(float(days))
    out = daily.withColumn("baseline", base)
    spike = (F.col("n_anomalies") >= 2) & (
        F.col("n_anomalies") > F.col("baseline") + 3 * F.sqrt(F.col("baseline")))
    first_day = F.min("date").over(Window.partitionBy("location"))
    return out.withColumn("spike", F.when(F.datediff("date", first_day) >= days, spike)).select(
        "location", "date", "n_events", "n_anomalies", "baseline", "spike")


ANOMALY_SPIKE_DAYS_SQL = f"""
WITH d AS (SELECT {C('location')} AS location, {date_sql('event_time')} AS date, count(*) AS n_events,
                  count(*) FILTER (WHERE is_anomaly = 1) AS n_anomalies
           FROM event_history
           WHERE is_anomaly IS NOT NULL AND event_time IS NOT NULL AND location IS NOT NULL
           GROUP BY 1, 2),
     b AS (SELECT *, coalesce(sum(n_anomalies) OVER (PARTITION BY location ORDER BY date
                     RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) / 7.0 AS baseline
           FROM d)
SELECT location, date, n_events, n_anomalies, baseline,
       CASE WHEN date - min(date) OVER (PARTITION BY location) >= 7
            THEN n_anomalies >= 2 AND n_anomalies > baseline + 3 * sqrt(baseline) END AS spike
FROM b
"""


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late records reach the broker, per source partition.

    Lateness is broker time minus the event time in the record (seconds),
    over records with a parseable time. Reports the record count, the
    timed count, exact median and 95th percentile, the maximum, and the
    shares later than one minute (the windowed job's watermark) and one
    hour. Used to choose watermark delays.
    """
    msgs = table(spark, data_dir, "event_messages")
    dec = decode_messages(msgs)
    ev = dec.select("kafka_partition", "broker_time",
                    parse_event_time("event_time__text").alias("event_time"))
    late = ev.withColumn("lateness", (F.unix_seconds("broker_time")
                                      - F.unix_seconds("event_time")).cast("bigint"))
    g = ["kafka_partition"]
    counts = late.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("lateness").alias("n_timed"),
        F.max("lateness").alias("max_lateness"),
        F.try_divide(F.count_if(F.col("lateness") > 60).cast("double"),
                     F.count("lateness").cast("double")).alias("share_over_1m"),
        F.try_divide(F.count_if(F.col("lateness") > 3600).cast("double"),
                     F.count("lateness").cast("double")).alias("share_over_1h"))
    exact = exact_percentiles_by(late, g, "lateness", {"median_lateness": 0.5, "p95_lateness": 0.95})
    return (counts.join(exact, g, "left")
            .select("kafka_partition", "n_records", "n_timed", "median_lateness", "p95_lateness",
                    "max_lateness", "share_over_1m", "share_over_1h"))


MESSAGE_LATENESS_SQL = """
WITH j AS (SELECT kafka_partition, broker_time,
                  CASE WHEN coalesce(json_valid(value), false) THEN value ELSE '0' END AS jv FROM event_messages),
     o AS (SELECT kafka_partition, broker_time, CASE WHEN json_type(jv) = 'OBJECT' THEN jv ELSE '{}' END AS v FROM j),
     f AS (SELECT kafka_partition, broker_time,
                  CASE WHEN json_type(v, CASE WHEN json_type(v, '$.Timestamp') IS NOT NULL THEN '$.Timestamp' ELSE '$.timestamp' END) = 'VARCHAR'
                       THEN json_extract_string(v, CASE WHEN json_type(v, '$.Timestamp') IS NOT NULL THEN '$.Timestamp' ELSE '$.timestamp' END) END AS ts
           FROM o),
     l AS (SELECT kafka_partition,
                  CAST(epoch(broker_time) - epoch(coalesce(try_strptime(ts, '%Y-%m-%d %H:%M:%S'),
                                                           try_strptime(ts, '%Y-%m-%dT%H:%M:%S'))) AS BIGINT) AS lateness
           FROM f)
SELECT kafka_partition, count(*) AS n_records, count(lateness) AS n_timed,
       quantile_cont(lateness, 0.5) AS median_lateness, quantile_cont(lateness, 0.95) AS p95_lateness,
       max(lateness) AS max_lateness,
       count(*) FILTER (WHERE lateness > 60) / count(lateness) AS share_over_1m,
       count(*) FILTER (WHERE lateness > 3600) / count(lateness) AS share_over_1h
FROM l GROUP BY 1
"""


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered records per source partition and broker hour.

    A record is a redelivery when a record with the same value reached the
    broker earlier (ordered by broker time, then partition and offset). Null
    values are never redeliveries. Of the records with a value, all but the
    first deliveries are redeliveries, so two counts suffice and a value that
    repeats very often never meets in one task. Returns per (kafka_partition,
    hour) the records, the redeliveries and their share, to size
    deduplication state.
    """
    msgs = table(spark, data_dir, "event_messages")
    order = F.struct("broker_time", "kafka_partition", "kafka_offset")
    first = (msgs.where(F.col("value").isNotNull()).groupBy("value")
             .agg(F.min(order).alias("first")).select("first.*"))

    def counted(rows: DataFrame, n_records: Column, n_redelivered: Column) -> DataFrame:
        return (rows.groupBy("kafka_partition", F.date_trunc("hour", "broker_time").alias("hour"))
                .agg(n_records.alias("n_records"), n_redelivered.alias("n_redelivered")))

    both = counted(msgs, F.count(F.lit(1)), F.count("value")).unionByName(
        counted(first, F.lit(0).cast("bigint"), -F.count(F.lit(1))))
    return (both.groupBy("kafka_partition", "hour")
            .agg(F.sum("n_records").alias("n_records"), F.sum("n_redelivered").alias("n_redelivered"))
            .withColumn("share_redelivered", F.col("n_redelivered") / F.col("n_records")))


REDELIVERED_MESSAGES_SQL = """
WITH r AS (
  SELECT kafka_partition, broker_time,
         value IS NOT NULL AND row_number() OVER (PARTITION BY value
             ORDER BY broker_time, kafka_partition, kafka_offset) > 1 AS redelivered
  FROM event_messages)
SELECT kafka_partition, date_trunc('hour', timezone('UTC', broker_time)) AS hour, count(*) AS n_records,
       count(*) FILTER (WHERE redelivered) AS n_redelivered,
       count(*) FILTER (WHERE redelivered) / count(*) AS share_redelivered
FROM r GROUP BY 1, 2
"""


def store_history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, events in the history that the store lacks and the reverse.

    Events match on canonical type, location and severity and the event
    time (stored text parsed, UTC); rows without a time are left out. Both
    sides are bags: a key seen twice in the history and once in the store
    leaves one unmatched history row. Written without a join: one aggregate
    over the union counts each key on both sides, and the differences are
    summed per day.
    """
    h = table(spark, data_dir, "event_history")
    s = table(spark, data_dir, "stored_events")

    def keyed(df, time_col, side):
        return df.select(time_col.alias("event_time"), canonical("event_type").alias("t"),
                         canonical("location").alias("l"), canonical("severity").alias("s"),
                         F.lit(side).alias("side")).where(F.col("event_time").isNotNull())

    both = keyed(h, F.col("event_time"), 1).unionByName(
        keyed(s, parse_event_time("event_ts", strip=True), 2))
    per_key = both.groupBy("event_time", "t", "l", "s").agg(
        F.count_if(F.col("side") == 1).alias("nh"), F.count_if(F.col("side") == 2).alias("ns"))
    return (per_key.groupBy(F.to_date("event_time").alias("date"))
            .agg(F.sum("nh").cast("bigint").alias("n_history"),
                 F.sum("ns").cast("bigint").alias("n_store"),
                 F.sum(F.greatest(F.col("nh") - F.col("ns"), F.lit(0))).cast("bigint")
                 .alias("missing_in_store"),
                 F.sum(F.greatest(F.col("ns") - F.col("nh"), F.lit(0))).cast("bigint")
                 .alias("missing_in_history")))


_TRIM = "' ' || chr(9) || chr(13) || chr(10)"
STORE_HISTORY_RECONCILIATION_SQL = f"""
WITH k AS (
  SELECT timezone('UTC', event_time) AS event_time, {C('event_type')} AS t, {C('location')} AS l,
         {C('severity')} AS s, 1 AS side
  FROM event_history WHERE event_time IS NOT NULL
  UNION ALL
  SELECT coalesce(try_strptime(trim(event_ts, {_TRIM}), '%Y-%m-%d %H:%M:%S'),
                  try_strptime(trim(event_ts, {_TRIM}), '%Y-%m-%dT%H:%M:%S')),
         {C('event_type')}, {C('location')}, {C('severity')}, 2
  FROM stored_events),
p AS (SELECT event_time, t, l, s, count(*) FILTER (WHERE side = 1) AS nh,
             count(*) FILTER (WHERE side = 2) AS ns
      FROM k WHERE event_time IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT CAST(event_time AS DATE) AS date, CAST(sum(nh) AS BIGINT) AS n_history,
       CAST(sum(ns) AS BIGINT) AS n_store,
       CAST(sum(greatest(nh - ns, 0)) AS BIGINT) AS missing_in_store,
       CAST(sum(greatest(ns - nh, 0)) AS BIGINT) AS missing_in_history
FROM p GROUP BY 1
"""


def risk_score_drift(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """How each model version's scores move month by month.

    Scores are joined to their event's UTC month (history repeats an id
    only as identical copies, so one row per id is kept). Per version and
    month: scored events, mean score, share predicted positive, share
    labelled anomalous (over labelled rows), and ``psi``, the population
    stability index of the month's score distribution against the
    version's whole distribution over ``bins`` equal bins of [0, 1]:
    ``sum (p_m - p) * ln(p_m / p)``, skipping bins empty in either. Counts
    come from one aggregate per (version, month, bin); the comparison runs
    on those counts.
    """
    events = (table(spark, data_dir, "event_history").where(F.col("event_time").isNotNull())
              .select("event_id", F.trunc(F.to_date("event_time"), "month").alias("month"),
                      "is_anomaly")
              .dropDuplicates(["event_id"]))
    scores = table(spark, data_dir, "event_scores").join(events, "event_id")
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    cells = (scores.withColumn("bin", b).groupBy("model_version", "month", "bin")
             .agg(F.count(F.lit(1)).alias("c"), F.sum("score").alias("ssum"),
                  F.count_if(F.col("prediction") == 1).alias("npos"),
                  F.count("is_anomaly").alias("nlab"),
                  F.count_if(F.col("is_anomaly") == 1).alias("nanom")))
    wm = Window.partitionBy("model_version", "month")
    wv = Window.partitionBy("model_version")
    wvb = Window.partitionBy("model_version", "bin")
    shares = (cells.withColumn("pm", F.col("c") / F.sum("c").over(wm))
              .withColumn("pv", F.sum("c").over(wvb) / F.sum("c").over(wv)))
    term = F.when((F.col("pm") > 0) & (F.col("pv") > 0),
                  (F.col("pm") - F.col("pv")) * F.log(F.col("pm") / F.col("pv")))
    return (shares.groupBy("model_version", "month")
            .agg(F.sum("c").alias("n"), (F.sum("ssum") / F.sum("c")).alias("mean_score"),
                 (F.sum("npos") / F.sum("c")).alias("positive_rate"),
                 F.try_divide(F.sum("nanom").cast("double"), F.sum("nlab").cast("double"))
                 .alias("anomaly_rate"),
                 F.coalesce(F.sum(term), F.lit(0.0)).alias("psi")))


RISK_SCORE_DRIFT_SQL = f"""
WITH e AS (SELECT DISTINCT event_id, CAST(date_trunc('month', {date_sql('event_time')}) AS DATE) AS month,
                  is_anomaly
           FROM event_history WHERE event_time IS NOT NULL),
     s AS (SELECT s.*, e.month, e.is_anomaly, least(floor(score * 10), 9) AS bin
           FROM event_scores s JOIN e USING (event_id)),
     c AS (SELECT model_version, month, bin, count(*) AS c FROM s GROUP BY 1, 2, 3),
     p AS (SELECT *, c / sum(c) OVER (PARTITION BY model_version, month) AS pm,
                  sum(c) OVER (PARTITION BY model_version, bin) / sum(c) OVER (PARTITION BY model_version) AS pv
           FROM c),
     psi AS (SELECT model_version, month, coalesce(sum((pm - pv) * ln(pm / pv)), 0.0) AS psi
             FROM p GROUP BY 1, 2),
     m AS (SELECT model_version, month, count(*) AS n, avg(score) AS mean_score,
                  count(*) FILTER (WHERE prediction = 1) / count(*) AS positive_rate,
                  count(*) FILTER (WHERE is_anomaly = 1) / nullif(count(is_anomaly), 0) AS anomaly_rate
           FROM s GROUP BY 1, 2)
SELECT m.*, psi.psi FROM m JOIN psi USING (model_version, month)
"""
