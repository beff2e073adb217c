"""Outbreak jobs: when to raise an alarm, and alarms raised on the live stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiflow.operators import alerts, outbreaks, trends
from epiflow.operators.forecast import forecast_weekly_anomalies
from epiflow.plans.common import canon_sql, date_sql, table
from epiflow.session import job_dir
from epiflow.sources.tables import read_table_stream
from epiflow.streaming import raise_outbreak_alerts, run_until_done

C = canon_sql


def alert_thresholds_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's daily anomaly count that at most 5% of past days exceed, checked on the latest month."""
    return alerts.alert_thresholds(table(spark, data_dir, "event_history"), percent=5)


# The same over the dense calendar of every location: each count that occurs, and 0, is tried as the threshold.
_THRESHOLDS = f"""
r AS (SELECT {C('location')} AS location, {date_sql('event_time')} AS date, is_anomaly
      FROM event_history WHERE event_time IS NOT NULL AND location IS NOT NULL),
s AS (SELECT min(date) AS lo, max(date) AS hi, CAST(date_trunc('month', max(date)) AS DATE) AS month FROM r),
c AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM s),
n AS (SELECT location, date, count(*) FILTER (WHERE is_anomaly = 1) AS n FROM r GROUP BY 1, 2),
g AS (SELECT l.location, c.date, coalesce(n.n, 0) AS n, c.date < s.month AS past
      FROM (SELECT DISTINCT location FROM r) l CROSS JOIN c CROSS JOIN s
      LEFT JOIN n ON n.location = l.location AND n.date = c.date),
v AS (SELECT DISTINCT location, n AS threshold FROM g UNION SELECT location, 0 FROM g),
a AS (SELECT v.location, v.threshold, count(*) FILTER (WHERE past) AS past_days,
             count(*) FILTER (WHERE past AND n > threshold) AS past_alarms,
             count(*) FILTER (WHERE NOT past) AS check_days,
             count(*) FILTER (WHERE NOT past AND n > threshold) AS check_alarms
      FROM v JOIN g USING (location) GROUP BY 1, 2),
t AS (SELECT DISTINCT ON (location) location, CASE WHEN past_days > 0 THEN threshold END AS threshold, past_days,
             CASE WHEN past_days > 0 THEN past_alarms END AS past_alarms, check_days,
             CASE WHEN past_days > 0 THEN check_alarms END AS check_alarms
      FROM a WHERE past_alarms * 100 <= 5 * past_days ORDER BY location, threshold)
"""
ALERT_THRESHOLDS_BY_LOCATION_SQL = f"WITH {_THRESHOLDS} SELECT * FROM t"


def live_outbreak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the scored events and return the alerts raised, one per date and location."""
    base = job_dir(spark, "live_outbreak_alerts", data_dir, fresh=True)
    alert_thresholds_by_location(spark, data_dir).select("location", "threshold").write.parquet(f"{base}/thresholds")
    run_until_done(raise_outbreak_alerts(read_table_stream(spark, data_dir, "predicted_anomalies"),
                                         spark.read.parquet(f"{base}/thresholds"), f"{base}/alerts", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/alerts").select("date", "location", "threshold", "alerted_at")


LIVE_OUTBREAK_ALERTS_SQL = f"""
WITH {_THRESHOLDS},
p AS (SELECT {date_sql('event_time')} AS date, {C('location')} AS location, timezone('UTC', scored_at) AS scored_at
      FROM predicted_anomalies WHERE is_anomaly = 1 AND event_time IS NOT NULL AND location IS NOT NULL),
o AS (SELECT p.*, coalesce(t.threshold, 0) AS threshold,
             row_number() OVER (PARTITION BY date, p.location ORDER BY scored_at) AS place
      FROM p LEFT JOIN t USING (location))
SELECT date, location, threshold, scored_at AS alerted_at FROM o WHERE place = threshold + 1
"""


def outbreak_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbreak episodes: anomalies of a location with at most 24 hours between them."""
    return outbreaks.outbreak_episodes(table(spark, data_dir, "event_history"))


OUTBREAK_EPISODES_SQL = f"""
WITH r AS (SELECT {C('location')} AS location, timezone('UTC', event_time) AS t
           FROM event_history WHERE is_anomaly = 1 AND event_time IS NOT NULL AND location IS NOT NULL),
g AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 24 HOUR, true) AS starts FROM r WINDOW w AS (PARTITION BY location ORDER BY t)),
e AS (SELECT *, sum(starts::INT) OVER (PARTITION BY location ORDER BY t ROWS UNBOUNDED PRECEDING) AS episode FROM g)
SELECT location, min(t) AS started_at, max(t) AS ended_at, count(*) AS n_anomalies FROM e GROUP BY location, episode
"""


def forecast_location_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly anomalies of each location: forecasts for the coming four weeks, and for the last four beside the actual counts."""
    return forecast_weekly_anomalies(table(spark, data_dir, "event_history"))


def location_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and anomalies of each event's location in the day and the week before it."""
    return trends.location_trends(table(spark, data_dir, "event_history"))


LOCATION_TREND_FEATURES_SQL = f"""
WITH e AS (SELECT DISTINCT event_id, {C('location')} AS l, event_time AS t, coalesce(is_anomaly = 1, false)::INT AS a FROM event_history),
f AS (SELECT event_id, count(*) OVER d AS events_1d, coalesce(sum(a) OVER d, 0)::BIGINT AS anomalies_1d,
             count(*) OVER w AS events_7d, coalesce(sum(a) OVER w, 0)::BIGINT AS anomalies_7d
      FROM e WHERE l IS NOT NULL AND t IS NOT NULL
      WINDOW d AS (PARTITION BY l ORDER BY t RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
             w AS (PARTITION BY l ORDER BY t RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT * FROM (SELECT DISTINCT event_id FROM e) LEFT JOIN f USING (event_id)
"""


def emerging_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words of each week that event details mention most above expectation."""
    return trends.emerging_terms(table(spark, data_dir, "event_history"))


EMERGING_TERMS_SQL = r"""
WITH r AS (SELECT row_number() OVER () AS id, CAST(date_trunc('week', timezone('UTC', event_time)) AS DATE) AS week, details
           FROM event_history WHERE event_time IS NOT NULL AND details IS NOT NULL),
k AS (SELECT DISTINCT id, week, lower(unnest(regexp_extract_all(details, '[\p{L}\p{M}]+'))) AS term FROM r),
n AS (SELECT week, term, count(*) AS n FROM k GROUP BY 1, 2),
w AS (SELECT week, count(*) AS n FROM r GROUP BY 1),
p AS (SELECT w.week, w.n, sum(b.n) AS past FROM w JOIN w b ON b.week BETWEEN w.week - 28 AND w.week - 7
      WHERE w.week - (SELECT min(week) FROM w) >= 28 GROUP BY 1, 2),
s AS (SELECT n.week, n.term, n.n, p.n * coalesce((SELECT sum(b.n) FROM n b WHERE b.term = n.term AND b.week BETWEEN n.week - 28 AND n.week - 7), 0)
             / p.past AS expected
      FROM n JOIN p USING (week)),
o AS (SELECT *, (n - expected) / sqrt(expected + 1) AS score FROM s)
SELECT week AS week_start, row_number() OVER (PARTITION BY week ORDER BY round(score, 9) DESC, term) AS rank, term, n AS n_events, expected, score
FROM o WHERE score > 0 QUALIFY rank <= 10
"""
