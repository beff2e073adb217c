"""Batch reports over the labelled event history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.functions import (
    calendar_columns, canonical, days_until, epoch_seconds, seasonal_bumps, severity_score,
)
from epiflow.operators import encode, outbreaks, reports
from epiflow.operators.correlation import (
    correlation_matrix, correlations_with, indicator_correlations,
)
from epiflow.plans.common import canon_sql, date_sql, table, utc_sql
from epiflow.session import job_dir

C = canon_sql


def _history(spark, data_dir):
    return table(spark, data_dir, "event_history")


# ------------------------------------------------------------ distributions

def event_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and percentage of all rows per canonical event type (null is a group)."""
    return reports.event_type_distribution(_history(spark, data_dir))


EVENT_TYPE_DISTRIBUTION_SQL = f"""
SELECT {C('event_type')} AS event_type, count(*) AS count,
       100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM event_history GROUP BY 1
"""


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per canonical location, ranked busiest first (ties by name, null last)."""
    return reports.location_counts(_history(spark, data_dir))


LOCATION_COUNTS_SQL = f"""
SELECT location, count, CAST(row_number() OVER (ORDER BY count DESC, location ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT {C('location')} AS location, count(*) AS count FROM event_history GROUP BY 1)
"""


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per canonical severity, ranked low, medium, high, then other values, then null."""
    return reports.severity_distribution(_history(spark, data_dir))


SEVERITY_DISTRIBUTION_SQL = f"""
SELECT severity, count, CAST(row_number() OVER (ORDER BY
         CASE severity WHEN 'low' THEN 0 WHEN 'medium' THEN 1 WHEN 'high' THEN 2 ELSE 3 END,
         severity ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT {C('severity')} AS severity, count(*) AS count FROM event_history GROUP BY 1)
"""


def anomaly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows and their percentage per class: Non-Anomaly (0) and Anomaly."""
    return reports.anomaly_distribution(_history(spark, data_dir))


ANOMALY_DISTRIBUTION_SQL = """
SELECT CASE WHEN is_anomaly = 0 THEN 'Non-Anomaly' ELSE 'Anomaly' END AS class,
       count(*) AS count, 100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM event_history WHERE is_anomaly IS NOT NULL GROUP BY 1
"""


def _pair_sql(a, b):
    return f"SELECT {C(a)} AS {a}, {C(b)} AS {b}, count(*) AS count FROM event_history GROUP BY 1, 2"


def type_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per canonical (event type, severity) pair that occurs."""
    return reports.type_severity_counts(_history(spark, data_dir))


TYPE_SEVERITY_COUNTS_SQL = _pair_sql("event_type", "severity")


def type_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per canonical (event type, location) pair that occurs."""
    return reports.type_location_counts(_history(spark, data_dir))


TYPE_LOCATION_COUNTS_SQL = _pair_sql("event_type", "location")


def location_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per canonical (location, severity) pair that occurs."""
    return reports.location_severity_counts(_history(spark, data_dir))


LOCATION_SEVERITY_COUNTS_SQL = _pair_sql("location", "severity")


# ------------------------------------------------------------ matrices

def type_severity_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event type by severity count matrix (low, medium, high); empty cells null."""
    return reports.type_severity_pivot(_history(spark, data_dir))


TYPE_SEVERITY_PIVOT_SQL = f"""
SELECT {C('event_type')} AS event_type,
       CAST(nullif(count(*) FILTER (WHERE {C('severity')} = 'low'), 0) AS BIGINT) AS low,
       CAST(nullif(count(*) FILTER (WHERE {C('severity')} = 'medium'), 0) AS BIGINT) AS medium,
       CAST(nullif(count(*) FILTER (WHERE {C('severity')} = 'high'), 0) AS BIGINT) AS high
FROM event_history GROUP BY 1
"""


def type_location_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event type by location count matrix, one column per canonical location; empty cells null."""
    return reports.type_location_pivot(_history(spark, data_dir))


def location_type_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense location x event type counts in long form, 0 for pairs that never occur."""
    return reports.location_type_crosstab(_history(spark, data_dir))


_PAIRS_SQL = f"""
WITH r AS (SELECT {C('location')} AS location, {C('event_type')} AS event_type
           FROM event_history WHERE location IS NOT NULL AND event_type IS NOT NULL),
     l AS (SELECT DISTINCT location FROM r), t AS (SELECT DISTINCT event_type FROM r),
     c AS (SELECT location, event_type, count(*) AS n FROM r GROUP BY 1, 2),
     g AS (SELECT l.location, t.event_type, coalesce(c.n, 0) AS count
           FROM l CROSS JOIN t LEFT JOIN c ON c.location = l.location AND c.event_type = t.event_type)
"""
LOCATION_TYPE_CROSSTAB_SQL = _PAIRS_SQL + "SELECT location, event_type, CAST(count AS BIGINT) AS count FROM g"


def type_severity_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense event type x severity counts in long form, 0 for pairs that never occur."""
    return reports.type_severity_crosstab(_history(spark, data_dir))


TYPE_SEVERITY_CROSSTAB_SQL = f"""
WITH r AS (SELECT {C('event_type')} AS event_type, {C('severity')} AS severity
           FROM event_history WHERE event_type IS NOT NULL AND severity IS NOT NULL),
     t AS (SELECT DISTINCT event_type FROM r), s AS (SELECT DISTINCT severity FROM r),
     c AS (SELECT event_type, severity, count(*) AS n FROM r GROUP BY 1, 2)
SELECT event_type, severity, coalesce(n, 0) AS count
FROM t CROSS JOIN s LEFT JOIN c USING (event_type, severity)
"""


def location_type_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each event type within each location (dense; shares of a location sum to 1)."""
    return reports.location_type_proportions(_history(spark, data_dir))


LOCATION_TYPE_PROPORTIONS_SQL = _PAIRS_SQL + """
SELECT location, event_type, count / sum(count) OVER (PARTITION BY location) AS share FROM g
"""


def top_locations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n busiest canonical locations with their rank."""
    return reports.top_locations(_history(spark, data_dir), n)


TOP_LOCATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, location) AS INTEGER) AS rank, location, count
FROM (SELECT {C('location')} AS location, count(*) AS count FROM event_history
      WHERE location IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10
"""


# ------------------------------------------------------------ trends and calendar

def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per UTC date (null times form one group)."""
    return reports.daily_counts(_history(spark, data_dir))


DAILY_COUNTS_SQL = f"SELECT {date_sql('event_time')} AS date, count(*) AS count FROM event_history GROUP BY 1"


def daily_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per UTC date and canonical event type."""
    return reports.daily_type_counts(_history(spark, data_dir))


DAILY_TYPE_COUNTS_SQL = (f"SELECT {date_sql('event_time')} AS date, {C('event_type')} AS event_type, "
                         "count(*) AS count FROM event_history GROUP BY 1, 2")


def daily_type_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense date x event type counts in long form, for stacked area charts."""
    return reports.daily_type_matrix(_history(spark, data_dir))


DAILY_TYPE_MATRIX_SQL = f"""
WITH r AS (SELECT {date_sql('event_time')} AS date, {C('event_type')} AS event_type
           FROM event_history WHERE event_time IS NOT NULL AND event_type IS NOT NULL),
     d AS (SELECT DISTINCT date FROM r), t AS (SELECT DISTINCT event_type FROM r),
     c AS (SELECT date, event_type, count(*) AS n FROM r GROUP BY 1, 2)
SELECT d.date, t.event_type, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM d CROSS JOIN t LEFT JOIN c ON c.date = d.date AND c.event_type = t.event_type
"""


def monthly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per calendar month (first day) and canonical event type."""
    return reports.monthly_type_counts(_history(spark, data_dir))


MONTHLY_TYPE_COUNTS_SQL = (f"SELECT CAST(date_trunc('month', {date_sql('event_time')}) AS DATE) AS month, "
                           f"{C('event_type')} AS event_type, count(*) AS count "
                           "FROM event_history GROUP BY 1, 2")


def severity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per UTC date and canonical severity."""
    return reports.severity_trend(_history(spark, data_dir))


SEVERITY_TREND_SQL = (f"SELECT {date_sql('event_time')} AS date, {C('severity')} AS severity, "
                      "count(*) AS count FROM event_history GROUP BY 1, 2")


def hour_of_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per UTC hour of day."""
    return reports.calendar_counts(_history(spark, data_dir), "hour")


HOUR_OF_DAY_COUNTS_SQL = (f"SELECT CAST(hour({utc_sql('event_time')}) AS INTEGER) AS hour, count(*) AS count "
                          "FROM event_history GROUP BY 1")


def day_of_week_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per weekday number, Sunday = 1."""
    return reports.calendar_counts(_history(spark, data_dir), "day_of_week")


DAY_OF_WEEK_COUNTS_SQL = (f"SELECT CAST(dayofweek({utc_sql('event_time')}) + 1 AS INTEGER) AS day_of_week, "
                          "count(*) AS count FROM event_history GROUP BY 1")


def weekday_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per English weekday name, ranked Monday first."""
    return reports.weekday_name_counts(_history(spark, data_dir))


WEEKDAY_NAME_COUNTS_SQL = f"""
SELECT dayname({utc_sql('event_time')}) AS weekday, count(*) AS count,
       CAST(isodow({utc_sql('event_time')}) AS INTEGER) AS rank
FROM event_history WHERE event_time IS NOT NULL GROUP BY 1, 3
"""


def month_of_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per month number, years pooled."""
    return reports.calendar_counts(_history(spark, data_dir), "month")


MONTH_OF_YEAR_COUNTS_SQL = (f"SELECT CAST(month({utc_sql('event_time')}) AS INTEGER) AS month, count(*) AS count "
                            "FROM event_history GROUP BY 1")


def yearly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per calendar year."""
    return reports.calendar_counts(_history(spark, data_dir), "year")


YEARLY_COUNTS_SQL = (f"SELECT CAST(year({utc_sql('event_time')}) AS INTEGER) AS year, count(*) AS count "
                     "FROM event_history GROUP BY 1")


def avg_severity_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean severity (low 1, medium 2, high 3) per canonical location, over scored rows."""
    return reports.avg_severity_by_location(_history(spark, data_dir))


_SEV_SCORE_SQL = (f"CASE {C('severity')} WHEN 'low' THEN 1 WHEN 'medium' THEN 2 "
                  "WHEN 'high' THEN 3 END")
AVG_SEVERITY_BY_LOCATION_SQL = f"""
SELECT {C('location')} AS location, count({_SEV_SCORE_SQL}) AS n_scored,
       avg({_SEV_SCORE_SQL}) AS avg_severity
FROM event_history GROUP BY 1
"""


def daily_volume_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event type, box-plot statistics of its daily counts: quartiles, whiskers, outlier days."""
    return reports.daily_volume_box_stats(_history(spark, data_dir))


DAILY_VOLUME_BOX_STATS_SQL = f"""
WITH d AS (SELECT {date_sql('event_time')} AS date, {C('event_type')} AS event_type, count(*) AS n
           FROM event_history WHERE event_time IS NOT NULL AND event_type IS NOT NULL GROUP BY 1, 2),
     q AS (SELECT event_type, count(*) AS n_days,
                  quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS median,
                  quantile_cont(n, 0.75) AS q3 FROM d GROUP BY 1)
SELECT q.event_type, q.n_days, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       CAST(min(n) FILTER (WHERE n >= q1 - 1.5 * (q3 - q1)) AS BIGINT) AS whisker_low,
       CAST(max(n) FILTER (WHERE n <= q3 + 1.5 * (q3 - q1)) AS BIGINT) AS whisker_high,
       CAST(count(*) FILTER (WHERE n < q1 - 1.5 * (q3 - q1) OR n > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS n_outliers
FROM d JOIN q USING (event_type) GROUP BY q.event_type, q.n_days, q.q1, q.median, q.q3
"""


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column: non-null count, distinct count, most frequent value and its frequency."""
    return reports.profile_columns(_history(spark, data_dir))


PROFILE_COLUMNS_SQL = """
WITH l AS (SELECT 'event_type' AS "column", event_type AS value FROM event_history
           UNION ALL SELECT 'location', location FROM event_history
           UNION ALL SELECT 'severity', severity FROM event_history
           UNION ALL SELECT 'details', details FROM event_history),
     v AS (SELECT "column", value, count(*) AS n FROM l GROUP BY 1, 2)
SELECT "column", CAST(coalesce(sum(n) FILTER (WHERE value IS NOT NULL), 0) AS BIGINT) AS count,
       count(value) AS n_distinct,
       arg_min(value, (-n, value)) FILTER (WHERE value IS NOT NULL) AS top,
       CAST(coalesce(max(n) FILTER (WHERE value IS NOT NULL), 0) AS BIGINT) AS freq
FROM v GROUP BY 1
"""


def preview_events(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n events in time order (null times last, ties by id), with rank."""
    return reports.preview(_history(spark, data_dir), n)


PREVIEW_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_time ASC NULLS LAST, event_id) AS INTEGER) AS rank,
       event_id, event_type, event_time, location, severity, details, is_anomaly
FROM event_history QUALIFY rank <= 5
"""


# ------------------------------------------------------------ outbreaks

def location_anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, anomalies and anomaly rate per canonical location, ranked by rate."""
    return outbreaks.location_anomaly_rates(_history(spark, data_dir))


LOCATION_ANOMALY_RATES_SQL = f"""
SELECT location, n_events, n_anomalies, rate,
       CAST(row_number() OVER (ORDER BY rate DESC, n_events DESC, location ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT {C('location')} AS location, count(*) AS n_events,
             count(*) FILTER (WHERE is_anomaly = 1) AS n_anomalies,
             count(*) FILTER (WHERE is_anomaly = 1) / count(*) AS rate
      FROM event_history WHERE is_anomaly IS NOT NULL GROUP BY 1)
"""


def monthly_top_outbreak_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month, the three locations with the most anomalies."""
    return outbreaks.monthly_top_locations(_history(spark, data_dir), 3)


MONTHLY_TOP_OUTBREAK_LOCATIONS_SQL = f"""
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY n_anomalies DESC, location) AS INTEGER) AS rank,
       location, n_anomalies
FROM (SELECT CAST(date_trunc('month', {date_sql('event_time')}) AS DATE) AS month,
             {C('location')} AS location, count(*) AS n_anomalies
      FROM event_history WHERE is_anomaly = 1 AND event_time IS NOT NULL AND location IS NOT NULL
      GROUP BY 1, 2)
QUALIFY rank <= 3
"""


def combined_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """History and stored events as one bag of rows, by column name, tagged with their source."""
    return outbreaks.combine_events(_history(spark, data_dir),
                                    table(spark, data_dir, "stored_events"))


_TS_SQL = ("coalesce(try_strptime(trim(event_ts, ' ' || chr(9) || chr(13) || chr(10)), '%Y-%m-%d %H:%M:%S'), "
           "try_strptime(trim(event_ts, ' ' || chr(9) || chr(13) || chr(10)), '%Y-%m-%dT%H:%M:%S'))")
COMBINED_EVENT_LOG_SQL = f"""
SELECT 'history' AS source, event_id AS id, event_type, {utc_sql('event_time')} AS event_time, location,
       severity, details, is_anomaly FROM event_history
UNION ALL
SELECT 'store', store_id, event_type, {_TS_SQL}, location, severity, details, CAST(NULL AS INTEGER)
FROM stored_events
"""


def past_outbreaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous events per UTC date and canonical location over history plus the store."""
    combined = outbreaks.combine_events(_history(spark, data_dir),
                                        table(spark, data_dir, "stored_events"))
    return outbreaks.past_outbreaks(combined)


PAST_OUTBREAKS_SQL = f"""
SELECT {date_sql('event_time')} AS date, {C('location')} AS location, count(*) AS n_anomalies
FROM event_history WHERE is_anomaly = 1 GROUP BY 1, 2
"""


def predicted_outbreak_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored and flagged risk predictions per canonical location and severity."""
    return outbreaks.predicted_outbreak_counts(table(spark, data_dir, "predicted_outbreaks"))


PREDICTED_OUTBREAK_COUNTS_SQL = f"""
SELECT {C('location')} AS location, {C('severity')} AS severity, count(*) AS n_scored,
       count(*) FILTER (WHERE try_cast(trim(is_anomaly) AS DOUBLE) = 1.0) AS n_flagged
FROM predicted_outbreaks GROUP BY 1, 2
"""


def predicted_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored and flagged anomaly predictions per canonical location and event type."""
    return outbreaks.predicted_anomaly_counts(table(spark, data_dir, "predicted_anomalies"))


PREDICTED_ANOMALY_COUNTS_SQL = f"""
SELECT {C('location')} AS location, {C('event_type')} AS event_type, count(*) AS n_scored,
       count(*) FILTER (WHERE is_anomaly = 1.0) AS n_flagged
FROM predicted_anomalies GROUP BY 1, 2
"""


# ------------------------------------------------------------ correlations

def category_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of severity, type and location coded by first appearance (null -1).

    The history is read once, for the count and first appearance of each
    combination of the three; codes and correlations need those rows only.
    """
    cols = ["severity", "event_type", "location"]
    path = job_dir(spark, "category_combinations", fresh=True)
    encode.count_combinations(_history(spark, data_dir), cols).write.parquet(path)
    combinations = spark.read.parquet(path)
    coded = encode.apply_codes(combinations, encode.factorize(combinations, cols), cols)
    coded = coded.select("count", *[F.coalesce(F.col(f"{c}_code"), F.lit(-1)).alias(c) for c in cols])
    return correlation_matrix(coded, cols, "count")


_CODES = ", ".join(f"""
  {c}_v AS (SELECT {C(c)} AS value, min((event_time IS NULL, event_time, event_id)) AS o
            FROM event_history GROUP BY 1),
  {c}_k AS (SELECT value, row_number() OVER (ORDER BY o) - 1 AS code FROM {c}_v WHERE value IS NOT NULL)"""
                   for c in ("severity", "event_type", "location"))
CATEGORY_CORRELATION_SQL = f"""
WITH {_CODES},
  coded AS (SELECT coalesce(s.code, -1) AS severity, coalesce(t.code, -1) AS event_type,
                   coalesce(l.code, -1) AS location
            FROM event_history h
            LEFT JOIN severity_k s ON s.value = {C('h.severity')}
            LEFT JOIN event_type_k t ON t.value = {C('h.event_type')}
            LEFT JOIN location_k l ON l.value = {C('h.location')}),
  m AS (""" + " UNION ALL ".join(
    f"SELECT '{a}' AS row_col, '{b}' AS col_col, "
    f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 THEN "
    + ("1.0" if a == b else f"covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b}))")
    + " END AS corr FROM coded"
    for a in ("severity", "event_type", "location") for b in ("severity", "event_type", "location")) + """)
SELECT * FROM m
"""


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each engineered feature with the anomaly label.

    Numeric features share one aggregate of pairwise moments; the type_<v>
    and loc_<v> indicators come from per-value counts (see
    :func:`indicator_correlations`), so the number of categories does not
    widen the aggregate.
    """
    h = _history(spark, data_dir).where(F.col("is_anomaly").isNotNull()
                                        & F.col("event_time").isNotNull())
    numeric = {
        "severity_score": severity_score("severity", base=0),
        "hour": F.hour("event_time"), "day_of_week": F.dayofweek("event_time"),
        "month": F.month("event_time"), "day_of_year": F.dayofyear("event_time"),
    }
    wide = h.select(*[e.alias(k) for k, e in numeric.items()], "is_anomaly")
    num = correlations_with(wide, [*numeric.keys(), "is_anomaly"], "is_anomaly")
    ind = indicator_correlations(h, {"type": canonical("event_type"),
                                     "loc": canonical("location")}, "is_anomaly")
    ind = ind.select(F.concat_ws("_", "key", "value").alias("feature"), "corr")
    return reports.rank_rows(num.unionByName(ind), F.desc_nulls_last("corr"), F.asc("feature"))


# ------------------------------------------------------------ per-event features

def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each event's UTC time: date, hour, weekday, day name, day, day of year, month, year."""
    h = _history(spark, data_dir)
    parts = calendar_columns("event_time")
    return h.select("event_id", *[e.alias(k) for k, e in parts.items()])


CALENDAR_FEATURES_SQL = f"""
SELECT event_id, {date_sql('event_time')} AS date, CAST(hour({utc_sql('event_time')}) AS INTEGER) AS hour,
       CAST(dayofweek({utc_sql('event_time')}) + 1 AS INTEGER) AS day_of_week,
       dayname({utc_sql('event_time')}) AS day_name,
       CAST(dayofmonth({utc_sql('event_time')}) AS INTEGER) AS day_of_month,
       CAST(dayofyear({utc_sql('event_time')}) AS INTEGER) AS day_of_year,
       CAST(month({utc_sql('event_time')}) AS INTEGER) AS month,
       CAST(year({utc_sql('event_time')}) AS INTEGER) AS year
FROM event_history
"""


def severity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's severity on the report scale 1-3 and the model scale 0-2."""
    h = _history(spark, data_dir)
    return h.select("event_id", "severity",
                    severity_score("severity", base=1).alias("report_score"),
                    severity_score("severity", base=0).alias("model_score"))


SEVERITY_SCORES_SQL = f"""
SELECT event_id, severity,
       CAST(CASE {C('severity')} WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 END AS INTEGER) AS report_score,
       CAST(CASE {C('severity')} WHEN 'low' THEN 0 WHEN 'medium' THEN 1 WHEN 'high' THEN 2 END AS INTEGER) AS model_score
FROM event_history
"""


def risk_features(spark: SparkSession, data_dir: str, as_of: str = "2026-01-01") -> DataFrame:
    """The risk model's time features from a fixed reference date, and epoch seconds."""
    h = _history(spark, data_dir)
    t = F.col("event_time")
    return h.select("event_id", "event_time",
                    days_until(t, as_of).alias("days_since_event"),
                    F.hour(t).cast("int").alias("hour"),
                    F.dayofweek(t).cast("int").alias("day_of_week"),
                    F.month(t).cast("int").alias("month"),
                    epoch_seconds(t).alias("event_epoch"))


RISK_FEATURES_SQL = f"""
SELECT event_id, event_time,
       CAST(DATE '2026-01-01' - {date_sql('event_time')} AS INTEGER) AS days_since_event,
       CAST(hour({utc_sql('event_time')}) AS INTEGER) AS hour,
       CAST(dayofweek({utc_sql('event_time')}) + 1 AS INTEGER) AS day_of_week,
       CAST(month({utc_sql('event_time')}) AS INTEGER) AS month,
       CAST(epoch(event_time) AS BIGINT) AS event_epoch
FROM event_history
"""


def seasonal_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve monthly Gaussian bumps over each event's day of year."""
    h = _history(spark, data_dir)
    doy = F.dayofyear("event_time").cast("int")
    bumps = seasonal_bumps(doy)
    return h.select("event_id", doy.alias("doy"), *[e.alias(k) for k, e in bumps.items()])


def _bump_sql(k: int, name: str) -> str:
    x = f"((dayofyear({utc_sql('event_time')}) - 1) / 364.0)"
    d = f"least(abs({x} - {k}/12.0), 1 - abs({x} - {k}/12.0))"
    return f"exp(-pow(12 * {d}, 2)) AS \"{name}\""


SEASONAL_BASIS_SQL = (
    f"SELECT event_id, CAST(dayofyear({utc_sql('event_time')}) AS INTEGER) AS doy, "
    + ", ".join(_bump_sql(k, n) for k, n in enumerate(
        ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")))
    + " FROM event_history")
