"""Feature tables: category codes, encodings, scaled time features, gaps."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.ml.features import CATEGORIES, TIME_FEATURES, indexers, one_hot, risk_scoring_rows
from epiflow.ml.features import risk_features as add_risk_features
from epiflow.operators import encode
from epiflow.operators.gaps import forward_gaps, gap_stats
from epiflow.plans.common import canon_sql, date_sql, table, utc_sql
from epiflow.session import files_tag, job_dir
from epiflow.sources.files import materialize

C = canon_sql


def _history(spark, data_dir):
    return table(spark, data_dir, "event_history")


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of every canonical type, location and severity value; null takes the last slot."""
    return encode.index_categories(_history(spark, data_dir))


INDEX_CATEGORIES_SQL = " UNION ALL ".join(f"""
(WITH v AS (SELECT {C(c)} AS value, count(*) AS count FROM event_history GROUP BY 1)
 SELECT '{c}' AS "column", value, count,
        CAST(row_number() OVER (ORDER BY count DESC, value) - 1 AS INTEGER) AS index
 FROM v WHERE value IS NOT NULL
 UNION ALL
 SELECT '{c}', NULL, CAST(coalesce((SELECT count FROM v WHERE value IS NULL), 0) AS BIGINT),
        CAST((SELECT count(*) FROM v WHERE value IS NOT NULL) AS INTEGER))""" for c in
                                      ("event_type", "location", "severity"))


def one_hot_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency indexes (null and unseen last) one-hot encoded, last slot dropped.

    Indexes come from the category-index table; each vector has one slot
    per non-null value, so the null-and-unseen slot is all zeros.
    """
    h = _history(spark, data_dir)
    vocab = encode.index_categories(h)
    sizes = {r["column"]: r["index"] for r in
             vocab.where(F.col("value").isNull()).select("column", "index").collect()}
    coded = encode.apply_codes(h.select("event_id", "event_type", "location", "severity"),
                               vocab.where(F.col("value").isNotNull())
                               .select("column", "value", F.col("index").alias("code")),
                               ["event_type", "location", "severity"], suffix="_idx")
    out = [F.col("event_id")]
    for c, name in (("event_type", "type_vec"), ("location", "location_vec"),
                    ("severity", "severity_vec")):
        n = int(sizes.get(c, 0))
        idx = F.col(f"{c}_idx")
        vec = (F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                           lambda i: F.when(i == idx, F.lit(1.0)).otherwise(F.lit(0.0)))
               if n > 0 else F.array().cast("array<double>"))
        out.append(vec.alias(name))
    return coded.select(*out)


def factorize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-appearance codes of every canonical severity, type and location value; null is -1."""
    return encode.factorize(_history(spark, data_dir))


FACTORIZE_CATEGORIES_SQL = " UNION ALL ".join(f"""
(WITH f AS (SELECT {C(c)} AS value,
                   min((event_time IS NULL, event_time, event_id)) AS o
            FROM event_history GROUP BY 1)
 SELECT '{c}' AS "column", value, CAST(row_number() OVER (ORDER BY o) - 1 AS INTEGER) AS code
 FROM f WHERE value IS NOT NULL
 UNION ALL SELECT '{c}', NULL, -1 FROM f WHERE value IS NULL)""" for c in
                                          ("severity", "event_type", "location"))


def dummy_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 column per canonical value of type, location and severity, no level dropped."""
    h = _history(spark, data_dir)
    return encode.dummy_columns(h, keep=["event_id"])


def _time_features(spark, data_dir):
    h = _history(spark, data_dir).where(F.col("event_time").isNotNull())
    return add_risk_features(h).select("event_id", *TIME_FEATURES)


def minmax_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(x - min) / (max - min) per feature over all timed rows; 0.5 if constant."""
    df = _time_features(spark, data_dir)
    stats = df.agg(*[F.min(c).alias(f"{c}_lo") for c in TIME_FEATURES],
                   *[F.max(c).alias(f"{c}_hi") for c in TIME_FEATURES]).collect()[0]
    cols = []
    for c in TIME_FEATURES:
        lo, hi = stats[f"{c}_lo"], stats[f"{c}_hi"]
        if lo is None or hi == lo:
            cols.append(F.when(F.col(c).isNotNull(), F.lit(0.5)).alias(c))
        else:
            cols.append(((F.col(c) - F.lit(lo)) / F.lit(float(hi - lo))).cast("double").alias(c))
    return df.select("event_id", *cols)


def standard_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(x - mean) / sample deviation per feature; 0 when the deviation is 0."""
    df = _time_features(spark, data_dir)
    stats = df.agg(*[F.avg(c).alias(f"{c}_m") for c in TIME_FEATURES],
                   *[F.stddev_samp(c).alias(f"{c}_s") for c in TIME_FEATURES]).collect()[0]
    cols = []
    for c in TIME_FEATURES:
        m, s = stats[f"{c}_m"], stats[f"{c}_s"]
        if m is None:
            cols.append(F.lit(None).cast("double").alias(c))
        elif not s:
            cols.append(F.lit(0.0).alias(c))
        else:
            cols.append(((F.col(c) - F.lit(m)) / F.lit(s)).cast("double").alias(c))
    return df.select("event_id", *cols)


_TF_SQL = f"""
WITH t AS (SELECT event_id,
                  hour({utc_sql('event_time')}) AS hour,
                  dayofweek({utc_sql('event_time')}) + 1 AS day_of_week,
                  month({utc_sql('event_time')}) AS month,
                  DATE '2026-01-01' - {date_sql('event_time')} AS days_since_event
           FROM event_history WHERE event_time IS NOT NULL)
"""
MINMAX_SCALED_FEATURES_SQL = _TF_SQL + "SELECT event_id, " + ", ".join(
    f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN 0.5 ELSE "
    f"({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}"
    for c in TIME_FEATURES) + " FROM t"
STANDARD_SCALED_FEATURES_SQL = _TF_SQL + "SELECT event_id, " + ", ".join(
    f"CASE WHEN coalesce(stddev_samp({c}) OVER (), 0) = 0 THEN 0.0 ELSE "
    f"({c} - avg({c}) OVER ()) / stddev_samp({c}) OVER () END AS {c}"
    for c in TIME_FEATURES) + " FROM t"


def assembled_risk_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk model's input vector of every timed event: one-hot categories
    as they are, then the four time features, centred and scaled."""
    rows = risk_scoring_rows(_history(spark, data_dir).where(F.col("event_time").isNotNull()))
    times = VectorAssembler(inputCols=list(TIME_FEATURES), outputCol="times")
    scaled = StandardScaler(inputCol="times", outputCol="scaled_times", withMean=True, withStd=True)
    joined = VectorAssembler(inputCols=[*(f"{c}_vec" for c in CATEGORIES), "scaled_times"], outputCol="features")
    model = Pipeline(stages=[*indexers(), one_hot(), times, scaled, joined]).fit(rows)
    return model.transform(rows).select("event_id", vector_to_array("features").alias("features"))


# Version of the derived gap table's rules; a new version builds a new table.
GAPS_LAYOUT = "gaps-1"


def _gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The derived gap table, built anew when the files of the history have changed."""
    state = files_tag(spark, f"{data_dir.rstrip('/')}/event_history.parquet")
    path = job_dir(spark, f"time_to_next_event/{GAPS_LAYOUT}/{state}", data_dir)
    return materialize(spark, path, lambda: forward_gaps(_history(spark, data_dir)))


def time_to_next_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward gaps, written once as a derived table and reused after."""
    return _gaps(spark, data_dir).select(
        "event_id", "event_time", "location", "event_type", "gap_seconds")


_GAPS_SQL = f"""
WITH g AS (SELECT event_id, event_time, {C('location')} AS location, {C('event_type')} AS event_type,
                  lead(epoch(event_time)) OVER (PARTITION BY {C('location')}, {C('event_type')}
                                                ORDER BY event_time, event_id) - epoch(event_time) AS gap
           FROM event_history WHERE event_time IS NOT NULL)
"""
TIME_TO_NEXT_EVENT_SQL = _GAPS_SQL + """
SELECT event_id, event_time, location, event_type, CAST(coalesce(gap, 0) AS BIGINT) AS gap_seconds FROM g
"""


def event_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and type with a next event: gap count, mean and median seconds."""
    return gap_stats(_gaps(spark, data_dir))


EVENT_GAP_STATS_SQL = _GAPS_SQL + """
SELECT location, event_type, count(*) AS n_gaps, avg(gap) AS mean_gap,
       quantile_cont(gap, 0.5) AS median_gap
FROM g WHERE gap IS NOT NULL GROUP BY 1, 2
"""
