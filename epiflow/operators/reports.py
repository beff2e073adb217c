"""Frequency, trend, crosstab and distribution reports over events.

Every report is one hash aggregate: Spark plans a partial aggregate before
the shuffle and a final one after it, so only one row per key and task
crosses the network. Keys are canonical (stripped, lower-cased) unless a
report says otherwise; null keys form their own group. Ranks, shares and
dense grids are computed on the aggregated rows, never on raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiflow.functions import (
    WEEKDAY_NAMES, calendar_columns, canonical, severity_rank, severity_score,
)
from epiflow.operators.vocab import distinct_values


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_by(df: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Row count per combination of key expressions that occurs."""
    return (df.select(*[e.alias(k) for k, e in keys.items()])
            .groupBy(*keys.keys()).agg(F.count(F.lit(1)).alias("count")))


def with_share(counts: DataFrame, value: str = "count", within: tuple = (),
               name: str = "share", scale: float = 1.0) -> DataFrame:
    """Share of the grand total (or of the total within ``within``).

    Runs on aggregated rows: the window only sees one row per key.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    total = F.sum(value).over(w)
    return counts.withColumn(name, F.lit(scale) * F.col(value) / total)


def rank_rows(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """Number aggregated rows 1..n in the given order."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def order_by_category(counts: DataFrame, col: str, order, name: str = "rank") -> DataFrame:
    """Rank rows in a given category order (e.g. severities, weekdays);
    values outside the order follow it, ascending, then null."""
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(col))
    known = F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1))
    return rank_rows(counts, known, F.asc_nulls_last(col), name=name)


def filter_anomalies(df: DataFrame, label: str = "is_anomaly") -> DataFrame:
    """Rows labelled as anomalies (label = 1)."""
    return df.where(F.col(label) == 1)


def select_training_columns(df: DataFrame, features, label: str = "is_anomaly") -> DataFrame:
    """Keep the feature columns and the label; time and free text go."""
    return df.select(*features, label)


# ---------------------------------------------------------------- single keys

def event_type_distribution(df: DataFrame) -> DataFrame:
    counts = count_by(df, {"event_type": canonical("event_type")})
    return with_share(counts, name="percent", scale=100.0).select(
        "event_type", "count", F.col("percent").cast("double").alias("percent"))


def location_counts(df: DataFrame) -> DataFrame:
    counts = count_by(df, {"location": canonical("location")})
    return rank_rows(counts, F.desc("count"), F.asc_nulls_last("location"))


def severity_distribution(df: DataFrame) -> DataFrame:
    counts = count_by(df, {"severity": canonical("severity")})
    s = F.col("severity")
    return rank_rows(counts, severity_rank(s), F.asc_nulls_last(s))


def anomaly_distribution(df: DataFrame) -> DataFrame:
    labelled = df.where(F.col("is_anomaly").isNotNull())
    cls = F.when(F.col("is_anomaly") == 0, F.lit("Non-Anomaly")).otherwise(F.lit("Anomaly"))
    counts = count_by(labelled, {"class": cls})
    return with_share(counts, name="percent", scale=100.0)


def two_key_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    """Count per pair of canonical keys that occurs."""
    return count_by(df, {a: canonical(a), b: canonical(b)})


def type_severity_counts(df: DataFrame) -> DataFrame:
    return two_key_counts(df, "event_type", "severity")


def type_location_counts(df: DataFrame) -> DataFrame:
    return two_key_counts(df, "event_type", "location")


def location_severity_counts(df: DataFrame) -> DataFrame:
    return two_key_counts(df, "location", "severity")


# ---------------------------------------------------------------- matrices

def pivot_counts(df: DataFrame, row: str, col: str, values: list) -> DataFrame:
    """Row-by-column count matrix with one column per given value.

    Pairs are counted first, so the work per event does not grow with the
    number of columns. Rows whose column value is not listed still make their
    row exist. Empty cells are null.
    """
    pairs = df.groupBy(canonical(row).alias(row), canonical(col).alias("_value")).agg(
        F.count(F.lit(1)).alias("_count"))
    cells = F.map_from_entries(F.collect_list(F.when(F.col("_value").isNotNull(), F.struct("_value", "_count"))))
    return pairs.groupBy(row).agg(cells.alias("_cells")).select(
        row, *[F.try_element_at("_cells", F.lit(v)).alias(str(v)) for v in values])


def type_severity_pivot(df: DataFrame) -> DataFrame:
    return pivot_counts(df, "event_type", "severity", ["low", "medium", "high"])


def type_location_pivot(df: DataFrame, locations: list | None = None) -> DataFrame:
    """Type by location matrix; the locations are discovered when not given."""
    if locations is None:
        locations = distinct_values(df, canonical("location"))
    return pivot_counts(df, "event_type", "location", locations)


def dense_pair_counts(df: DataFrame, row: str, col: str, row_key: Column,
                      col_key: Column) -> DataFrame:
    """Long-form dense grid: every occurring row value x every column value.

    The grid combines the distinct values of both columns, as its definition
    asks; the pair counts are then joined to it, and missing pairs are 0.
    """
    pairs = (df.select(row_key.alias(row), col_key.alias(col))
             .where(F.col(row).isNotNull() & F.col(col).isNotNull())
             .groupBy(row, col).agg(F.count(F.lit(1)).alias("count")))
    grid = pairs.select(row).distinct().crossJoin(pairs.select(col).distinct())
    return (grid.join(pairs, [row, col], "left")
            .select(row, col, F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def type_severity_crosstab(df: DataFrame) -> DataFrame:
    return dense_pair_counts(df, "event_type", "severity",
                             canonical("event_type"), canonical("severity"))


def location_type_crosstab(df: DataFrame) -> DataFrame:
    return dense_pair_counts(df, "location", "event_type",
                             canonical("location"), canonical("event_type"))


def location_type_proportions(df: DataFrame) -> DataFrame:
    grid = location_type_crosstab(df)
    return with_share(grid, within=("location",)).select("location", "event_type", "share")


# ---------------------------------------------------------------- trends

def _date(df: DataFrame) -> Column:
    return F.to_date("event_time")


def daily_counts(df: DataFrame) -> DataFrame:
    return count_by(df, {"date": _date(df)})


def daily_type_counts(df: DataFrame) -> DataFrame:
    return count_by(df, {"date": _date(df), "event_type": canonical("event_type")})


def daily_type_matrix(df: DataFrame) -> DataFrame:
    return dense_pair_counts(df, "date", "event_type", _date(df), canonical("event_type"))


def monthly_type_counts(df: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date("event_time"), "month")
    return count_by(df, {"month": month, "event_type": canonical("event_type")})


def severity_trend(df: DataFrame) -> DataFrame:
    return count_by(df, {"date": _date(df), "severity": canonical("severity")})


def calendar_counts(df: DataFrame, part: str) -> DataFrame:
    """Count per calendar part: hour, day_of_week, month or year."""
    return count_by(df, {part: calendar_columns("event_time")[part]})


def weekday_name_counts(df: DataFrame) -> DataFrame:
    timed = df.where(F.col("event_time").isNotNull())
    counts = count_by(timed, {"weekday": F.date_format("event_time", "EEEE")})
    order = F.array_position(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col("weekday"))
    return counts.withColumn("rank", order.cast("int"))


def avg_severity_by_location(df: DataFrame) -> DataFrame:
    score = severity_score("severity", base=1)
    return (df.select(canonical("location").alias("location"), score.alias("s"))
            .groupBy("location")
            .agg(F.count("s").alias("n_scored"), F.avg("s").alias("avg_severity")))


def top_locations(df: DataFrame, n: int = 10) -> DataFrame:
    """The n busiest locations (a top-k over the per-location counts)."""
    counts = count_by(df.where(F.col("location").isNotNull()),
                      {"location": canonical("location")})
    top = counts.orderBy(F.desc("count"), F.asc("location")).limit(n)
    return rank_rows(top, F.desc("count"), F.asc("location")).select("rank", "location", "count")


def preview(df: DataFrame, n: int = 5, order=("event_time", "event_id")) -> DataFrame:
    """The first n rows in time order (nulls last), with their rank."""
    keys = [F.asc_nulls_last(c) for c in order]
    head = df.orderBy(*keys).limit(n)
    return rank_rows(head, *keys).select("rank", *df.columns)


def daily_volume_box_stats(df: DataFrame) -> DataFrame:
    """Box-plot statistics of each type's daily counts.

    The daily counts are one aggregate; quartiles come from the exact
    ``percentile`` aggregate over those counts (one value per day and type),
    and whiskers and outliers from a second pass over the same small table.
    """
    daily = (df.where(F.col("event_time").isNotNull() & F.col("event_type").isNotNull())
             .select(F.to_date("event_time").alias("date"),
                     canonical("event_type").alias("event_type"))
             .groupBy("date", "event_type").agg(F.count(F.lit(1)).alias("n")))
    quart = daily.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.percentile("n", F.lit(0.25)).alias("q1"),
        F.percentile("n", F.lit(0.5)).alias("median"),
        F.percentile("n", F.lit(0.75)).alias("q3"))
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    joined = daily.join(quart, "event_type")
    return joined.groupBy("event_type", "n_days", "q1", "median", "q3").agg(
        F.min(F.when(F.col("n") >= lo, F.col("n"))).cast("bigint").alias("whisker_low"),
        F.max(F.when(F.col("n") <= hi, F.col("n"))).cast("bigint").alias("whisker_high"),
        F.count_if((F.col("n") < lo) | (F.col("n") > hi)).cast("bigint").alias("n_outliers"),
    ).select("event_type", "n_days", "q1", "median", "q3",
             (F.col("q3") - F.col("q1")).alias("iqr"),
             "whisker_low", "whisker_high", "n_outliers")


def profile_columns(df: DataFrame, cols=("event_type", "location", "severity", "details")) -> DataFrame:
    """Non-null count, distinct count, top value and its frequency per column.

    The columns are unpivoted into ``(column, value)`` and counted once per
    distinct value; the per-column summary then runs over those counts.
    Ties for the top value go to the smallest value.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("kv")).select("kv.column", "kv.value")
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("value").isNotNull()
    return per_value.groupBy("column").agg(
        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).cast("bigint").alias("count"),
        F.count("value").cast("bigint").alias("n_distinct"),
        F.min_by(F.when(present, F.col("value")),
                 F.when(present, F.struct((-F.col("n")).alias("neg"), F.col("value")))).alias("top"),
        F.coalesce(F.max(F.when(present, F.col("n"))), F.lit(0)).cast("bigint").alias("freq"))
