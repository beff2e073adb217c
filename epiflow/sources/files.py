"""Files: the labelled CSV history, delimited event lines, key-count text
and reusable derived Parquet tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiflow.session import list_dir, path_exists

# The history CSV as written by the event exporters: header
# EventType,Timestamp,Location,Severity,Details,Is_Anomaly, renamed on read.
HISTORY_CSV_SCHEMA = T.StructType([
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("location", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("details", T.StringType()),
    T.StructField("is_anomaly", T.IntegerType()),
])


def read_events_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read a headered CSV history.

    With the declared schema there is no inference pass over the file.
    Quoted fields may hold commas, doubled quotes and line breaks, so the
    reader runs in multi-line mode; white space inside fields is kept.
    """
    reader = (spark.read.option("header", True)
              .option("multiLine", True)
              .option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
              .option("mode", "PERMISSIVE"))
    if infer:
        df = reader.option("inferSchema", True).csv(path)
        names = [f.name for f in HISTORY_CSV_SCHEMA.fields]
        return df.toDF(*names[: len(df.columns)])
    return reader.schema(HISTORY_CSV_SCHEMA).option("enforceSchema", True).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one ``line`` column, one row per physical line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_key_counts(counts: DataFrame, path: str, key: str = "key",
                     count: str = "count") -> None:
    """Write ``key<TAB>count`` text lines (the word-count output format)."""
    (counts.select(F.concat_ws("\t", F.coalesce(F.col(key), F.lit("")),
                               F.col(count).cast("string")).alias("value"))
     .write.mode("errorifexists").text(path))


def read_key_count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key<TAB>count`` lines back as ``(key, count)``.

    The count follows the last tab, so keys may themselves hold tabs.
    """
    pattern = r"^(.*)\t(\d+)$"
    v = F.col("line")
    return read_lines(spark, path).select(
        F.regexp_extract(v, pattern, 1).alias("key"),
        F.regexp_extract(v, pattern, 2).cast("bigint").alias("count"))


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                partition_by: list[str] | None = None) -> DataFrame:
    """Reuse a derived Parquet table, or build and write it once.

    Each build writes a new ``attempt-*`` folder; a folder counts as
    complete once Spark has written its ``_SUCCESS`` marker. The first
    complete attempt is read back; unfinished attempts are ignored and
    never deleted.
    """
    for name in list_dir(spark, path):
        if name.startswith("attempt-") and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{path}/{name}")
    target = f"{path}/attempt-{uuid.uuid4().hex[:12]}"
    writer = build().write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target)
