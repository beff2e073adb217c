"""Training inputs are dealt evenly, wherever a file keeps its rows."""

import os

from pyspark.sql import functions as F

from epiflow.operators import partitioning
from epiflow.operators.partitioning import spread


def _sizes(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_rows_of_one_row_group_are_dealt_over_all_partitions(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.range(80_000).withColumn("x", F.sha2(F.col("id").cast("string"), 512)).coalesce(1).write.parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        rows = spark.read.parquet(path)
        assert rows.rdd.getNumPartitions() >= 8 and len(_sizes(rows)) == 1
        sizes = _sizes(spread(rows, 8))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(sizes) == 8 and max(sizes) <= 11_000


def test_partitions_grow_in_number_and_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "PARTITION_ROWS", 1000)
    for n in (20_000, 40_000):
        sizes = _sizes(spread(spark.range(n), 2))
        assert len(sizes) == n // 1000 and sum(sizes) == n and max(sizes) <= 1100


def test_no_partition_of_a_large_input_holds_more_than_a_hundred_thousand_rows(spark):
    sizes = _sizes(spread(spark.range(300_000), 1))
    assert sum(sizes) == 300_000 and max(sizes) <= 101_000
