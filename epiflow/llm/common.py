"""Helpers that the corpus jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiflow.session import job_dir

# Rows that one window partition of a distributed ranking holds on average.
RANK_BUCKET_ROWS = 2_000
# Bits of the table that rules out keys before a join: 4 MB.
FILTER_BITS = 2 ** 25


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    The table cuts the lineage, so a lost executor costs one read and not the
    steps before it, and its size on disk lets Spark choose joins well.
    """
    path = job_dir(df.sparkSession, job, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ranked(df: DataFrame, group: list[str], position: Column, order: list[Column],
           name: str, rows: int) -> DataFrame:
    """Add the rank from 0 of each row within its group, without one task per group.

    ``position`` places a row in its group as a number from 0 to 1 that agrees
    with ``order``. Rows are cut by position into slices of bounded size; a
    window ranks each slice and the counts of earlier slices are added.
    ``rows`` is the number of rows of ``df``.
    """
    slices = max(1, rows // RANK_BUCKET_ROWS)
    cut = df.withColumn("_slice", F.least(F.lit(slices - 1), F.floor(position * slices)).cast("int"))
    keys = [*group, "_slice"]
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(*keys).agg(F.count("*").alias("_n"))
              .select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (cut.withColumn("_within", within).join(starts, keys)
            .withColumn(name, F.col("_within") + F.col("_before"))
            .drop("_slice", "_within", "_before"))


def unit_hash(*cols: Column) -> Column:
    """A number from 0 (included) to 1 (excluded), fixed by the values of ``cols``."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(2 ** 53))


def with_maybe(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Add ``maybe``: false only if the row's key does not occur in ``wanted``.

    Wanted keys set bits in a table of at most 4 MB, however many there are, so
    it can be sent to all tasks. Rows that are ruled out need no shuffled join;
    the more keys there are, the fewer rows are ruled out. Null keys are not
    wanted.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1
    bits = (wanted.where(F.col(key).isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits")))
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, (position % 8).cast("int")) == 1
    return (rows.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "_bucket", "left")
            .withColumn("maybe", F.coalesce(found & F.col(key).isNotNull(), F.lit(False))).drop("_bucket", "_bits"))
