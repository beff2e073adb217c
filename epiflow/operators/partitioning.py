"""Keeping iterative work spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.session import work_root

# Rows that a partition of a training input holds on average, at most.
PARTITION_ROWS = 100_000


def spread(df: DataFrame, min_partitions: int | None = None, counted: DataFrame | None = None) -> DataFrame:
    """Deal the rows of ``df`` evenly over ``min_partitions`` (the default parallelism) or more.

    Model fitting scans its cached input many times, so every pass has to use
    all cores, and no task should hold more than :data:`PARTITION_ROWS` rows.
    The partitions of a scan do not give that: a file is cut by its bytes, and
    a large file with one row group leaves all rows in one of many partitions.
    So the rows are dealt anew, unless one partition is enough for them.
    ``counted`` is a table with about as many rows that is cheaper to count.
    """
    n = (df if counted is None else counted).count()
    least = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    partitions = max(least, -(-n // PARTITION_ROWS))
    return df.repartition(partitions) if partitions > 1 else df


def counted(rows: DataFrame, inputs: list[str], min_partitions: int | None = None, draws: int = 1) -> DataFrame:
    """One row for all rows that are equal in ``inputs``, with their number ``n``.

    A model that takes ``n`` as the weight learns the same from it, and what it
    scans grows with the different inputs and not with the rows. A forest draws
    each row of its input as a whole, so few inputs with many rows each would
    make its trees differ too much: with ``draws``, equal rows are dealt by
    their event id into up to so many rows.
    """
    work_root(rows.sparkSession)  # makes sure checkpoint() has a folder
    draw = F.pmod(F.xxhash64(F.lit("draw"), "event_id"), F.lit(draws)).alias("_draw") if draws > 1 else F.lit(0).alias("_draw")
    return spread(rows.groupBy(*inputs, draw).agg(F.count("*").cast("double").alias("n")).drop("_draw").checkpoint(), min_partitions)
