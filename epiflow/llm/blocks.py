"""Compare all rows of a group with each other in tasks of bounded size.

A group is dealt into blocks by a hash of the row's id, and each pair of
blocks becomes one task group. A group of any size is thus spread over many
tasks, and no pair of rows is ever written out as a row of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, key: str, row_id: str, block_rows: int, visits: Column | None = None,
                counted: DataFrame | None = None) -> DataFrame:
    """Repeat each row for every pair of blocks that its own block belongs to.

    Adds ``own`` (the row's block), ``left`` and ``right`` (the pair, with
    ``left <= right``). Group the result by ``key``, ``left`` and ``right`` to
    see all rows of two blocks together. Rows for which ``visits`` is true have
    blocks of their own, which are paired with the blocks of other rows only.
    ``counted`` is a table with the same rows that is cheaper to count.
    """
    visits = F.lit(False) if visits is None else visits
    counted = rows if counted is None else counted
    blocks = counted.groupBy(key).agg(*(F.ceil(F.count_if(kind) / block_rows).cast("int").alias(name)
                                        for name, kind in (("_blocks", ~visits), ("_visiting", visits))))
    place = F.xxhash64(row_id)
    dealt = rows.withColumn("_visits", visits).join(blocks.where("_blocks > 0"), key).withColumn(
        "own", F.when(F.col("_visits"), F.col("_blocks") + F.pmod(place, F.greatest("_visiting", F.lit(1))))
        .otherwise(F.pmod(place, F.col("_blocks"))).cast("int"))
    partners = F.col("_blocks") + F.when(F.col("_visits"), 0).otherwise(F.col("_visiting"))
    other = F.explode(F.sequence(F.lit(0), partners - 1)).alias("_other")
    return (dealt.select("*", other)
            .withColumn("left", F.least("own", "_other"))
            .withColumn("right", F.greatest("own", "_other")).drop("_blocks", "_visiting", "_visits", "_other"))
