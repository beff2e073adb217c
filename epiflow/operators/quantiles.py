"""Exact percentiles without holding a group's values in one task.

Spark's ``percentile`` keeps a count per distinct value of each group in a
single task, which is fine for a few thousand distinct values and fatal
for a continuous score over billions of rows. Here the rows are first
reduced to one per group and distinct value, and cut points divide the
values into ranges that hold about equally many of those rows. A summary
with one row per group and range tells which ranges hold a percentile, and
a running count goes through the values of these ranges only.

Groups may be of any number and size; the driver receives the cut points.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiflow.session import work_root

RANGES = 256


def _ranks(q: float, total: Column) -> tuple[Column, Column, Column]:
    """The two ranks around position (total - 1) q, and the way from one to the other."""
    position = (total - 1) * F.lit(float(q))
    low = F.floor(position)
    return low, F.least(low + 1, total - 1), position - low


def exact_percentiles_by(df: DataFrame, group: list[str], col: str, percentiles: dict[str, float],
                         ranges: int = RANGES) -> DataFrame:
    """``group`` and one column for each entry (name: share) of ``percentiles``.

    Linearly interpolated at position (n - 1) q over the non-null values of
    ``col``. A null key is a group of its own; a group without values has no row.
    """
    if not group:
        whole = df.withColumn("__all", F.lit(0))
        return exact_percentiles_by(whole, ["__all"], col, percentiles, ranges).drop("__all")
    work_root(df.sparkSession)  # makes sure checkpoint() has a folder
    levels = (df.select(*group, F.col(col).cast("double").alias("__v")).where("__v is not null")
              .groupBy(*group, "__v").agg(F.count(F.lit(1)).alias("__n")).checkpoint())
    cuts = levels.approxQuantile("__v", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    cut_points = F.array(*[F.lit(c) for c in sorted(set(cuts)) or [0.0]])
    levels = levels.withColumn("__range", F.size(F.filter(cut_points, lambda c: c < F.col("__v"))))

    of_group = Window.partitionBy(*group)
    earlier = of_group.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    summary = levels.groupBy(*group, "__range").agg(F.sum("__n").alias("__rows")).withColumns({
        "__before": F.coalesce(F.sum("__rows").over(earlier), F.lit(0)),
        "__total": F.sum("__rows").over(of_group)})
    wanted = []
    for q in percentiles.values():
        low, high, _ = _ranks(q, F.col("__total"))
        wanted.append((F.col("__before") <= high) & (low < F.col("__before") + F.col("__rows")))
    keys = [*group, "__range"]
    near = summary.where(reduce(or_, wanted)).select(
        *[F.col(k).alias(f"__of_{k}") for k in keys], "__before", "__total")

    within = Window.partitionBy(*keys).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("__before") + F.sum("__n").over(within)
    counted = levels.join(near, [F.col(k).eqNullSafe(F.col(f"__of_{k}")) for k in keys]).withColumn("__upto", upto)

    def value_at(rank: Column) -> Column:
        holds = (F.col("__upto") - F.col("__n") <= rank) & (rank < F.col("__upto"))
        return F.max(F.when(holds, F.col("__v")))

    found = []
    for name, q in percentiles.items():
        low, high, _ = _ranks(q, F.col("__total"))
        part = _ranks(q, F.max("__total"))[2]
        a, b = value_at(low), value_at(high)
        found.append(F.when(a == b, a).otherwise(a + (b - a) * part).alias(name))
    return counted.groupBy(*group).agg(*found).select(*[F.col(g).alias(g) for g in group], *percentiles)


def exact_percentile_by(df: DataFrame, group: list[str], col: str, q: float, ranges: int = RANGES) -> DataFrame:
    """``group + [value]``: the q-th percentile of ``col`` per group (see :func:`exact_percentiles_by`)."""
    return exact_percentiles_by(df, group, col, {"value": q}, ranges)
