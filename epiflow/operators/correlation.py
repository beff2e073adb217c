"""Pearson correlations computed in one aggregate pass.

``corr(x, y) = covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y))`` over
rows where both are present; a constant column gives null (``try_divide``),
never an error or NaN. The one-row aggregate is unpivoted in Spark, so the
result stays a lazy DataFrame.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _corr(x: Column, y: Column, diagonal: bool = False) -> Column:
    both = x.isNotNull() & y.isNotNull()
    xx = F.when(both, x.cast("double"))
    yy = F.when(both, y.cast("double"))
    sx, sy = F.stddev_samp(xx), F.stddev_samp(yy)
    ok = (sx > 0) & (sy > 0)
    if diagonal:
        return F.when(ok, F.lit(1.0))
    r = F.try_divide(F.covar_samp(xx, yy), sx * sy)
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_matrix(df: DataFrame, cols: list[str], weight: str, names=("row_col", "col_col")) -> DataFrame:
    """Long-form symmetric matrix over all ordered pairs of ``cols``.

    Each row stands for ``weight`` equal ones, so counts of distinct
    combinations give the matrix of the rows that they count.
    """
    def mean(x: Column) -> Column:
        return F.sum(F.col(weight) * x) / F.sum(weight)

    def covariance(a: str, b: str) -> Column:
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        return mean(x * y) - mean(x) * mean(y)

    aggs = {}
    for i, j in itertools.combinations_with_replacement(range(len(cols)), 2):
        a, b = cols[i], cols[j]
        r = F.lit(1.0) if i == j else F.try_divide(
            covariance(a, b), F.sqrt(covariance(a, a)) * F.sqrt(covariance(b, b)))
        varies = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        aggs[(i, j)] = F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias(f"c{i}_{j}")
    one = df.agg(*aggs.values())
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            cells.append(F.struct(F.lit(a).alias(names[0]), F.lit(b).alias(names[1]),
                                  F.col(f"c{lo}_{hi}").alias("corr")))
    return one.select(F.explode(F.array(*cells)).alias("x")).select("x.*")


def correlations_with(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """``(feature, corr)`` of each feature with ``target``, one aggregate."""
    aggs = [_corr(F.col(f"`{f}`"), F.col(target), diagonal=(f == target)).alias(f"f{i}")
            for i, f in enumerate(features)]
    one = df.agg(*aggs)
    cells = [F.struct(F.lit(f).alias("feature"), F.col(f"f{i}").alias("corr"))
             for i, f in enumerate(features)]
    return one.select(F.explode(F.array(*cells)).alias("x")).select("x.*")


def indicator_correlations(df: DataFrame, keys: dict[str, Column], target: str) -> DataFrame:
    """Correlation of every 0/1 indicator ``key == value`` with a 0/1 target.

    For each key expression (e.g. canonical location) and each of its
    non-null values, the indicator is 1 on rows with that value and 0
    elsewhere (null included). Pearson's r of two 0/1 columns follows from
    four counts -- rows n, indicator ones a, target ones b and joint ones
    c -- as ``(n c - a b) / sqrt((n a - a^2)(n b - b^2))``, null when either
    column is constant. The counts come from one grouped aggregate over
    ``(key, value)``, so any number of values costs one shuffle of one row
    per value and task. The numerator and the products are exact decimals.
    Returns ``(key, value, corr)``.
    """
    y = F.col(target).cast("long")
    pairs = df.select(y.alias("__y"), F.explode(F.array(*[
        F.struct(F.lit(k).alias("key"), e.cast("string").alias("value")) for k, e in keys.items()
    ])).alias("kv")).select("kv.key", "kv.value", "__y")
    per = pairs.groupBy("key", "value").agg(F.count(F.lit(1)).alias("a"),
                                            F.sum("__y").alias("c"))
    w = Window.partitionBy("key")
    per = per.withColumn("n", F.sum("a").over(w)).withColumn("b", F.sum("c").over(w))

    def dec(c):
        return F.col(c).cast("decimal(38,0)")

    num = dec("n") * dec("c") - dec("a") * dec("b")
    va = dec("n") * dec("a") - dec("a") * dec("a")
    vb = dec("n") * dec("b") - dec("b") * dec("b")
    r = num.cast("double") / F.sqrt(va.cast("double") * vb.cast("double"))
    corr = F.when((va > 0) & (vb > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return per.where(F.col("value").isNotNull()).select("key", "value", corr.alias("corr"))
