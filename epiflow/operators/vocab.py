"""The distinct values that pivots and dummy columns turn into columns.

Column names are part of a plan, so the values have to reach the driver. They
are found with one distributed aggregate; results in long form do not need them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_values(df: DataFrame, col: str | Column) -> list:
    """Sorted distinct non-null values of a column."""
    c = F.col(col) if isinstance(col, str) else col
    values = df.select(c.alias("v")).where(F.col("v").isNotNull()).distinct()
    return [r["v"] for r in values.orderBy("v").collect()]


def vocabularies(df: DataFrame, cols: dict[str, Column]) -> dict[str, list]:
    """Sorted distinct non-null values of several columns in one pass."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("k"), expr.cast("string").alias("v"))
        for name, expr in cols.items()])).alias("p")).select("p.k", "p.v")
    out = {name: [] for name in cols}
    for r in pairs.where(F.col("v").isNotNull()).distinct().orderBy("k", "v").collect():
        out[r["k"]].append(r["v"])
    return out
