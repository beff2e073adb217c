"""Category encodings: first-appearance codes, frequency indexes, dummies.

Each encoding first reduces the column to its vocabulary (one row per
distinct value, a small table) and numbers that; rows are then coded by a
join on the value, which the adaptive planner turns into a broadcast join
when the measured vocabulary is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiflow.functions import canonical
from epiflow.operators.vocab import vocabularies

CATEGORY_COLUMNS = ("event_type", "location", "severity")


def _order_key(time_col: str, id_col: str) -> Column:
    """First-appearance order: time ascending with null times last, then id."""
    return F.struct(F.col(time_col).isNull().alias("nt"), F.col(time_col).alias("t"),
                    F.col(id_col).alias("i"))


def count_combinations(df: DataFrame, cols, time_col: str = "event_time", id_col: str = "event_id") -> DataFrame:
    """Each combination of canonical values with its ``count`` and the time and id of its first row."""
    return (df.groupBy(*[canonical(c).alias(c) for c in cols])
            .agg(F.count(F.lit(1)).alias("count"), F.min(_order_key(time_col, id_col)).alias("o"))
            .select(*cols, "count", F.col("o.t").alias(time_col), F.col("o.i").alias(id_col)))


def factorize(df: DataFrame, cols=("severity", "event_type", "location"),
              time_col: str = "event_time", id_col: str = "event_id") -> DataFrame:
    """Codes 0..n-1 by order of first appearance; null is -1.

    Returns the vocabulary ``(column, value, code)``.
    """
    long = df.select(_order_key(time_col, id_col).alias("o"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), canonical(c).alias("value")) for c in cols
    ])).alias("kv")).select("kv.column", "kv.value", "o")
    first = long.groupBy("column", "value").agg(F.min("o").alias("o"))
    w = Window.partitionBy("column").orderBy("o")
    coded = (first.where(F.col("value").isNotNull())
             .withColumn("code", (F.row_number().over(w) - 1).cast("int")))
    nulls = first.where(F.col("value").isNull()).withColumn("code", F.lit(-1))
    return coded.unionByName(nulls).select("column", "value", "code")


def apply_codes(df: DataFrame, vocab: DataFrame, cols, suffix: str = "_code") -> DataFrame:
    """Attach each column's code from a ``(column, value, code)`` vocabulary."""
    out = df
    for c in cols:
        v = (vocab.where(F.col("column") == c)
             .select(F.col("value").alias(f"__v_{c}"), F.col("code").alias(c + suffix)))
        out = (out.withColumn(f"__k_{c}", canonical(c))
               .join(v, F.col(f"__k_{c}").eqNullSafe(F.col(f"__v_{c}")), "left")
               .drop(f"__k_{c}", f"__v_{c}"))
    return out


def index_categories(df: DataFrame, cols=CATEGORY_COLUMNS) -> DataFrame:
    """Frequency indexes: 0 for the most frequent canonical value, ties by
    value; null (and any unseen value) takes the extra last slot."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), canonical(c).alias("value")) for c in cols
    ])).alias("kv")).select("kv.column", "kv.value")
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column").orderBy(F.desc("count"), F.asc("value"))
    seen = (counts.where(F.col("value").isNotNull())
            .withColumn("index", (F.row_number().over(w) - 1).cast("int")))
    sizes = seen.groupBy("column").agg(F.count(F.lit(1)).cast("int").alias("n"))
    null_counts = counts.where(F.col("value").isNull()).select("column", F.col("count").alias("nc"))
    null_rows = (sizes.join(null_counts, "column", "left")
                 .select("column", F.lit(None).cast("string").alias("value"),
                         F.coalesce("nc", F.lit(0)).cast("bigint").alias("count"),
                         F.col("n").alias("index")))
    return seen.select("column", "value", "count", "index").unionByName(null_rows)


def dummy_columns(df: DataFrame, cols=CATEGORY_COLUMNS, vocab: dict | None = None,
                  prefix: dict | None = None, keep=None, by_position: bool = False) -> DataFrame:
    """One 0/1 int column per canonical value, named ``<col>_<value>``.

    No level is dropped; null rows are 0 everywhere. Values are discovered
    (with a size guard) unless ``vocab`` gives them. ``by_position`` names
    the columns ``<col>__<i>`` instead, for consumers that resolve column
    names (a value may hold dots or spaces).
    """
    vocab = dict(vocab or {})
    out_cols = list(keep) if keep is not None else list(df.columns)
    missing = {c: canonical(c) for c in cols if c not in vocab}
    if missing:
        vocab.update(vocabularies(df, missing))
    exprs = []
    for c in cols:
        values = vocab[c]
        p = (prefix or {}).get(c, c)
        k = canonical(c)
        exprs += [F.coalesce((k == F.lit(v)).cast("int"), F.lit(0)).alias(
            f"{p}__{i}" if by_position else f"{p}_{v}") for i, v in enumerate(values)]
    return df.select(*out_cols, *exprs)
