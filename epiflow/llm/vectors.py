"""Reading embedding columns whatever odd rows they hold."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, row_id: str, vector: str) -> DataFrame:
    """``(id, vector)`` of the rows that have a direction, as doubles.

    Left out are vectors that are null, empty, all zero, or hold a null or a
    non-finite component, and vectors whose number of components is not the
    most frequent one, since no cosine with the others exists.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = (rows.select(F.col(row_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
             .where(v.isNotNull() & finite & F.exists(v, lambda x: x != 0)))
    usual = sound.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.where(F.size(v) == (usual["n"] if usual else 0))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
