"""Approximate nearest neighbours by randomly rotated one-bit codes.

Each vector is scaled to length one, rotated at random into a space of at
least 512 dimensions and kept as one sign bit for each. With one scalar per
vector, the product of the bits and a rotated query estimates the cosine
without bias, and the scalar also bounds the error. Only vectors whose upper
bound reaches the lower bound of the k-th best are compared exactly.

Queries and vectors are dealt into blocks, and each pair of blocks is one task
group of bounded size that returns at most k rows for a query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiflow.llm.common import stored, table
from epiflow.llm.vectors import unit_rows, usable_vectors

CODE_BITS = 512
# Standard errors by which an estimate may miss the true cosine.
ERROR_WIDTH = 3.0
QUERY_BLOCK, VECTOR_BLOCK = 1024, 8192


def _rotation(dimensions: int) -> np.ndarray:
    """Orthonormal columns that carry a vector into the space of the code."""
    bits = -(-max(CODE_BITS, dimensions) // 8) * 8
    return np.linalg.qr(np.random.default_rng(11).standard_normal((bits, dimensions)))[0]


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of the rotated vectors, and their products with the signs."""
    turned = unit @ _rotation(unit.shape[1]).T
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def estimate(codes: np.ndarray, scale: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosine of each query (row) and vector (column), and its error bound."""
    turned = (queries @ _rotation(queries.shape[1]).T).astype(np.float32)
    bits = turned.shape[1]
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    error = ERROR_WIDTH * np.sqrt(np.maximum(1 / scale ** 2 - 1, 0) / (bits - 1))
    return turned @ signs.T / np.sqrt(bits) / scale, error


def _encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            codes, scale = encode(unit_rows(batch["vector"]))
            yield batch.assign(code=[c.tobytes() for c in codes], scale=scale)


def _searched(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        queries, base = rows[rows["code"].isna()], rows[rows["code"].notna()].sort_values("id")
        found = []
        if len(queries) and len(base):
            codes = np.frombuffer(b"".join(base["code"]), np.uint8).reshape(len(base), -1)
            ids, unit, asked = base["id"].to_numpy(), unit_rows(base["vector"]), unit_rows(queries["vector"])
            cosines, error = estimate(codes, base["scale"].to_numpy(), asked)
            for query, vector, near in zip(queries["id"], asked, cosines):
                others = ids != query
                low = np.sort((near - error)[others])[-k:]
                chosen = np.flatnonzero(others & (near + error >= (low[0] if len(low) else 0)))
                exact = (unit[chosen] * vector).sum(axis=1)
                best = np.lexsort((ids[chosen], -exact))[:k]
                found += zip([query] * len(best), ids[chosen][best], exact[best])
        return pd.DataFrame(found, columns=["query_id", "id", "score"])
    return search


def nearest(rows: DataFrame, row_id: str, vector: str, is_query: Column, k: int) -> DataFrame:
    """The ``k`` rows nearest to each query row by cosine, the query left out.

    Returns ``(query_id, rank, <row_id>, score)`` with ranks from 1; equal
    scores rank the smaller id first. Fewer than ``k`` candidates are all
    returned. Vectors without a direction (see :func:`usable_vectors`) neither
    ask nor answer. Rows that repeat an id count as one. Other columns are
    ignored; an empty table gives no rows.
    """
    vectors = stored(usable_vectors(rows, row_id, vector).dropDuplicates(["id"])
                     .mapInPandas(_encoded, "id long, vector array<double>, code binary, scale double"), "codes")
    asked = rows.where(is_query).select(F.col(row_id).cast("long").alias("id")).distinct()
    queries = vectors.join(asked, "id", "left_semi")
    n_queries, n_vectors = -(-queries.count() // QUERY_BLOCK), -(-vectors.count() // VECTOR_BLOCK)
    if not n_queries:
        pairs = vectors.limit(0).select(F.col("id").alias("query_id"), "id", F.col("scale").alias("score"))
    else:
        def block(blocks: int) -> Column:
            return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

        def each(blocks: int) -> Column:
            return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        base = vectors.select("*", block(n_vectors).alias("vectors"), each(n_queries).alias("queries"))
        ask = queries.select("id", "vector", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("double").alias("scale"),
                             each(n_vectors).alias("vectors"), block(n_queries).alias("queries"))
        pairs = base.union(ask).groupBy("vectors", "queries").applyInPandas(
            _searched(k), "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (pairs.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(row_id), "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(table(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 50 == 0, k=5)
