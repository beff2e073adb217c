"""Mine hard negatives by exact integer products.

Vectors are quantized to integers. The products of anchors and rows are
computed as matrix products in single precision, once for each of a few small
primes, with the components taken modulo the prime; every sum then stays below
2^24 and is exact. The Chinese remainder theorem joins the remainders to the
exact signed score. Anchors and rows are dealt into blocks, and each pair of
blocks is one task group of bounded size that returns a few rows per anchor.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiflow.llm.common import stored

# Vector components in a block of rows, and anchors that are scored at once.
BLOCK_VALUES, ANCHORS_AT_ONCE = 2 ** 20, 128
# Single precision holds all integers up to this one.
EXACT = 2 ** 24
# Components that one matrix product adds up.
SUMMED_AT_ONCE = 4096


def moduli(dimensions: int, largest: int) -> list[int]:
    """Primes, largest first, whose product tells apart all scores from ``-largest`` to ``largest``."""
    half = min(isqrt((EXACT - 1) // max(1, min(dimensions, SUMMED_AT_ONCE))), 1024)
    found, product = [], 1
    for p in range(2 * half + 1, 2, -1):
        if product > 2 * largest:
            break
        if all(p % q for q in range(2, isqrt(p) + 1)):
            found.append(p)
            product *= p
    return found


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between ``-prime / 2`` and ``prime / 2``."""
    return values - prime * np.rint(values / np.float32(prime))


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The integer rows of ``vectors`` modulo each prime, in single precision."""
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """All products of the rows of two matrices, given by their :func:`residues`."""
    digits: list[np.ndarray] = []
    total, weight = np.zeros((len(left[0]), len(right[0])), np.int64), 1
    for a, b, prime in zip(left, right, primes):
        remainder = np.zeros(total.shape, np.float32)
        for at in range(0, a.shape[1], SUMMED_AT_ONCE):
            part = a[:, at:at + SUMMED_AT_ONCE] @ b[:, at:at + SUMMED_AT_ONCE].T
            remainder = _centred(remainder + _centred(_centred(part, prime), prime), prime)
        # the next digit of the score in the mixed base of the primes
        for digit, earlier in zip(digits, primes):
            remainder = _centred(_centred(remainder - digit, prime) * np.float32(pow(earlier, -1, prime)), prime)
        digits.append(remainder)
        total += remainder.astype(np.int64) * np.int64(weight)
        weight *= prime
    return total


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by the smaller id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _positives(primes: list[int], k: int) -> Callable[[dict, np.ndarray, np.ndarray, np.ndarray], list[tuple]]:
    def find(anchor: dict, scores: np.ndarray, ids: np.ndarray, same_label: np.ndarray) -> list[tuple]:
        others = np.flatnonzero(same_label & (ids != anchor["id"]))
        best = others[_first(scores[others], ids[others], k)]
        return [(anchor["id"], 0, i, s) for i, s in zip(ids[best].tolist(), scores[best].tolist())]
    return _searched(primes, find)


def _negatives(primes: list[int], k: int, low: int, high: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def find(anchor: dict, scores: np.ndarray, ids: np.ndarray, same_label: np.ndarray) -> list[tuple]:
        windows = [(p, -(-low * p // 100), high * p // 100) for p in map(int, anchor["positives"])]
        reached = (scores >= min(w[1] for w in windows)) & (scores <= max(w[2] for w in windows))
        near = np.flatnonzero(reached & ~same_label)
        found = []
        for positive, least, most in windows:
            inside = near[(scores[near] >= least) & (scores[near] <= most)]
            best = inside[_first(scores[inside], ids[inside], k)]
            found += [(anchor["id"], positive, i, s) for i, s in zip(ids[best].tolist(), scores[best].tolist())]
        return found
    return _searched(primes, find)


def _searched(primes: list[int], find: Callable) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Score the anchors of a task group against its rows and let ``find`` choose for each anchor."""
    def matrix(vectors: pd.Series, width: int) -> np.ndarray:
        rows = np.zeros((len(vectors), width), np.int64)
        for row, vector in zip(rows, vectors):
            row[:len(vector)] = vector
        return rows

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asked = rows["positives"].notna()
        anchors, base = rows[asked], rows[~asked]
        found = []
        if len(anchors) and len(base):
            width = max(1, rows["vector"].map(len).max())
            ids, labels = base["id"].to_numpy(), base["label"].to_numpy()
            right = residues(matrix(base["vector"], width), primes)
            for at in range(0, len(anchors), ANCHORS_AT_ONCE):
                some = anchors.iloc[at:at + ANCHORS_AT_ONCE]
                scores = exact_scores(residues(matrix(some["vector"], width), primes), right, primes)
                for anchor, row in zip(some.to_dict("records"), scores):
                    found += find(anchor, row, ids, labels == anchor["label"])
        return pd.DataFrame(found, columns=["anchor_id", "positive_score", "id", "score"])
    return search


def _first_rows(rows: DataFrame, anchors: DataFrame, block_rows: int, n_rows: int, n_anchors: int,
                search: Callable[[pd.DataFrame], pd.DataFrame], k: int) -> DataFrame:
    """The first ``k`` rows that ``search`` finds per anchor and positive score, over all pairs of blocks."""
    row_blocks, anchor_blocks = -(-n_rows // block_rows), -(-n_anchors // block_rows)

    def own(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def each(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    base = rows.select("id", "label", "vector", F.lit(None).cast("array<long>").alias("positives"),
                       own(row_blocks).alias("rows"), each(anchor_blocks).alias("anchors"))
    ask = anchors.select("id", "label", "vector", "positives", each(row_blocks).alias("rows"), own(anchor_blocks).alias("anchors"))
    found = base.union(ask).groupBy("rows", "anchors").applyInPandas(
        search, "anchor_id long, positive_score long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, row_id: str, label: str, vector: str, is_anchor: Column, scale: int = 256,
                        positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """For each anchor and positive, the rows of other labels that score nearly as high as the positive.

    A score is the integer product of two vectors with components
    ``floor(scale * x)``. The positives of an anchor are the other rows of its
    label that score highest. Negatives score from ``low`` to ``high`` percent
    of the positive. Higher scores come first, ties by the smaller id; if there
    are fewer rows than asked for, all are returned.

    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score)`` with ranks from 1. Rows with a null id or label take no
    part, nor do vectors that are null or hold a null or non-finite component,
    or whose square exceeds 2^62, so that every score fits a long. Shorter
    vectors are filled up with zeros. Rows that repeat an id count as one, the
    smallest by label and vector. Other columns are ignored; an empty table
    gives no rows.
    """
    x = F.col("vector")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    square = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double"))
    whole = (rows.select(F.col(row_id).cast("long").alias("id"), F.col(label).alias("label"),
                         F.col(vector).cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
             .where(F.col("id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & finite)
             .where(F.forall(x, lambda v: F.abs(v * scale) < 2.0 ** 31))
             .withColumn("vector", F.transform(x, lambda v: F.floor(v * scale)))
             .withColumn("square", square).where(F.col("square") < 2.0 ** 62))
    one = whole.groupBy("id").agg(F.min(F.struct("label", "vector", "square")).alias("row"), F.max("anchor").alias("anchor"))
    table = stored(one.select("id", "row.*", "anchor"), "quantized_vectors")
    size = table.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("width"),
                     F.max("square").alias("square")).first()
    width, n_anchors = max(1, size["width"] or 0), max(1, size["anchors"])
    primes = moduli(width, int((size["square"] or 0) * 1.001) + 1)
    blocks = max(256, BLOCK_VALUES // width), max(1, size["rows"]), n_anchors

    anchors = table.where("anchor")
    near = stored(_first_rows(table, anchors.withColumn("positives", F.array().cast("array<long>")), *blocks,
                              _positives(primes, positives), positives)
                  .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    asked = anchors.join(near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("positives")), "id")
    far = _first_rows(table, asked, *blocks, _negatives(primes, negatives, low, high), negatives)
    return near.join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
