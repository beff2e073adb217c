"""Near-duplicate embeddings by spherical k-means cells and blocked cosines.

Equal vectors are first folded into one with a count. Spherical k-means then
learns cells, and each vector is at home in the cell of its nearest centroid.
It also visits every cell that can be home to a vector within reach of a link,
so no link is missed, however many near copies a group holds. Vectors are
compared in blocks, as matrix products. Vectors without clusters visit nearly
all cells, and the work then grows with the square of their number.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.blocks import block_pairs
from epiflow.llm.common import stored, table
from epiflow.llm.components import connected_components
from epiflow.llm.vectors import unit_rows, usable_vectors

LEAST_COSINE = 0.9
BLOCK_VECTORS = 8192
# Rows of a block that are multiplied at once, to bound the memory for cosines.
SLICE_VECTORS = 512


def _centroids(vectors: DataFrame, n: int) -> np.ndarray:
    # about half a block each, and fewer than that where k-means itself would take long
    cells = max(2, round(min(2 * n / BLOCK_VECTORS, math.sqrt(n) / 2)))
    # scaled first, since the squares of very small components are zero
    largest = F.array_max(F.transform("vector", F.abs))
    points = (vectors.select("vector", largest.alias("largest"))
              .select(array_to_vector(F.transform("vector", lambda x: x / F.col("largest"))).alias("features")))
    model = KMeans(k=cells, distanceMeasure="cosine", initMode="random", maxIter=5, seed=17).fit(points)
    return unit_rows(pd.Series(model.clusterCenters()))


def _assigned(centroids: np.ndarray, least_cosine: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Give each vector its home cell and the cells to compare it in.

    A vector at home in ``c`` is no nearer to another centroid ``h``, so it lies
    on the side of ``c`` of the plane between both. A vector at home in ``h``
    can only link to it if its own distance from that plane is at most the sine
    of the widest linked angle. Each pair of cells is compared in the one with
    the smaller number, so only cells below the home cell are visited.
    """
    reach = math.sqrt(1 - min(least_cosine, 1) ** 2) if least_cosine > 0 else math.inf
    apart = np.sqrt(np.maximum(((centroids[:, None] - centroids) ** 2).sum(axis=2), 1e-300))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cosines = unit_rows(batch["vector"]) @ centroids.T
                home = cosines.argmax(axis=1)
                beyond = cosines.max(axis=1, keepdims=True) - cosines
                number = np.arange(len(centroids))
                # the small number covers rounding
                visited = (beyond <= reach * apart[home] + 1e-9) & (number < home[:, None]) | (number == home[:, None])
                yield batch.assign(home=home, cells=[np.flatnonzero(row) for row in visited])
    return assign


def _groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the connected groups of rows and columns; -1 marks those without a link."""
    rows, columns = (np.full(n, -1) for n in linked.shape)
    for first in np.flatnonzero(linked.any(axis=1)):
        if rows[first] >= 0:
            continue
        new = np.array([first])
        while len(new):
            rows[new] = first
            reached = np.flatnonzero(linked[new].any(axis=0) & (columns < 0))
            columns[reached] = first
            new = np.flatnonzero(linked[:, reached].any(axis=1) & (rows < 0))
    return rows, columns


def _compared(least_cosine: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Count the links between two blocks of a cell and find their groups.

    ``root`` is the smallest vector of a group that links within the two blocks
    form, so that a block of any density gives one row per vector.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows["left"].iat[0], rows["right"].iat[0]
        a, b = rows[rows["own"] == left], rows[rows["own"] == right]
        if not len(a) or not len(b):
            return pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
        unit, others = unit_rows(a["vector"]), unit_rows(b["vector"]).T
        linked = np.empty((len(a), len(b)), dtype=bool)
        for i in range(0, len(a), SLICE_VECTORS):
            np.greater_equal(unit[i:i + SLICE_VECTORS] @ others, least_cosine, out=linked[i:i + SLICE_VECTORS])
        if left == right:
            np.fill_diagonal(linked, False)
            # a vector with links stands for itself among rows and columns while groups are found
            np.fill_diagonal(linked, linked.any(axis=1))
        group_a, group_b = _groups(linked)
        if left == right:
            np.fill_diagonal(linked, False)
        links = np.array([b["copies"].to_numpy()[row].sum() for row in linked], dtype="int64")
        found = pd.DataFrame({"id": a["id"].to_numpy(), "links": links, "group": group_a})
        if left != right:
            links = np.zeros(len(b), dtype="int64")
            for row, copies in zip(linked, a["copies"]):
                links[row] += copies
            found = pd.concat([found, pd.DataFrame({"id": b["id"].to_numpy(), "links": links, "group": group_b})])
        found = found[found["group"] >= 0]
        return found.assign(root=found.groupby("group")["id"].transform("min"))[["id", "links", "root"]]
    return compare


def link_near_duplicates(rows: DataFrame, row_id: str, vector: str,
                         least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Link vectors whose cosine reaches ``least_cosine``, in double precision.

    Returns one row per input row: the id under its own name, ``n_links`` (how
    many other rows it is linked with), ``component_id`` (the smallest id that
    links lead to) and ``kept`` (whether that is the row itself). Vectors
    without a direction (see :func:`usable_vectors`) have no links. Equal
    vectors are linked. Rows that repeat an id count as one. Other columns are
    ignored; an empty table gives no rows.
    """
    vectors = stored(usable_vectors(rows, row_id, vector).dropDuplicates(["id"]), "vectors")
    distinct = stored(vectors.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
                      "distinct_vectors")
    everything = rows.select(F.col(row_id).cast("long").alias("id")).distinct()
    n = distinct.count()
    if n == 0:
        alone = everything.withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col("id"), "kept": F.lit(True)})
        return alone.withColumnRenamed("id", row_id)

    assigned = stored(distinct.mapInPandas(
        _assigned(_centroids(distinct, n), least_cosine),
        "vector array<double>, id long, copies long, home int, cells array<int>"), "cells")
    members = assigned.select("id", "vector", "copies", "home", F.explode("cells").alias("cell"))
    compared = stored(
        block_pairs(members, "cell", "id", BLOCK_VECTORS, visits=F.col("cell") != F.col("home"))
        .groupBy("cell", "left", "right")
        .applyInPandas(_compared(least_cosine), "id long, links long, root long"), "embedding_links")
    parts = connected_components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = compared.groupBy("id").agg(F.sum("links").alias("links"))
    found = stored(distinct.join(counts, "id", "left").join(parts.withColumnRenamed("node", "id"), "id", "left")
                   .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("component_id", "id").alias("component_id")), "vector_components")
    grouped = vectors.join(found, "vector").drop("vector")
    component = F.coalesce("component_id", "id")
    return everything.join(grouped, "id", "left").select(
        F.col("id").alias(row_id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding, whatever its label."""
    return link_near_duplicates(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
