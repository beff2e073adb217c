"""Near-duplicate documents by MinHash over five-word shingles.

Documents with the same words in the same order are one text. Each text gets
192 minima of universal hash functions over its distinct shingles; texts that
agree on six minima in a row (a band) are candidates, as 99.8 % of the pairs at
the similarity sought do. Candidates are first compared by their signatures,
then confirmed on their full shingle sets, and connected components of the
confirmed links form the groups.

In a band's bucket every text is compared with the smallest one. Most buckets
then lie in one component and are done. In the others, the texts of different
components are compared in blocks, so that no link between two of them is lost
to a smallest text that happens to match neither: first by signatures, which
leaves few texts, and those on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.blocks import block_pairs
from epiflow.llm.common import stored, table, with_maybe
from epiflow.llm.components import connected_components
from epiflow.llm.shingles import content_key, shingle_set, word_hashes

BANDS, BAND_ROWS = 32, 6
HASHES = BANDS * BAND_ROWS
SIMILARITY_PERCENT = 75
# A pair at the similarity sought has an estimate this low once in a million.
LEAST_ESTIMATE = 0.60
BLOCK_TEXTS = 256

_draw = np.random.default_rng(20240501)
_FACTOR = _draw.integers(0, 2 ** 31, (HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSET = _draw.integers(0, 2 ** 32, (HASHES, 1), dtype=np.uint32)


def signature(shingles: np.ndarray) -> bytes:
    """One byte for the minimum of each hash function over the shingle set."""
    least = np.full(HASHES, 2 ** 32 - 1, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 1024):
        hashed = _FACTOR * values[at:at + 1024]
        hashed += _OFFSET
        np.minimum(least, hashed.min(axis=1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            words = word_hashes(text)
            shingles = shingle_set(words)
            rows.append((doc_id, len(shingles), content_key(words),
                         signature(shingles) if len(shingles) else None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "content", "signature"])


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [
            shingle_set(word_hashes(text)).tobytes() for text in batch["text"]]})


def _alike(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs whose signatures agree often enough to be worth a full check."""
    for batch in pairs:
        if len(batch):
            a, b = (np.frombuffer(b"".join(batch[c]), np.uint8).reshape(-1, HASHES)
                    for c in ("signature_a", "signature_b"))
            batch = batch[(a == b).mean(axis=1) >= LEAST_ESTIMATE]
        yield batch[["a", "b"]]


def _confirmed(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in pairs:
        keep = [_similar(x, y) for x, y in zip(batch["shingles_a"], batch["shingles_b"])]
        yield batch.loc[np.array(keep, dtype=bool), ["a", "b"]]


def _similar(x: bytes, y: bytes) -> bool:
    """Whether two shingle sets reach the similarity sought."""
    a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= SIMILARITY_PERCENT * (len(a) + len(b) - common)


def _near(signs: np.ndarray, i: int, allowed: np.ndarray, band: int) -> np.ndarray:
    """Places before ``i`` of allowed texts with a similar signature, in the first band only that both texts share."""
    places = np.flatnonzero(allowed)
    equal = signs[places] == signs[i]
    alike = equal.mean(axis=1) >= LEAST_ESTIMATE
    shared = equal[alike].reshape(-1, BANDS, BAND_ROWS).all(axis=2)
    return places[alike][shared.argmax(axis=1) == band]


def _suspects(group: pd.DataFrame) -> pd.DataFrame:
    """The texts of two blocks of a bucket whose signature is like that of a text of another component."""
    signs = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(-1, HASHES)
    parts, band = group["component_id"].to_numpy(), group["band"].iat[0]
    found = np.zeros(len(parts), dtype=bool)
    for i in range(1, len(parts)):
        near = _near(signs, i, parts[:i] != parts[i], band)
        found[near] = True
        found[i] |= len(near) > 0
    return group.loc[found, ["bucket", "doc_id"]]


def _across(group: pd.DataFrame) -> pd.DataFrame:
    """Links that join different components within two blocks of a bucket.

    Pairs that earlier links already connect are passed over, so there are
    fewer links than texts however alike the texts are.
    """
    signs = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(-1, HASHES)
    ids, parts, own, sets = (group[c].to_numpy() for c in ("doc_id", "component_id", "own", "shingles"))
    parts, two_blocks, band = parts.copy(), group["left"].iat[0] != group["right"].iat[0], group["band"].iat[0]
    links = []
    for i in range(1, len(ids)):
        allowed = parts[:i] != parts[i]
        if two_blocks:
            allowed &= own[:i] != own[i]
        for j in _near(signs, i, allowed, band):
            if parts[i] != parts[j] and _similar(sets[i], sets[j]):
                parts[parts == parts[j]] = parts[i]
                links.append((ids[i], ids[j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _both(pairs: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    """Add ``column`` of both texts of each pair."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side),
                                        F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def looked_up(members: DataFrame, *described: DataFrame) -> DataFrame:
    """One row for each text among the bucket members: its ``places``, and its columns of the ``described`` tables.

    Those have one row for each ``doc_id``, so a text is looked up once,
    however many buckets it is in.
    """
    places = F.collect_list(F.struct(*[c for c in members.columns if c != "doc_id"])).alias("places")
    return reduce(lambda texts, more: texts.join(more, "doc_id"), described, members.groupBy("doc_id").agg(places))


def _in_blocks(members: DataFrame, *described: DataFrame) -> GroupedData:
    """Described bucket members in pairs of blocks; those of a bucket's largest component meet the others only."""
    keys = ["bucket", "left", "right"]
    # a fixed number of tasks: the rows are few, but comparing them takes long
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = looked_up(members, *described).select("*", F.inline("places")).drop("places")
    return (block_pairs(rows, "bucket", "doc_id", BLOCK_TEXTS, visits=F.col("in_largest"), counted=members)
            .repartition(tasks, *keys).groupBy(*keys))


def _shingle_sets(documents: DataFrame, members: DataFrame) -> DataFrame:
    """``(doc_id, shingles)`` of the documents that ``members`` names."""
    named = members.select("doc_id").distinct()
    texts = (with_maybe(documents, "doc_id", named).where("maybe").drop("maybe")
             .join(named, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return stored(texts.mapInPandas(_sets, "doc_id long, shingles binary"), "shingle_sets")


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents ``(doc_id, text)`` whose shingle sets are alike.

    Two documents are linked if they share at least 75 % of their distinct
    shingles. Returns ``(doc_id, n_shingles, component_id, kept)`` per row:
    ``component_id`` is the smallest ``doc_id`` that links lead to and ``kept``
    marks that document. A null text, or one without words, has no shingles
    and stays alone. Rows that repeat a ``doc_id`` and its text share one
    result. A document without an id is compared with nothing and kept. Other
    columns are ignored; an empty table gives no rows.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    signed = stored(documents.mapInPandas(
        _signatures, "doc_id long, n_shingles long, content binary, signature binary"), "signatures")
    texts = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy("content", "n_shingles", "signature")
                   .agg(F.min("doc_id").alias("doc_id")), "distinct_texts")

    band = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring("signature", i * BAND_ROWS + 1, F.lit(BAND_ROWS))))).alias("band", "bucket")
    members = texts.select("doc_id", band)
    buckets = stored(members.groupBy("bucket").agg(F.min("doc_id").alias("first"),
                                                   F.count("*").alias("size")).where("size > 1"), "buckets")
    shared = stored(members.join(buckets, "bucket"), "shared_buckets")
    starred = (shared.where("doc_id <> first")
               .select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct())
    pairs = stored(_both(starred, texts, "signature").mapInPandas(_alike, "a long, b long"), "pairs")
    sets = _shingle_sets(documents, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    links = stored(_both(pairs, sets, "shingles").mapInPandas(_confirmed, "a long, b long"), "near_duplicate_links")
    parts = stored(connected_components(links), "components")

    placed = (shared.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("bucket", "band", "doc_id", F.coalesce("component_id", "doc_id").alias("component_id")))
    mixed = (placed.groupBy("bucket", "component_id").count().groupBy("bucket")
             .agg(F.max_by("component_id", "count").alias("largest"), F.count("*").alias("parts")).where("parts > 1"))
    open_members = stored(placed.join(mixed, "bucket").select("bucket", "band", "doc_id", "component_id",
                                                              (F.col("component_id") == F.col("largest")).alias("in_largest")), "open_buckets")
    signatures = texts.select("doc_id", "signature")
    suspects = stored(_in_blocks(open_members, signatures).applyInPandas(
        _suspects, "bucket long, doc_id long").distinct(), "suspects")
    suspected = open_members.join(suspects, ["bucket", "doc_id"])
    more = stored(_in_blocks(suspected, signatures, _shingle_sets(documents, suspects)).applyInPandas(
        _across, "a long, b long"), "near_duplicate_links")
    parts = stored(connected_components(links.union(more)), "components")

    firsts = (texts.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("content", F.coalesce("component_id", "doc_id").alias("component_id")))
    grouped = signed.join(stored(firsts, "text_components"), "content", "left")
    component = F.when(F.expr("n_shingles > 0 and doc_id is not null"), F.col("component_id")).otherwise(F.col("doc_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"),
                          component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents without all but the first of each near-duplicate group.

    Keeps every column. Of rows that repeat a ``doc_id`` one stays; all
    documents without an id stay.
    """
    verdicts = stored(group_near_duplicates(documents).where("doc_id is not null")
                      .groupBy("doc_id").agg(F.bool_or("kept").alias("stays"), F.count("*").alias("rows"))
                      .where("rows > 1 or not stays"), "touched_documents")
    rows = with_maybe(documents.select("doc_id", F.struct("*").alias("document")), "doc_id", verdicts)
    # only rows that may be dropped are shuffled
    looked_up = (rows.where("maybe").join(verdicts, "doc_id", "left").where("stays is null or stays")
                 .dropDuplicates(["doc_id"]))
    return rows.where("not maybe").select("document.*").union(looked_up.select("document.*"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return group_near_duplicates(table(spark, data_dir, "documents"))
