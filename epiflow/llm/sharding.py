"""Shards that all hold the same mixture of sources, by stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked. A row's
rank as a fraction of its source's size places it on a line from 0 to 1 on
which every source is spread evenly, so equal cuts of the line hold every
source in proportion. Only ids, hashes and sizes are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.common import ranked, stored, table, unit_hash

# Bytes that a record takes besides its text.
RECORD_BYTES = 8


def assign_shards(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Place documents ``(doc_id, text, source)`` in ``shards`` shards of equal row counts.

    Returns per row ``(doc_id, size, text_crc32, law, shard, slot, grown_shard,
    source)``. ``slot`` counts from 0 without gaps in each shard, and row counts
    of shards differ by one at most (``law`` is ``rows``); a larger number of
    shards moves rows anywhere, so ``grown_shard`` is null. A null text counts
    as empty, a null source is a source of its own, and repeated rows are placed
    one by one. Other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(documents.select(
        "doc_id", "source", F.to_json(F.struct("source")).alias("stratum"),
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        unit_hash(F.lit(seed), F.col("doc_id")).alias("shuffled")), "shard_rows")
    total = rows.count()
    strata = rows.groupBy("stratum").agg(F.count("*").alias("stratum_rows"))
    shuffled = ranked(rows, ["stratum"], F.col("shuffled"), [F.col("shuffled"), F.col("doc_id"), F.col("text_crc32")],
                      "rank", total)
    spread = stored(shuffled.join(strata, "stratum").withColumn(
        "fraction", (F.col("rank") + 0.5) / F.col("stratum_rows")), "shard_fractions")
    ties = unit_hash(F.lit(seed), F.col("stratum"))
    lined = ranked(spread, [], F.col("fraction"), [F.col("fraction"), ties, F.col("stratum"), F.col("rank")], "place", total)
    # whole-number division: shard s starts at the first place p with p * shards >= s * total
    shard = f"(place * {shards} div {max(total, 1)})"
    first = f"(({shard} * {total} + {shards - 1}) div {shards})"
    return lined.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.expr(shard).cast("int").alias("shard"),
                        F.expr(f"place - {first}").alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"), "source")


def write_shards(documents: DataFrame, shards: int, path: str, seed: int = 0) -> None:
    """Write the documents, which need unique ids, as one folder ``shard=<n>`` per shard."""
    placed = assign_shards(documents, shards, seed).select("doc_id", "shard", "slot")
    (documents.drop("shard", "slot").join(placed, "doc_id").repartitionByRange("shard", "slot")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, for 24 shards."""
    return assign_shards(table(spark, data_dir, "documents"), shards=24)
