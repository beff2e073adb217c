"""Pack documents into training sequences by shortest-pack-first over lengths.

Documents are tokenized and cut into pieces of at most one sequence. Packing
then looks at the histogram of piece lengths only: lengths are placed longest
first, each into the shortest pack with room, and packs with equal contents
are one pattern with a count. Pieces finally find their pack by their rank
among pieces of the same length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.common import ranked, stored, table, unit_hash
from epiflow.llm.tokens import TokenIds

SEQUENCE_TOKENS = 1024
# Marks the end of every document.
END_ID = 0


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """``(count, lengths)`` of packs that hold every piece of the histogram once.

    Placing one piece at a time in the shortest pack with room would give the
    same packs. The number of patterns depends on the number of different
    lengths, not on the number of pieces.
    """
    packs: dict[int, list[tuple[int, list[int]]]] = {}

    def add(count: int, lengths: list[int]) -> None:
        if count:
            packs.setdefault(sum(lengths), []).append((count, lengths))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            shortest = min((used for used in packs if packs[used]), default=capacity)
            if shortest + length > capacity:
                each = capacity // length
                add(left // each, [length] * each)
                add(int(left % each > 0), [length] * (left % each))
                break
            count, lengths = packs[shortest].pop()
            placed = min(count, left)
            add(count - placed, lengths)
            add(placed, [*lengths, length])
            left -= placed
    return [pack for used in sorted(packs) for pack in packs[used]]


def _places(patterns: list[tuple[int, list[int]]]) -> pd.DataFrame:
    """Runs of ranks of each length that lie at one offset of consecutive sequences."""
    runs, next_rank, sequence = [], {}, 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rank = next_rank.get(length, 0)
            runs.append((length, rank, sequence, offset))
            next_rank[length] = rank + count
            offset += length
        sequence += count
    return pd.DataFrame(runs, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])


def _pieces(tokenizer: str, capacity: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = TokenIds(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text or ""), np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return cut


def _placed(places: pd.DataFrame) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    first = places["length"].to_numpy() * 2 ** 48 + places["rank"].to_numpy()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            run = places.iloc[np.searchsorted(first, batch["length"] * 2 ** 48 + batch["rank"], side="right") - 1]
            yield batch.drop(columns="rank").assign(
                sequence_id=run["sequence"].to_numpy() + batch["rank"] - run["rank"].to_numpy(),
                offset=run["offset"].to_numpy())
    return place


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every token of documents ``(doc_id, text)`` in sequences of ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can
    read. Returns one row per piece: ``doc_id``, ``start`` (the document's
    tokens before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place
    there). A null text counts as empty and gives its end token only. Repeated
    rows are packed one by one. Other columns are ignored; an empty table
    gives no rows.
    """
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = stored(documents.select(F.col("doc_id").cast("long"), "text")
                    .mapInPandas(_pieces(tokenizer, capacity), schema), "pieces")
    # one row for each length up to the capacity, so it fits in the driver
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(packing_patterns(histogram, capacity))
    shuffled = unit_hash(F.col("doc_id"), F.col("start"))
    ordered = ranked(pieces, ["length"], shuffled, [shuffled, F.col("doc_id"), F.col("start")], "rank",
                     sum(histogram.values()))
    return ordered.select(*pieces.columns, "rank").mapInPandas(
        _placed(places), f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every token of all documents, with the tokenizer in ``TOKENIZER_DIR``."""
    return pack_documents(table(spark, data_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
