"""Sharding and packing: exact laws and round trips."""

import os
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from epiflow.llm.packing import pack_documents, packing_patterns
from epiflow.llm.sharding import assign_shards, write_shards


def test_shards_hold_the_mixture(spark):
    rows = [(i, f"text {i}", "hot" if i % 3 == 0 else f"s{i % 7}") for i in range(5003)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, source string"), 24).toPandas()
    sizes = got.groupby("shard").size()
    assert sizes.max() - sizes.min() == 1 and len(sizes) == 24 and sorted(got.doc_id) == list(range(5003))
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard").slot)
    spread = got.groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (spread.max(axis=1) - spread.min(axis=1)).max() <= 3


def test_shards_of_odd_rows(spark, odd_documents, tmp_path):
    got = assign_shards(odd_documents, 4).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in odd_documents.collect()}
    assert Counter(r["shard"] for r in got) == {0: 3, 1: 2, 2: 2, 3: 2}
    assert all(r["size"] == len(texts[r.doc_id]) + 8 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) for r in got)
    assert assign_shards(odd_documents.limit(0), 4).count() == 0
    unique = odd_documents.dropDuplicates(["doc_id"])
    write_shards(unique, 4, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 8


def test_patterns_hold_every_length_once():
    draw = np.random.default_rng(1)
    for histogram in ({100: 95}, {1: 5000, 1024: 3}, dict(enumerate(draw.integers(0, 50, 1024).tolist(), 1))):
        patterns = packing_patterns(histogram, 1024)
        held = Counter()
        for count, lengths in patterns:
            assert count > 0 and sum(lengths) <= 1024
            for length in lengths:
                held[length] += count
        assert held == Counter({k: v for k, v in histogram.items() if v})
    assert packing_patterns({}, 1024) == []
    assert sum(count for count, _ in packing_patterns({100: 95}, 1024)) == 10


def test_packing_round_trip(odd_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = pack_documents(odd_documents, path).toPandas()
    for row in odd_documents.dropDuplicates(["doc_id"]).collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = got[got.doc_id == row.doc_id].drop_duplicates("start").sort_values("start")
        assert pieces.length.sum() == len(ids) and (pieces.doc_tokens == len(ids)).all()
        for start, length, crc in zip(pieces.start, pieces.length, pieces.ids_crc32):
            assert zlib.crc32(ids[start:start + length].tobytes()) == crc
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]] and sequence.length.sum() <= 1024
    assert pack_documents(odd_documents.limit(0), path).count() == 0
