import os

from pyspark.sql import functions as F

from epiflow.functions import canonical
from epiflow.plans import features


def test_one_hot_positions_follow_the_index_table(spark, data_root):
    d = os.path.join(data_root, "odd")
    idx = {(r["column"], r["value"]): r["index"] for r in features.index_categories(spark, d).collect()}
    sizes = {c: i for (c, v), i in idx.items() if v is None}
    vecs = features.one_hot_vectors(spark, d)
    hist = spark.read.parquet(os.path.join(d, "event_history.parquet")).select(
        "event_id", canonical("event_type").alias("t"), canonical("location").alias("l"),
        canonical("severity").alias("s"))
    rows = vecs.join(hist.dropDuplicates(["event_id"]), "event_id").limit(3000).collect()
    assert rows
    for r in rows:
        for col, vec, val in (("event_type", "type_vec", "t"), ("location", "location_vec", "l"),
                              ("severity", "severity_vec", "s")):
            v = r[vec]
            assert len(v) == sizes[col] and sum(v) <= 1.0
            if r[val] is None:
                assert sum(v) == 0.0
            else:
                assert v[idx[(col, r[val])]] == 1.0


def test_dummy_columns_one_per_value(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    out = features.dummy_columns(spark, d)
    types = [c for c in out.columns if c.startswith("event_type_")]
    row = out.select(*[F.sum(F.col(f"`{c}`")).alias(c) for c in types]).collect()[0]
    assert all(row[c] > 0 for c in types)
    hist = spark.read.parquet(os.path.join(d, "event_history.parquet"))
    assert out.count() == hist.count()
