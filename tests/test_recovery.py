"""Jobs after a crash, after new input, and over tables that are folders."""

import os
import shutil

from pyspark.sql import functions as F

from epiflow.operators.ingest import quarantine
from epiflow.operators.reports import location_type_crosstab, type_location_pivot
from epiflow.plans import features, maintenance, streams
from epiflow.sources.store import append_batch


def copied(spark, source, target, *tables):
    """The tables as folders of part files."""
    for name in tables:
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).repartition(3).write.parquet(
            os.path.join(target, f"{name}.parquet"))
    return target


def test_unfinished_batch_is_stored_once(spark, scratch):
    rows = spark.range(5)
    append_batch(rows, f"{scratch}/store", 0)
    os.remove(f"{scratch}/store/batch_id=0/_SUCCESS")
    assert append_batch(rows, f"{scratch}/store", 0)
    assert not append_batch(rows, f"{scratch}/store", 0)
    assert spark.read.parquet(f"{scratch}/store").count() == 5


def test_stream_reads_a_folder_table(spark, sf_small, scratch):
    folder = copied(spark, sf_small, scratch, "event_messages")
    got, want = (streams.load_event_store_typed(spark, d) for d in (folder, sf_small))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want.select(got.columns)).count() == 0


def test_gap_table_follows_the_history(spark, sf_small, scratch):
    folder = copied(spark, sf_small, scratch, "event_history")
    before = features.time_to_next_event(spark, folder).count()
    more = spark.read.parquet(os.path.join(sf_small, "event_history.parquet")).where("event_time is not null").limit(10)
    more.coalesce(1).write.mode("append").parquet(os.path.join(folder, "event_history.parquet"))
    assert features.time_to_next_event(spark, folder).count() == before + 10


def test_only_whole_json_objects_are_accepted(spark):
    # made-up records: valid ones first, then text behind the object, two objects and lists
    good = ['{"EventType": "a"}', ' {"EventType": "a", "EventType": "b"} ', "{}"]
    bad = ['{"a": 1} junk', '{"a": 1}, {"b": 2}', '{"a": 1}] junk [', "[{}]", "{", "", None, "null", '"x"']
    rows = spark.createDataFrame(list(enumerate(good + bad)), "msg_id long, value string")
    assert sorted(r.msg_id for r in quarantine(rows).collect()) == list(range(len(good), len(good + bad)))


def test_risk_vectors_keep_one_hot_slots(spark, sf_small):
    got = features.assembled_risk_vectors(spark, sf_small)
    timed = spark.read.parquet(os.path.join(sf_small, "event_history.parquet")).where("event_time is not null")
    slots = F.slice("features", 1, F.size("features") - 4)
    assert got.count() == timed.count()
    assert got.where(F.exists(slots, lambda x: ~x.isin(0.0, 1.0))).count() == 0


def test_second_backfill_adds_nothing(spark, data_root, scratch):
    folder = shutil.copytree(os.path.join(data_root, "odd"), f"{scratch}/odd")
    assert maintenance.backfill_event_store(spark, folder).count() > 0
    assert maintenance.backfill_event_store(spark, folder).count() == 0


def test_grids_and_pivots_have_no_limit(spark):
    rows = spark.range(10_500).select(
        F.concat(F.lit("place "), F.col("id").cast("string")).alias("location"),
        F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("event_type"))
    assert location_type_crosstab(rows).agg(F.count("*"), F.sum("count")).first()[:] == (21_000, 10_500)
    pivot = type_location_pivot(rows.where("location in ('place 0', 'place 1')")).orderBy("event_type").collect()
    assert [r.asDict() for r in pivot] == [{"event_type": "a", "place 0": 1, "place 1": None},
                                           {"event_type": "b", "place 0": None, "place 1": 1}]
