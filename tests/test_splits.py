import math
import os
from epiflow.plans import evaluation


def test_the_history_splits_alike_in_one_and_in_many_partitions(spark, data_root, scratch):
    history = spark.read.parquet(os.path.join(data_root, "odd", "event_history.parquet"))
    for n in (1, 8):
        history.repartition(n).write.parquet(os.path.join(scratch, str(n), "event_history.parquet"))
    for job in (evaluation.train_test_split, evaluation.train_val_test_split):
        one, many = (job(spark, os.path.join(scratch, n)) for n in ("1", "8"))
        assert one.count() == history.count() and one.exceptAll(many).count() == 0
