"""Model accuracy in service, from outcomes that arrive days after the predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.sources.store import append_batch
from epiflow.streaming.common import append_to_folder, start


def count_predictions(predictions: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None):
    """Append, for each micro-batch, the predictions ``(model_version, scored_at)`` per version and date."""
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("model_version", F.to_date("scored_at").alias("date")).agg(F.count(F.lit(1)).alias("n_scored"))
        append_batch(counts, out_path, batch_id)
    return start(predictions.select("model_version", "scored_at").writeStream.foreachBatch(write)
                 .option("checkpointLocation", checkpoint), trigger)


def match_outcomes(predictions: DataFrame, outcomes: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None,
                   longest_delay: str = "6 days", disorder: str = "1 hour"):
    """Join the predictions with the outcomes that arrive up to ``longest_delay`` after them.

    ``predictions`` holds ``(event_id, model_version, prediction, scored_at)``,
    ``outcomes`` one ``(event_id, is_anomaly, arrived_at)`` per event. Each
    stream is in the order of its own time, up to ``disorder``. Either may be
    ahead: a row is kept until the other stream has passed the time when its
    partner can still come, and is then forgotten. Matches are appended as
    ``(model_version, date, prediction, is_anomaly)``.
    """
    scored = predictions.select("event_id", "model_version", "prediction", "scored_at").withWatermark("scored_at", disorder).alias("p")
    known = outcomes.select("event_id", "is_anomaly", "arrived_at").withWatermark("arrived_at", disorder).alias("o")
    matched = scored.join(known, F.expr("p.event_id = o.event_id AND o.arrived_at >= p.scored_at "
                                        f"AND o.arrived_at <= p.scored_at + INTERVAL {longest_delay}"))
    rows = matched.select("model_version", F.to_date("scored_at").alias("date"), "prediction", "is_anomaly")
    return append_to_folder(rows, out_path, checkpoint, trigger)


def service_accuracy(counts: DataFrame, matches: DataFrame) -> DataFrame:
    """Per model version and date of scoring: predictions, known outcomes, correct ones, missed anomalies and accuracy.

    Takes what :func:`count_predictions` and :func:`match_outcomes` have written
    so far. ``accuracy`` is null while no outcome is known.
    """
    right = F.col("prediction") == F.col("is_anomaly")
    labelled = matches.groupBy("model_version", "date").agg(
        F.count(F.lit(1)).alias("n_labelled"), F.count_if(right).alias("n_correct"),
        F.count_if((F.col("is_anomaly") == 1) & (F.col("prediction") != 1)).alias("n_missed"))
    scored = counts.groupBy("model_version", "date").agg(F.sum("n_scored").alias("n_scored"))
    return (scored.join(labelled, ["model_version", "date"], "left").na.fill(0, ["n_labelled", "n_correct", "n_missed"])
            .withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_labelled"))))
