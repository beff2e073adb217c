"""Model evaluation over scored hold-out events, and random splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.operators import metrics, splits
from epiflow.plans.common import table


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rows with the label of their event; unlabelled rows left out.

    History repeats an event id only as identical copies, so one label per
    id is kept before the join (both sides then share the event_id
    partitioning and the join adds no further shuffle of the labels).
    """
    labels = (table(spark, data_dir, "event_history")
              .where(F.col("is_anomaly").isNotNull())
              .select("event_id", F.col("is_anomaly").alias("label"))
              .dropDuplicates(["event_id"]))
    scores = table(spark, data_dir, "event_scores")
    return scores.join(labels, "event_id")


def auc_accuracy_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area (ties half) and accuracy of each model version on its labelled events."""
    ls = labelled_scores(spark, data_dir)
    correct = {"n_correct": F.col("prediction") == F.col("label")}
    auc = metrics.auc_by(ls, ["model_version"], "score", "label", extra=correct)
    return auc.select("model_version", "n", "auc",
                      (F.col("n_correct") / F.col("n")).alias("accuracy"))


_LABELLED_SQL = """
WITH lab AS (SELECT DISTINCT event_id, is_anomaly AS label FROM event_history WHERE is_anomaly IS NOT NULL),
     ls AS (SELECT s.*, lab.label FROM event_scores s JOIN lab USING (event_id))
"""
AUC_ACCURACY_BY_VERSION_SQL = _LABELLED_SQL + """
, pairs AS (
  SELECT p.model_version, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS credit
  FROM ls p JOIN ls n ON p.model_version = n.model_version AND p.label = 1 AND n.label <> 1
  GROUP BY 1)
SELECT model_version, count(*) AS n,
       (SELECT credit FROM pairs WHERE pairs.model_version = ls.model_version)
         / nullif(count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label <> 1), 0) AS auc,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ls GROUP BY model_version
"""


def classification_report_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1 and rates of the anomaly class per version."""
    return metrics.confusion_by(labelled_scores(spark, data_dir), ["model_version"],
                                "prediction", "label")


CLASSIFICATION_REPORT_BY_VERSION_SQL = _LABELLED_SQL + """
, c AS (SELECT model_version, count(*) AS n, count(*) FILTER (WHERE label = 1) AS positives,
               count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
               count(*) FILTER (WHERE prediction = 1 AND label <> 1) AS fp,
               count(*) FILTER (WHERE prediction <> 1 AND label = 1) AS fn,
               count(*) FILTER (WHERE prediction <> 1 AND label <> 1) AS tn
        FROM ls GROUP BY 1)
SELECT model_version, n, positives, tp, fp, fn, tn,
       (tp + tn) / nullif(n, 0) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
       tp / nullif(tp + fn, 0) AS recall, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
       tp / nullif(positives, 0) AS tp_rate, fn / nullif(positives, 0) AS fn_rate
FROM c
"""


def error_metrics_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE and R squared of each version's hard predictions."""
    return metrics.error_metrics_by(labelled_scores(spark, data_dir), ["model_version"],
                                    "prediction", "label")


ERROR_METRICS_BY_VERSION_SQL = _LABELLED_SQL + """
SELECT model_version, count(*) AS n, avg(abs(prediction - label)) AS mae,
       avg((prediction - label) ^ 2) AS mse,
       CASE WHEN var_pop(label) > 0 THEN 1 - sum((prediction - label) ^ 2) / (var_pop(label) * count(*)) END AS r2
FROM ls GROUP BY 1
"""


def promotion_decision(spark: SparkSession, data_dir: str, current: str = "v1") -> DataFrame:
    """Would each candidate replace the current version on shared events?"""
    ls = labelled_scores(spark, data_dir)
    cur = ls.where(F.col("model_version") == current).select(
        "event_id", F.col("score").alias("cur_score"), F.col("prediction").alias("cur_pred"))
    cand = ls.where(F.col("model_version") != current).select(
        F.col("model_version").alias("candidate_version"), "event_id", "label",
        F.col("score").alias("cand_score"), F.col("prediction").alias("cand_pred"))
    both = cand.join(cur, "event_id")
    g = ["candidate_version"]
    cur_auc = metrics.auc_by(both, g, "cur_score", "label",
                             extra={"cur_ok": F.col("cur_pred") == F.col("label")}).select(
        *g, "n", F.col("auc").alias("current_auc"),
        (F.col("cur_ok") / F.col("n")).alias("current_accuracy"))
    cand_auc = metrics.auc_by(both, g, "cand_score", "label",
                              extra={"cand_ok": F.col("cand_pred") == F.col("label")}).select(
        *g, F.col("auc").alias("candidate_auc"),
        (F.col("cand_ok") / F.col("n")).alias("candidate_accuracy"))
    out = cur_auc.join(cand_auc, g)
    promote = F.coalesce((F.col("candidate_auc") > F.col("current_auc"))
                         & (F.col("candidate_accuracy") > F.col("current_accuracy")), F.lit(False))
    return out.select("candidate_version", "n", "current_auc", "candidate_auc",
                      "current_accuracy", "candidate_accuracy", promote.alias("promote"))


PROMOTION_DECISION_SQL = _LABELLED_SQL + """
, b AS (SELECT c.model_version AS candidate_version, c.event_id, c.label,
               v.score AS cur_score, v.prediction AS cur_pred, c.score AS cand_score, c.prediction AS cand_pred
        FROM ls c JOIN ls v ON v.event_id = c.event_id AND v.model_version = 'v1'
        WHERE c.model_version <> 'v1'),
  pc AS (SELECT p.candidate_version,
                sum(CASE WHEN p.cur_score > n.cur_score THEN 1.0 WHEN p.cur_score = n.cur_score THEN 0.5 ELSE 0 END) AS cur_credit,
                sum(CASE WHEN p.cand_score > n.cand_score THEN 1.0 WHEN p.cand_score = n.cand_score THEN 0.5 ELSE 0 END) AS cand_credit
         FROM b p JOIN b n ON p.candidate_version = n.candidate_version AND p.label = 1 AND n.label <> 1
         GROUP BY 1),
  s AS (SELECT candidate_version, count(*) AS n,
               count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label <> 1) AS pairs,
               avg(CASE WHEN cur_pred = label THEN 1.0 ELSE 0.0 END) AS current_accuracy,
               avg(CASE WHEN cand_pred = label THEN 1.0 ELSE 0.0 END) AS candidate_accuracy
        FROM b GROUP BY 1)
SELECT s.candidate_version, n, cur_credit / nullif(pairs, 0) AS current_auc,
       cand_credit / nullif(pairs, 0) AS candidate_auc, current_accuracy, candidate_accuracy,
       coalesce(cand_credit / nullif(pairs, 0) > cur_credit / nullif(pairs, 0)
                AND candidate_accuracy > current_accuracy, false) AS promote
FROM s LEFT JOIN pc USING (candidate_version)
"""


def flag_by_percentile(spark: SparkSession, data_dir: str, q: float = 0.95) -> DataFrame:
    """Scores strictly above their version's exact interpolated q-th percentile."""
    s = table(spark, data_dir, "event_scores")
    return metrics.flag_by_threshold(s, ["model_version"], "score", q).select(
        "score_id", "model_version", "score", "threshold", "flagged")


FLAG_BY_PERCENTILE_SQL = """
SELECT score_id, model_version, score, t AS threshold, score > t AS flagged
FROM event_scores JOIN (SELECT model_version, quantile_cont(score, 0.95) AS t FROM event_scores GROUP BY 1)
USING (model_version)
"""


def approx_percentile_flags(spark: SparkSession, data_dir: str, q: float = 0.95) -> DataFrame:
    """Scores above their version's approximate q-th percentile (bounded state)."""
    s = table(spark, data_dir, "event_scores")
    return metrics.flag_by_threshold(s, ["model_version"], "score", q, approximate=True).select(
        "score_id", "model_version", "score", "threshold", "flagged")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history row's random part, train (80%) or test (20%), seed 42."""
    h = table(spark, data_dir, "event_history")
    return splits.assign_parts(h, (0.8, 0.2), ("train", "test"), seed=42).select("event_id", "part")


def train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history row's random part, train 75%, val 15% or test 10%, seed 530."""
    h = table(spark, data_dir, "event_history")
    return splits.assign_parts(h, (0.75, 0.15, 0.10), ("train", "val", "test"),
                               seed=530).select("event_id", "part")


def sample_events(spark: SparkSession, data_dir: str, fraction: float = 1.0,
                  seed: int = 42) -> DataFrame:
    """A Bernoulli sample of the history rows (every row at fraction 1.0)."""
    return splits.sample_events(table(spark, data_dir, "event_history"), fraction, seed)
