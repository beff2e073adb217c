"""Quality classifier by co-training on two views of a document.

One logistic regression sees the text (letter runs and writing style), the
other what is known about the page (source, language, length and layout). In
each round both score all unlabelled documents and hand those they are sure of
to the other as training rows. In the end a third regression on labelled rows
that neither has seen turns the two scores into one calibrated probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.common import stored, table, unit_hash
from epiflow.llm.text_features import gram_profile, writing_style

PROFILE_SIZE = 64
SOURCE_BUCKETS, LANGUAGE_BUCKETS = 32, 8
ROUNDS = 2
# A view hands on documents that it gives at least this chance of either class.
CONFIDENT = 0.98
# Labelled rows used for training; larger label tables are sampled down to it.
MOST_LABELLED = 50_000
CALIBRATION_PART = 0.25
# Documents with a smaller chance of being good are rejected.
LEAST_QUALITY = 0.4


def _one_hot(value: str | None, size: int) -> list[float]:
    spot = [0.0] * size
    spot[zlib.crc32((value or "").encode("utf-8")) % size] = 1.0
    return spot


def _described(texts: pd.Series, sources: pd.Series, langs: pd.Series) -> pd.DataFrame:
    """Both views of each document."""
    text_view, page_view = [], []
    for text, source, lang in zip(texts, sources, langs):
        text = text or ""
        text_view.append([*gram_profile(text, PROFILE_SIZE), *writing_style(text)])
        lines = text.count("\n") + 1
        page_view.append([*_one_hot(source, SOURCE_BUCKETS), *_one_hot(lang, LANGUAGE_BUCKETS),
                          np.log1p(len(text)), np.log1p(lines), np.log1p(len(text) / lines)])
    return pd.DataFrame({"text_view": text_view, "page_view": page_view})


def _with_views(documents: DataFrame, *keep: Column) -> DataFrame:
    """The columns ``keep`` of each document beside its two views."""
    # evaluated once for each row, wherever the views are used
    views = F.pandas_udf(_described, "text_view array<float>, page_view array<float>").asNondeterministic()
    return documents.select(*keep, views("text", "source", "lang").alias("_views")).select("*", "_views.*").drop("_views")


def _fit(view: str, labelled: DataFrame, handed: DataFrame | None) -> LogisticRegressionModel:
    """Fit on one view; all handed rows together weigh as much as the labelled ones."""
    columns = [array_to_vector(view).alias(view), "label"]
    rows = labelled.select(*columns, F.lit(1.0).alias("weight"))
    if handed is not None:
        share = labelled.count() / max(handed.count(), 1)
        rows = rows.union(handed.select(*columns, F.lit(min(share, 1.0)).alias("weight")))
    return LogisticRegression(featuresCol=view, weightCol="weight", regParam=1e-3, maxIter=40,
                              rawPredictionCol=f"{view}_raw", probabilityCol=f"{view}_probability",
                              predictionCol=f"{view}_prediction").fit(rows)


def _scored(rows: DataFrame, models: dict[str, LogisticRegressionModel]) -> DataFrame:
    """Add each view's log-odds and probability of the good class."""
    for view, model in models.items():
        vectors = rows.withColumn(view, array_to_vector(view))
        rows = (model.transform(vectors).withColumn(view, vector_to_array(view))
                .withColumn(f"{view}_odds", vector_to_array(f"{view}_raw")[1])
                .withColumn(f"{view}_score", vector_to_array(f"{view}_probability")[1])
                .drop(f"{view}_raw", f"{view}_probability", f"{view}_prediction"))
    return rows


def _learn(views: DataFrame, labels: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit the classifiers; returns what adds ``text_score``, ``page_score``, ``quality`` and ``kept`` to views."""
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    chosen = unit_hash(F.lit("label"), F.col("doc_id")) < MOST_LABELLED / max(known.count(), 1)
    labelled = stored(views.join(known.where(chosen), "doc_id"), "labelled_views")
    for_calibration = unit_hash(F.lit("calibration"), F.col("doc_id")) < CALIBRATION_PART
    training, calibration = labelled.where(~for_calibration), labelled.where(for_calibration)
    if min(rows.select("label").distinct().count() for rows in (training, calibration)) < 2:
        none = F.lit(None).cast("double")
        return lambda rows: rows.withColumns({"text_score": none, "page_score": none, "quality": none, "kept": F.lit(True)})

    models = {view: _fit(view, training, None) for view in ("text_view", "page_view")}
    unlabelled = views.join(known.select("doc_id"), "doc_id", "left_anti")
    for _ in range(ROUNDS):
        scored = stored(_scored(unlabelled, models), "unlabelled_scores")
        models = {view: _fit(view, training, scored.where(
            F.greatest(F.col(f"{other}_score"), 1 - F.col(f"{other}_score")) >= CONFIDENT).withColumn(
                "label", F.round(f"{other}_score"))) for view, other in (("text_view", "page_view"), ("page_view", "text_view"))}

    both = VectorAssembler(inputCols=["text_view_odds", "page_view_odds"], outputCol="odds")
    combine = LogisticRegression(featuresCol="odds", maxIter=50).fit(both.transform(_scored(calibration, models)))

    def judge(rows: DataFrame) -> DataFrame:
        judged = combine.transform(both.transform(_scored(rows, models))).withColumn("quality", vector_to_array("probability")[1])
        return (judged.withColumn("kept", F.col("quality") >= LEAST_QUALITY)
                .withColumnsRenamed({"text_view_score": "text_score", "page_view_score": "page_score"}))
    return judge


def _stored_views(documents: DataFrame) -> DataFrame:
    return stored(_with_views(documents, F.col("doc_id")), "quality_views")


def classify_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents ``(doc_id, text, source, lang)`` from labels ``(doc_id, quality)``.

    Returns ``(doc_id, text_score, page_score, quality, kept)`` per row:
    ``quality`` is the calibrated chance that the document is good and ``kept``
    tells whether it reaches ``LEAST_QUALITY``. Null texts count as empty, null
    sources and languages as a value of their own; labels that are null or have
    no document are ignored. Unless both classes occur among the labels, all
    scores are null and every document is kept. Repeated rows get equal scores.
    Other columns are ignored; an empty table gives no rows.
    """
    views = _stored_views(documents)
    return _learn(views, labels)(views).select("doc_id", "text_score", "page_score", "quality", "kept")


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that :func:`classify_quality` keeps, with every column.

    Each row is judged where it is read, so texts are not shuffled.
    """
    judge = _learn(_stored_views(documents), labels)
    return judge(_with_views(documents, F.struct("*").alias("document"))).where("kept").select("document.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    return classify_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
