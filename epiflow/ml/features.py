"""Feature engineering shared by the risk and anomaly models.

All features are column expressions or MLlib stages, so fitting and
scoring stay in the JVM and scale with the data. Category features use
canonical text; unseen and null categories get the extra ``keep`` slot of
the indexer, so a fitted model scores any record.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.feature import (
    MinMaxScaler, OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.functions import canonical, days_until, epoch_seconds

CATEGORIES = ("event_type", "location", "severity")
# Layout of the risk model's input columns; models saved under one layout
# are only scored with the same layout.
FEATURE_LAYOUT = "risk-1"
TIME_FEATURES = ("hour", "day_of_week", "month", "days_since_event")
AS_OF = "2026-01-01"
# Boosted trees save the errors left so far after every so many trees. Errors that drop out of memory are computed
# again from the last saved ones, which reads the rows once for each tree since then.
SAVED_TREES = 2


def risk_features(df: DataFrame, as_of: str = AS_OF, time_col: str = "event_time") -> DataFrame:
    """Add days_since_event, hour, day_of_week, month and event_epoch."""
    t = F.col(time_col)
    return df.withColumns({
        "days_since_event": days_until(t, as_of),
        "hour": F.hour(t).cast("int"),
        "day_of_week": F.dayofweek(t).cast("int"),
        "month": F.month(t).cast("int"),
        "event_epoch": epoch_seconds(t),
    })


# MLlib names one-hot slots after the values and rejects an empty name, so
# the canonical empty string is indexed under this stand-in.
EMPTY_CATEGORY = "(empty)"


def model_category(c) -> F.Column:
    """Canonical text for model features; '' becomes :data:`EMPTY_CATEGORY`."""
    k = canonical(c)
    return F.when(k == "", F.lit(EMPTY_CATEGORY)).otherwise(k)


def with_canonical(df: DataFrame, cols=CATEGORIES) -> DataFrame:
    """Add ``<col>_c``, the model category of each column."""
    return df.withColumns({f"{c}_c": model_category(c) for c in cols})


def indexers(cols=CATEGORIES, handle_invalid: str = "keep") -> list:
    """Frequency-ordered indexes of the canonical columns (ties by value)."""
    return [StringIndexer(inputCol=f"{c}_c", outputCol=f"{c}_idx",
                          handleInvalid=handle_invalid, stringOrderType="frequencyDesc")
            for c in cols]


def one_hot(cols=CATEGORIES) -> OneHotEncoder:
    """One-hot vectors; the last (null-and-unseen) slot is dropped."""
    return OneHotEncoder(inputCols=[f"{c}_idx" for c in cols],
                         outputCols=[f"{c}_vec" for c in cols], dropLast=True)


def as_plain_numbers(cols) -> Transformer:
    """Strip category metadata so trees split the indexes as ordered numbers."""
    exprs = ", ".join(f"{c} + 0.0 AS {c}_num" for c in cols)
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def risk_stages(scaler: str | None = "standard", handle_invalid: str = "keep", times=TIME_FEATURES) -> list:
    """Three indexers, three encoders, the assembler and the scaler of the
    risk model; with the classifier the caller appends, nine stages."""
    encs = [OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", dropLast=True)
            for c in CATEGORIES]
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORIES] + list(times),
        outputCol="raw_features" if scaler else "features")
    stages = indexers(handle_invalid=handle_invalid) + encs + [assembler]
    if scaler == "standard":
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features",
                                     withMean=True, withStd=True))
    elif scaler == "minmax":
        stages.append(MinMaxScaler(inputCol="raw_features", outputCol="features"))
    return stages


def risk_training_rows(history: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Labelled, timed history with risk features and canonical categories."""
    rows = history.where(F.col("is_anomaly").isNotNull() & F.col("event_time").isNotNull())
    return with_canonical(risk_features(rows, as_of)).withColumn(
        "label", F.col("is_anomaly").cast("double"))


def risk_scoring_rows(events: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Events to score: risk features and canonical categories, no label."""
    return with_canonical(risk_features(events, as_of))


def risk_pipeline(scaler: str | None = "standard", model: str = "gbt",
                  handle_invalid: str = "keep", **params):
    """The risk model as one MLlib pipeline: three indexers, three encoders,
    the assembler, the scaler and a boosted-tree (20 iterations, step 0.1)
    or 100-tree forest classifier -- nine stages."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

    if model == "gbt":
        clf = GBTClassifier(labelCol="label", seed=42, checkpointInterval=SAVED_TREES,
                            **{"maxIter": 20, "stepSize": 0.1, **params})
    else:
        clf = RandomForestClassifier(labelCol="label", seed=42, **{"numTrees": 100, **params})
    return Pipeline(stages=risk_stages(scaler, handle_invalid) + [clf])
