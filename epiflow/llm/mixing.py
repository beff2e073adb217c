"""Sample documents so that sources, languages and topics reach target shares.

Topics are clusters of the documents' letter-run profiles, taken relative to
the mean profile of their language, so that they do not repeat the languages.
Iterative proportional fitting rakes the token weights of all combinations of
source, language and topic until each of the three has its target shares. A
document's chance of being sampled is its combination's weight per token. Rare
combinations are taken whole where needed to sample enough of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiflow.llm.common import stored, table, unit_hash
from epiflow.llm.text_features import gram_profile

TOPICS = 8
# Tokens are counted by bytes, which also holds for scripts without spaces.
BYTES_PER_TOKEN = 4
PROFILE_SIZE = 64
# Exponents on the observed shares; below 1 they lift what is rare.
TEMPERATURES = {"source": 0.7, "lang": 0.9, "topic": 0.95}
# The part of the corpus's tokens that is sampled at least.
LEAST_SHARE = 0.5
# Raking ends when no share is off its target by more than this part of it.
TOLERANCE = 1e-4
# Without it, raking ends when so many sweeps in a row bring the shares no closer.
IDLE_SWEEPS = 20


def _profiles(texts: pd.Series) -> pd.DataFrame:
    whole = [text or "" for text in texts]
    return pd.DataFrame({"tokens": [len(text.encode("utf-8")) // BYTES_PER_TOKEN + 1 for text in whole],
                         "profile": [gram_profile(text, PROFILE_SIZE) for text in whole]})


def _profiled(documents: DataFrame, keep: Column) -> DataFrame:
    """``keep`` beside the source, language, tokens and profile of each document."""
    # evaluated once for each row, wherever tokens and profile are used
    profiles = F.pandas_udf(_profiles, "tokens long, profile array<double>").asNondeterministic()
    return (documents.select(keep, *(F.coalesce(c, F.lit("unknown")).alias(c) for c in ("source", "lang")), profiles("text").alias("_text"))
            .select("*", "_text.*").drop("_text"))


def learn_topics(profiled: DataFrame, topics: int = TOPICS) -> Callable[[DataFrame], DataFrame]:
    """Cluster the profiles; returns what replaces the profile of such rows by their ``topic``."""
    means = stored(profiled.groupBy("lang").agg(vector_to_array(
        Summarizer.mean(array_to_vector("profile"))).alias("mean")), "language_means")

    def centred(rows: DataFrame) -> DataFrame:
        off = F.zip_with("profile", "mean", lambda p, m: p - m)
        return rows.join(means, "lang").withColumn("features", array_to_vector(off)).drop("profile", "mean")
    if profiled.isEmpty():
        return lambda rows: centred(rows).drop("features").withColumn("topic", F.lit(0))
    model = KMeans(k=topics, initMode="random", maxIter=10, seed=5, predictionCol="topic", solver="row").fit(centred(profiled))
    return lambda rows: model.transform(centred(rows)).drop("features")


def tempered_targets(cells: DataFrame, dimensions: dict[str, float]) -> dict[str, DataFrame]:
    """Target shares ``(<dimension>, target)``: observed token shares to a power, summing to one."""
    targets = {}
    for name, exponent in dimensions.items():
        raised = cells.groupBy(name).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("raised"))
        targets[name] = raised.select(name, (F.col("raised") / F.sum("raised").over(Window.partitionBy())).alias("target"))
    return targets


def _balanced(tokens: np.ndarray, dimensions: list[tuple[np.ndarray, np.ndarray]], most: np.ndarray) -> np.ndarray:
    """Weights that sum to one, meet the targets and do not exceed ``most``.

    A dimension is the number of each combination's value and the target of
    each value. Combinations at their limit are held there while the others of
    their value are scaled; a value with all of them at the limit leaves what
    it lacks to the other values.
    """
    weight = tokens / tokens.sum()
    closest, idle = np.inf, 0
    while idle < IDLE_SWEEPS:
        off = 0.0
        for value, target in dimensions:
            full = weight >= most
            held = np.bincount(value, np.where(full, most, 0), len(target))
            free = np.bincount(value, np.where(full, 0, weight), len(target))
            able = free > 0
            if not able.any():
                break
            want = target * (1 - held[~able].sum()) / target[able].sum()
            # a value that is over its target already keeps a small chance for the rest
            factor = np.where(able, np.maximum(want - held, want / 100) / np.where(able, free, 1), 1)
            weight = weight * factor[value]
            off = max(off, np.abs(factor - 1).max())
        if off <= TOLERANCE:
            break
        closest, idle = (off, 0) if off < 0.999 * closest else (closest, idle + 1)
    full = weight >= most
    while not full.all() and (left := 1 - most[full].sum()) > 0:
        weight = np.where(full, most, weight * left / weight[~full].sum())
        if not (over := ~full & (weight > most)).any():
            break
        full |= over
    return np.minimum(weight, most)


def _raked(names: list[str], least_share: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        tokens = cells["tokens"].to_numpy(dtype=float)
        observed = tokens / tokens.sum()
        dimensions = []
        for name in names:
            _, first, value = np.unique(cells[name].to_numpy(), return_index=True, return_inverse=True)
            dimensions.append((value, cells[f"{name}_target"].to_numpy()[first]))
        weight = _balanced(tokens, dimensions, np.full(len(tokens), np.inf))
        share = (observed / weight).min()
        if share < least_share:
            share = least_share
            weight = _balanced(tokens, dimensions, observed / share)
        rate = weight * share / observed
        return cells[[*names, "tokens"]].assign(weight=weight, probability=np.where(rate > 1 - 1e-12, 1, rate))
    return fit


def rake(cells: DataFrame, targets: dict[str, DataFrame], least_share: float = 0.0) -> DataFrame:
    """Add ``weight``, which sums to one and gives each dimension its target shares, and ``probability``.

    ``cells`` holds one row per combination of the dimensions with its
    ``tokens``; all of them are fitted in one task. Each sweep scales the
    weights to the targets of one dimension after the other. Targets that
    contradict each other end when sweeps bring them no closer, with the
    dimension raked last on target.

    Sampling by ``probability`` gives tokens in proportion to the weights. If
    the targets allow less than ``least_share`` of all tokens, the combinations
    that run out are taken whole and the others make up for them.
    """
    for name, target in targets.items():
        cells = cells.join(target.withColumnRenamed("target", f"{name}_target"), name)
    kinds = dict(cells.dtypes)
    schema = ", ".join(f"`{name}` {kinds[name]}" for name in [*targets, "tokens"])
    return cells.groupBy().applyInPandas(_raked(list(targets), least_share), f"{schema}, weight double, probability double")


def _learn_mixture(documents: DataFrame, dimensions: dict[str, float], seed: int,
                   least_share: float) -> tuple[DataFrame, Callable[[DataFrame, Column], DataFrame]]:
    """The profiled documents, and what adds ``topic``, ``probability`` and ``sampled`` to such rows, given their ids."""
    profiled = stored(_profiled(documents, F.col("doc_id")), "profiles")
    with_topics = learn_topics(profiled)
    cells = stored(with_topics(profiled).groupBy(*dimensions).agg(F.sum("tokens").alias("tokens")), "mixture_cells")
    raked = rake(cells, tempered_targets(cells, dimensions), least_share)
    chances = stored(raked.select(*dimensions, "probability"), "chances")

    def decide(rows: DataFrame, doc_id: Column) -> DataFrame:
        return with_topics(rows).join(chances, list(dimensions)).withColumn(
            "sampled", unit_hash(F.lit(seed), doc_id) < F.col("probability"))
    return profiled, decide


def sample_mixture(documents: DataFrame, dimensions: dict[str, float] = TEMPERATURES, seed: int = 0,
                   least_share: float = LEAST_SHARE) -> DataFrame:
    """Decide for documents ``(doc_id, text, source, lang)`` which to sample.

    Returns ``(doc_id, source, lang, topic, tokens, probability, sampled)`` per
    row. Probabilities are as large as the targets allow: the combination that
    must grow most is taken whole. If that samples less than ``least_share`` of
    the tokens, more combinations are taken whole until it is reached, and the
    shares come as close to their targets as that permits. The decision depends on ``doc_id`` and the
    seed, so repeated rows share it. Null texts count as one token. Other
    columns are ignored; an empty table gives no rows.
    """
    profiled, decide = _learn_mixture(documents, dimensions, seed, least_share)
    return decide(profiled, F.col("doc_id")).select("doc_id", "source", "lang", "topic", "tokens", "probability", "sampled")


def keep_sampled(documents: DataFrame, dimensions: dict[str, float] = TEMPERATURES, seed: int = 0,
                 least_share: float = LEAST_SHARE) -> DataFrame:
    """The documents that :func:`sample_mixture` samples, with every column.

    Each row is decided where it is read, so texts are not shuffled.
    """
    _, decide = _learn_mixture(documents, dimensions, seed, least_share)
    rows = _profiled(documents, F.struct("*").alias("document"))
    return decide(rows, F.col("document.doc_id")).where("sampled").select("document.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling decision for every document."""
    return sample_mixture(table(spark, data_dir, "documents"))
