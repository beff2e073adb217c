"""Classification and regression metrics as aggregates.

AUC is the Mann-Whitney statistic with ties counted one half:
``sum over positives of (#negatives scored lower + 0.5 * #negatives tied)``
divided by ``P * N``. Scores are first reduced to one row per distinct
score and group (a partial aggregate before the shuffle). The running
count of negatives is then a window over those score levels, cut into
score ranges so that no single task holds all levels of a group: within a
range the window runs locally, and the negatives of all lower ranges come
from a small per-range summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def auc_by(df: DataFrame, group: list[str], score: str, label: str,
           n_ranges: int = 64, extra: dict[str, Column] | None = None) -> DataFrame:
    """Exact ROC area per group (ties half); null if a class is empty.

    Returns ``group + [n, n_pos, n_neg, auc]`` plus one summed column per
    ``extra`` count (e.g. correct predictions), computed in the same pass.
    The per-score levels are the only table derived from the raw rows;
    they are written once to the checkpoint folder, so the raw rows are
    scanned once however many steps read the levels. A level's range is
    the number of cut points below it; ties stay in one range.
    """
    from epiflow.session import work_root

    extra = extra or {}
    if not group:
        res = auc_by(df.withColumn("__all", F.lit(0)), ["__all"], score, label, n_ranges, extra)
        return res.drop("__all")
    work_root(df.sparkSession)
    levels = (df.where(_c(score).isNotNull() & _c(label).isNotNull())
              .groupBy(*group, _c(score).alias("s"))
              .agg(F.count_if(_c(label) == 1).alias("pos"),
                   F.count_if(_c(label) != 1).alias("neg"),
                   *[F.count_if(cond).alias(name) for name, cond in extra.items()])
              .checkpoint(eager=True))
    # score ranges holding about equally many distinct scores: cut points are
    # approximate quantiles of each group's levels, so no range (one window
    # partition) collects most of a group's levels, however scores cluster
    probs = [i / n_ranges for i in range(1, n_ranges)]
    cuts = levels.groupBy(*group).agg(F.percentile_approx(
        "s", F.array(*[F.lit(p) for p in probs]), F.lit(10000)).alias("cuts"))
    ranged = levels.join(cuts, group).withColumn(
        "r", F.size(F.filter("cuts", lambda c: c < F.col("s"))).cast("int")).drop("cuts")
    per_range = ranged.groupBy(*group, "r").agg(F.sum("neg").alias("rneg"))
    w_r = Window.partitionBy(*group).orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    below_range = per_range.withColumn("neg_before", F.coalesce(F.sum("rneg").over(w_r), F.lit(0)))
    w_s = Window.partitionBy(*group, "r").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.withColumn("neg_in", F.coalesce(F.sum("neg").over(w_s), F.lit(0)))
    full = inside.join(below_range.select(*group, "r", "neg_before"), [*group, "r"])
    credit = F.col("pos") * (F.col("neg_before") + F.col("neg_in") + 0.5 * F.col("neg"))
    res = full.groupBy(*group).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                                   F.sum(credit).alias("credit"),
                                   *[F.sum(name).alias(name) for name in extra])
    return res.select(*group, (F.col("n_pos") + F.col("n_neg")).alias("n"), "n_pos", "n_neg",
                      F.try_divide(F.col("credit"), F.col("n_pos").cast("double") * F.col("n_neg")).alias("auc"),
                      *extra.keys())


def confusion_by(df: DataFrame, group: list[str], prediction: str, label: str) -> DataFrame:
    """Counts and rates of the positive class per group.

    ``positives`` counts label 1; every ratio with a zero denominator is null.
    """
    p = _c(prediction) == 1
    y = _c(label) == 1
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y).cast("bigint").alias("positives"),
        F.count_if(p & y).cast("bigint").alias("tp"),
        F.count_if(p & ~y).cast("bigint").alias("fp"),
        F.count_if(~p & y).cast("bigint").alias("fn"),
        F.count_if(~p & ~y).cast("bigint").alias("tn"))

    def d(a, b):
        return F.try_divide(a.cast("double"), b.cast("double"))

    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return agg.select(
        *group, "n", "positives", "tp", "fp", "fn", "tn",
        d(tp + tn, F.col("n")).alias("accuracy"),
        d(tp, tp + fp).alias("precision"),
        d(tp, tp + fn).alias("recall"),
        d(2 * tp, 2 * tp + fp + fn).alias("f1"),
        d(tp, F.col("positives")).alias("tp_rate"),
        d(fn, F.col("positives")).alias("fn_rate"))


def error_metrics_by(df: DataFrame, group: list[str], prediction: str, label: str) -> DataFrame:
    """MAE, MSE and R^2 of predictions; R^2 is null when labels are constant."""
    e = _c(prediction).cast("double") - _c(label).cast("double")
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.sum(e * e).alias("sse"),
        F.var_pop(_c(label).cast("double")).alias("vl"))
    sst = F.col("vl") * F.col("n")
    return agg.select(*group, "n", "mae", "mse",
                      F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"))


def flag_by_threshold(df: DataFrame, group: list[str], score: str, q: float = 0.95,
                      approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Flag scores strictly above their group's q-th percentile.

    Exact: linear interpolation at position (n - 1) q, found by
    :func:`epiflow.operators.quantiles.exact_percentile_by` without holding
    a group's values in one task. Approximate: a Greenwald-Khanna sketch
    whose answer is one of the scores, with rank error about
    n / ``accuracy``, in a single aggregate with bounded state.
    """
    from epiflow.operators.quantiles import exact_percentile_by

    if not group:
        out = flag_by_threshold(df.withColumn("__all", F.lit(0)), ["__all"], score, q,
                                approximate, accuracy)
        return out.drop("__all")
    if approximate:
        thresholds = df.groupBy(*group).agg(
            F.percentile_approx(_c(score), F.lit(q), F.lit(accuracy)).cast("double").alias("threshold"))
    else:
        thresholds = exact_percentile_by(df, group, score, q).withColumnRenamed("value", "threshold")
    # null-safe: a null group key is a group of its own
    cond = [df[g].eqNullSafe(thresholds[g]) for g in group]
    out = df.join(thresholds, cond, "left").drop(*[thresholds[g] for g in group])
    return out.withColumn("flagged", F.coalesce(_c(score) > F.col("threshold"), F.lit(False)))
