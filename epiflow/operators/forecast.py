"""Weekly forecasts of anomalies for all locations at once.

A forecast is a location's share of all anomalies times their total. Shares and
totals are smoothed exponentially, each with its own decay per day: a total may
follow the season within weeks, while the share of a small location needs years
of data. One pair of decays serves all locations; it is the pair that would have
forecast earlier four-week blocks best. Without any decay the forecast is the
location's plain mean. Everything is an aggregate over one row per location and
day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.operators.alerts import daily_anomalies, date_span
from epiflow.session import work_root

BLOCK_WEEKS = 4
BLOCK_DAYS = 7 * BLOCK_WEEKS
# Share of its weight that a day keeps with each day that passes.
DECAYS = (1.0, 0.99, 0.95, 0.9)
# Of the shares and of the total, by place in DECAYS.
PAIRS = [(share, total) for share in range(len(DECAYS)) for total in range(len(DECAYS))]
# Earlier blocks on which the pairs are compared.
BACKTESTS = 12


def _weight(days: int, decay: float) -> float:
    """Sum of the weights of that many days."""
    return float(days) if decay == 1 else (1 - decay ** days) / (1 - decay)


def _forecasts(daily: DataFrame, days: int) -> DataFrame:
    """Forecast anomalies per week for each pair of decays, from what was known ``block`` blocks before the end of the data."""
    last_block = F.least(F.lit(BACKTESTS + 1), F.floor(F.col("age") / BLOCK_DAYS)).cast("int")
    known = daily.select("location", "n", "age", F.explode(F.sequence(F.lit(0), last_block)).alias("block"))
    passed = F.col("age") - BLOCK_DAYS * F.col("block")
    sums = known.groupBy("location", "block").agg(*(
        F.sum(F.col("n") * F.pow(F.lit(decay), passed)).alias(f"sum{i}") for i, decay in enumerate(DECAYS)))
    totals = sums.groupBy("block").agg(*(F.sum(f"sum{i}").alias(f"total{i}") for i in range(len(DECAYS))))
    weights = [F.element_at(F.array(*(F.lit(_weight(max(days - BLOCK_DAYS * block, 1), decay)) for block in range(BACKTESTS + 2))),
                            F.col("block") + 1) for decay in DECAYS]
    return sums.join(totals, "block").select("location", "block", *(
        F.coalesce(7 * F.try_divide(F.col(f"sum{share}"), F.col(f"total{share}")) * F.col(f"total{total}") / weights[total], F.lit(0.0))
        .alias(f"forecast{i}") for i, (share, total) in enumerate(PAIRS)))


def _best_pairs(forecasts: DataFrame, daily: DataFrame, days: int) -> list[int]:
    """For the coming and for the last block, the pair with the least squared error on the blocks before."""
    weekly = daily.groupBy("location", F.floor(F.col("age") / 7).alias("week")).agg(F.sum("n").alias("n"))
    actual = (weekly.groupBy("location", (F.floor(F.col("week") / BLOCK_WEEKS) + 1).alias("block"))
              .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares")))
    errors = forecasts.where("block > 0").join(actual, ["location", "block"], "left").na.fill(0).groupBy("block").agg(*(
        F.sum(BLOCK_WEEKS * F.pow(f"forecast{i}", F.lit(2)) - 2 * F.col(f"forecast{i}") * F.col("n") + F.col("squares")).alias(f"error{i}")
        for i in range(len(PAIRS)))).collect()
    # a block counts if as many days lie before it
    known = [r for r in errors if (r["block"] + 1) * BLOCK_DAYS <= days]
    return [min(range(len(PAIRS)), key=lambda i: sum(r[f"error{i}"] for r in known if r["block"] > past)) for past in (0, 1)]


def forecast_weekly_anomalies(history: DataFrame) -> DataFrame:
    """Forecast each location's anomalies for four coming weeks, and for the last four weeks from what came before.

    Returns ``(location, week_start, forecast, actual)``, eight rows per
    canonical location. Weeks are blocks of seven days, of which the fourth ends
    on the latest date of the history; ``actual`` is null for the weeks after
    it. Forecasts of the last four weeks, and the choice of their decays, use
    earlier rows only. A location that is new since then has forecast 0 there.
    """
    work_root(history.sparkSession)
    daily = daily_anomalies(history).checkpoint()
    first, last = date_span(daily)
    last = last or dt.date(1970, 1, 1)
    days = (last - (first or last)).days + 1
    daily = daily.withColumn("age", F.datediff(F.lit(last), "date"))
    forecasts = _forecasts(daily, days).checkpoint()
    coming, tested = _best_pairs(forecasts, daily, days)

    def chosen(block: int, pair: int) -> F.Column:
        return F.coalesce(F.max(F.when(F.col("block") == block, F.col(f"forecast{pair}"))), F.lit(0.0))
    weeks = F.explode(F.sequence(F.lit(0), F.lit(2 * BLOCK_WEEKS - 1))).alias("week")
    rows = (forecasts.where("block < 2").groupBy("location").agg(chosen(1, tested).alias("tested"), chosen(0, coming).alias("coming"))
            .select("*", weeks))
    actual = (daily.where(F.col("age") < BLOCK_DAYS)
              .groupBy("location", (BLOCK_WEEKS - 1 - F.floor(F.col("age") / 7)).cast("int").alias("week")).agg(F.sum("n").alias("n")))
    past = F.col("week") < BLOCK_WEEKS
    return rows.join(actual, ["location", "week"], "left").select(
        "location", F.date_add(F.lit(last - dt.timedelta(days=BLOCK_DAYS - 1)), 7 * F.col("week")).alias("week_start"),
        F.when(past, F.col("tested")).otherwise(F.col("coming")).alias("forecast"),
        F.when(past, F.coalesce("n", F.lit(0))).alias("actual"))
