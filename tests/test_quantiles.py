import random

from pyspark.sql import functions as F

from epiflow.operators.quantiles import exact_percentile_by, exact_percentiles_by


def _brute(values, q):
    v = sorted(values)
    pos = (len(v) - 1) * q
    k = int(pos)
    nxt = v[min(k + 1, len(v) - 1)]
    return v[k] + (nxt - v[k]) * (pos - k)


def test_narrowed_band_gives_the_exact_interpolated_value(spark):
    rnd = random.Random(5)
    rows = [(g, rnd.random() * 100) for g in ("a", "b") for _ in range(3000)]
    rows += [("c", 2.0)] * 500 + [("c", None)] * 10 + [("d", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    for q in (0.95, 0.5, 0.0, 1.0):
        got = {r["g"]: r["value"] for r in exact_percentile_by(df, ["g"], "v", q, ranges=7).collect()}
        for g in ("a", "b", "c", "d"):
            want = _brute([v for gg, v in rows if gg == g and v is not None], q)
            assert abs(got[g] - want) < 1e-9, (g, q)


def test_no_group(spark):
    df = spark.range(1001).select(F.col("id").cast("double").alias("v"))
    r = exact_percentile_by(df, [], "v", 0.95, ranges=5).collect()
    assert r[0]["value"] == 950.0


def test_many_groups_and_a_null_one(spark):
    rows = spark.range(60_000).select(F.when(F.col("id") % 12_000 > 0, F.col("id") % 12_000).alias("g"),
                                      F.floor(F.col("id") / 12_000).alias("v"))
    got = exact_percentiles_by(rows, ["g"], "v", {"low": 0.0, "median": 0.5, "p90": 0.9})
    assert got.count() == 12_000
    assert got.distinct().drop("g").distinct().collect() == [(0.0, 2.0, 3.6)]
    assert got.where("g is null").count() == 1


def test_no_rows(spark):
    rows = spark.createDataFrame([("a", None)], "g string, v double")
    assert exact_percentile_by(rows, ["g"], "v", 0.5).count() == 0
