import random


from epiflow.operators import metrics


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y != 1]
    if not pos or not neg:
        return None
    credit = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return credit / (len(pos) * len(neg))


def test_auc_matches_pairwise_count_with_ties(spark):
    rnd = random.Random(3)
    data = []
    for g in ("a", "b", "c"):
        for _ in range(300):
            y = 1 if rnd.random() < 0.3 else 0
            s = round(min(1.0, max(0.0, rnd.gauss(0.6 if y else 0.4, 0.2))), 2)
            data.append((g, s, y))
    data += [("d", 0.5, 1), ("d", 0.5, 0)]          # all tied: 0.5
    data += [("e", 0.1, 0), ("e", 0.2, 0)]          # one class only: null
    df = spark.createDataFrame(data, "g string, s double, y int")
    got = {r["g"]: r["auc"] for r in metrics.auc_by(df, ["g"], "s", "y", n_ranges=7).collect()}
    for g in ("a", "b", "c", "d", "e"):
        want = _brute_auc([(s, y) for gg, s, y in data if gg == g])
        if want is None:
            assert got[g] is None
        else:
            assert abs(got[g] - want) < 1e-12, g


def test_confusion_and_zero_denominators(spark):
    df = spark.createDataFrame([(1.0, 1), (0.0, 1), (1.0, 0), (0.0, 0), (0.0, 0)], "p double, y int")
    r = metrics.confusion_by(df, [], "p", "y").collect()[0]
    assert (r["tp"], r["fp"], r["fn"], r["tn"], r["n"]) == (1, 1, 1, 2, 5)
    assert abs(r["f1"] - 0.5) < 1e-12 and abs(r["accuracy"] - 0.6) < 1e-12
    none = spark.createDataFrame([(0.0, 0)], "p double, y int")
    r = metrics.confusion_by(none, [], "p", "y").collect()[0]
    assert r["precision"] is None and r["recall"] is None and r["tp_rate"] is None


def test_equal_scores_flag_nothing(spark):
    df = spark.createDataFrame([(i, "v", 0.3) for i in range(50)], "id int, g string, s double")
    out = metrics.flag_by_threshold(df, ["g"], "s", 0.95)
    assert out.where("flagged").count() == 0
    assert {r["threshold"] for r in out.collect()} == {0.3}


def test_interpolated_threshold(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(11)], "id int, s double")
    r = metrics.flag_by_threshold(df, [], "s", 0.95).collect()
    assert {x["threshold"] for x in r} == {9.5}
    assert sorted(x["id"] for x in r if x["flagged"]) == [10]


def test_error_metrics_constant_labels(spark):
    df = spark.createDataFrame([(1.0, 1), (0.0, 1)], "p double, y int")
    r = metrics.error_metrics_by(df, [], "p", "y").collect()[0]
    assert r["r2"] is None and abs(r["mae"] - 0.5) < 1e-12
