import datetime as dt
import os

from epiflow.sources.files import materialize, read_events_csv, read_key_count_lines, write_key_counts


def test_csv_reader_keeps_quotes_commas_line_breaks_and_space(spark, scratch):
    # made-up rows for the test
    text = ('EventType,Timestamp,Location,Severity,Details,Is_Anomaly\n'
            'vaccination,2024-01-02 03:04:05, Marlow Bay ,low,"a, b ""q""\nnext",1\n'
            ',,,,,\n'
            'x,2024-01-02 03:04:06,y,HIGH,"",0\n')
    path = os.path.join(scratch, "h.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    rows = read_events_csv(spark, path).collect()
    assert len(rows) == 3
    r = rows[0]
    assert r["location"] == " Marlow Bay " and r["details"] == 'a, b "q"\nnext'
    assert r["event_time"] == dt.datetime(2024, 1, 2, 3, 4, 5) and r["is_anomaly"] == 1
    assert all(v is None for v in rows[1])
    assert rows[2]["details"] in ("", None)


def test_key_count_lines_round_trip_with_tabs_in_keys(spark, scratch):
    df = spark.createDataFrame([("a\tb", 3), ("", 1), ("c", 10)], "key string, count bigint")
    out = os.path.join(scratch, "kc")
    write_key_counts(df, out)
    got = sorted(tuple(r) for r in read_key_count_lines(spark, out).collect())
    assert got == [("", 1), ("a\tb", 3), ("c", 10)]


def test_materialize_builds_once(spark, scratch):
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    path = os.path.join(scratch, "derived")
    assert materialize(spark, path, build).count() == 5
    assert materialize(spark, path, build).count() == 5
    assert len(calls) == 1
