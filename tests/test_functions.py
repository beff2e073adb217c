import datetime as dt

from epiflow.functions import (
    calendar_columns, canonical, parse_event_time,
)


def test_canonical_strips_four_characters_and_lowers(spark):
    df = spark.createDataFrame([(" \tHigh\r\n",), ("",), (None,), ("Ærnholm ",), ("\x0bx",)], "s string")
    got = [r[0] for r in df.select(canonical("s")).collect()]
    assert got == ["high", "", None, "ærnholm", "\x0bx"]


def test_parse_event_time_accepts_two_layouts_only(spark):
    vals = ["2024-01-02 03:04:05", "2024-01-02T03:04:05", "01/02/2024 03:04", "1707490142",
            "2024-01-02 03:04", None, " 2024-01-02 03:04:05\t"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_event_time("s")).collect()]
    t = dt.datetime(2024, 1, 2, 3, 4, 5)
    assert got == [t, t, None, None, None, None, None]
    stripped = [r[0] for r in df.select(parse_event_time("s", strip=True)).collect()]
    assert stripped[-1] == t


def test_calendar_parts_sunday_is_one(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 13, 0, 0),)], "t timestamp")
    parts = calendar_columns("t")
    r = df.select(*[e.alias(k) for k, e in parts.items()]).collect()[0]
    assert r["day_of_week"] == 1 and r["day_name"] == "Sunday" and r["hour"] == 13
    assert r["day_of_year"] == 7 and r["year"] == 2024
