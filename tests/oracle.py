"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ("event_history", "event_messages", "event_lines", "stored_events",
               "predicted_anomalies", "predicted_outbreaks", "event_scores")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_NAMES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows(df: pd.DataFrame, cols) -> list:
    out = []
    for rec in df[list(cols)].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else x)
                         for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> tuple[list, list]:
    pdf = sdf.toPandas()
    return list(pdf.columns), rows(pdf, pdf.columns)


def assert_same(sdf, data_dir: str, sql: str):
    cols, got = spark_rows(sdf)
    want = rows(duck(data_dir, sql), cols)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]
