"""Shared pieces of the job definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiflow.session import use_utc
from epiflow.sources.tables import read_table

# SQL (DuckDB) spelling of a canonical category value: strip spaces, tabs,
# CR and LF at both ends, then lower-case.
def canon_sql(col: str) -> str:
    return f"lower(trim({col}, ' ' || chr(9) || chr(13) || chr(10)))"


# SQL (DuckDB) spelling of a UTC timestamp and its date.
def utc_sql(col: str) -> str:
    return f"timezone('UTC', {col})"


def date_sql(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)
