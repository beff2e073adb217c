"""Counting over delimited event lines (the map-and-reduce jobs).

A line is stripped of spaces, tabs, CR and LF at both ends; blank lines
are skipped. The rest splits on every comma with no quoting, so a comma
inside details just makes more fields. Lines with at least four fields
emit their type (field 1) and location (field 3), which share one key
space. The map side is one ``explode``; partial aggregation before the
shuffle plays the part of a combiner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiflow.functions import strip_ws

# Separators for word counts: Unicode white space, plus the ASCII
# file/group/record/unit separators that Python's str.split also honours.
WORD_SEPARATORS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]+"


def parse_event_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Kept lines as a ``fields`` array (4+ fields after stripping)."""
    stripped = strip_ws(line_col)
    return (lines.select(stripped.alias("line"))
            .where(F.col("line") != "")
            .select(F.split("line", ",", -1).alias("fields"))
            .where(F.size("fields") >= 4))


def key_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """How often each type or location string is emitted."""
    fields = parse_event_lines(lines, line_col)
    keys = fields.select(F.explode(F.array(F.get("fields", 1), F.get("fields", 3))).alias("key"))
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("count"))


def reduce_key_counts(pairs: DataFrame, line_col: str = "line",
                      weighted: bool = False) -> DataFrame:
    """Count ``key<TAB>value`` lines per key; ``weighted`` sums the values.

    White space around a line is dropped. Lines that then do not hold exactly
    one tab, such as those with an empty key, are not counted.
    """
    parts = F.split(F.regexp_replace(line_col, r"^[ \t\r\n]+|[ \t\r\n]+$", ""), "\t", -1)
    kv = pairs.where(F.size(parts) == 2).select(parts.getItem(0).alias("key"),
                                                parts.getItem(1).try_cast("bigint").alias("v"))
    agg = F.sum("v") if weighted else F.count(F.lit(1))
    return kv.groupBy("key").agg(agg.cast("bigint").alias("count"))


def word_count(df: DataFrame, col: str = "line") -> DataFrame:
    """Occurrences of each white-space separated word."""
    words = df.select(F.explode(F.split(F.col(col), WORD_SEPARATORS)).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("count"))
