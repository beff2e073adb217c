"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two token borders, and its middle goes to the end, behind
markers. Tokens are runs of Latin letters and single other characters. One
match of a repeated group over the whole text keeps every repetition, so the
ends of its captures give the number of tokens and both cuts at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.common import table

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
TOKENS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*")
NOT_A_LETTER = regex.compile(r"[^A-Za-z]")
# Longest text that one match takes: the library fails beyond some million captures.
MATCHED_AT_ONCE = 1_000_000


def token_ends(text: str) -> np.ndarray:
    """The offset behind each token. Texts of over a million characters are matched in stretches that end between tokens."""
    ends, at = [np.empty(0, np.int64)], 0
    while at < len(text):
        border = NOT_A_LETTER.search(text, at + MATCHED_AT_ONCE)
        stop = border.start() if border else len(text)
        ends.append(np.array(TOKENS.fullmatch(text, at, stop).ends(1)))
        at = stop
    return np.concatenate(ends)


def rearrange(text: str, key: str, percent: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of tokens, form, length of prefix and middle, and the rearranged text."""
    ends = token_ends(text)
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, other, chosen, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or chosen % 100 >= percent or any(marker in text for marker in MARKERS):
        return len(ends), "plain", None, None, text
    first, second = (int(ends[cut - 1]) if cut else 0
                     for cut in sorted((one % (len(ends) + 1), other % (len(ends) + 1))))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if order % 100 < suffix_first:
        form, output = "spm", SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    else:
        form, output = "psm", PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
    return len(ends), form, len(prefix), len(middle), output


def _rearranged(percent: int, suffix_first: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    names = ["n", "form", "prefix_chars", "middle_chars", "output"]

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [rearrange(text, key, percent, suffix_first) for text, key in zip(batch["text"], batch["key"])]
            found = pd.DataFrame(rows, columns=names).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), found], axis=1)
    return each


def fill_in_middle(documents: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """Rearrange ``percent`` of the documents ``(doc_id, text)``, with the suffix in front in ``suffix_first`` percent of them.

    Returns ``(doc_id, n, form, prefix_chars, middle_chars, output)`` per row:
    ``n`` tokens, lengths in code points, and the text to train on. ``form`` is
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain`` for texts that stay as they are: those not drawn, empty or null
    ones, and texts that contain a marker themselves. The draw depends on
    ``seed`` and ``doc_id`` only, so repeated rows give equal results. Other
    columns are ignored; an empty table gives no rows.
    """
    kind = dict(documents.dtypes)["doc_id"]
    keyed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                             F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")).alias("key"))
    return keyed.mapInPandas(_rearranged(percent, suffix_first),
                             f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    part = F.split(output, "|".join(MARKERS))
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts of every document, with digests of the rearranged text and of the text restored from it."""
    return fill_in_middle(table(spark, data_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
