"""Language identification with high-dimensional letter profiles.

Every letter has a random vector of signs, fixed by its code point. A run of
three letters is the product of their vectors, each permuted by its place in
the run, and a text is the sum of its runs. A language's prototype is the sum
of its training texts, each scaled to the same number of runs. A document gets
the language whose prototype has the largest cosine with it, after the mean of
all prototypes is taken off, since that tells languages apart by nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.common import table

DIMENSIONS = 1024
UNDETERMINED = "und"
# Texts of up to so many letters together are turned into vectors at once.
LETTERS_AT_ONCE = 400_000
# Letter runs whose vectors a task remembers before it starts anew, and that it adds up at once.
REMEMBERED_RUNS, RUNS_AT_ONCE = 40_000, 10_000

_CODE_BITS = np.uint64(21)


def letter_runs(text: str | None) -> np.ndarray:
    """Codes of the runs of three letters in each word, with a space at either end.

    Lower-cased; all that is no letter separates words.
    """
    lowered = (text or "").lower()
    if not lowered.isalpha():
        lowered = "".join([c if c.isalpha() else " " for c in lowered]) if not lowered.isascii() else lowered
    codes = np.frombuffer(f" {lowered} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    codes = np.where((codes < 97) | (codes > 122) & (codes < 128), np.uint64(32), codes)
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
    if len(codes) < 3:
        return codes[:0]
    return codes[:-2] << _CODE_BITS * np.uint64(2) | codes[1:-1] << _CODE_BITS | codes[2:]


class RunVectors:
    """The sign vectors of letter runs, made when first needed."""

    def __init__(self):
        self.letters: dict[int, np.ndarray] = {}
        self.known: dict[int, int] = {}
        self.vectors = np.empty((0, DIMENSIONS), np.float32)

    def _letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            self.letters[code] = np.random.default_rng(code).choice(np.float32([-1, 1]), DIMENSIONS)
        return self.letters[code]

    def _bound(self, run: int) -> np.ndarray:
        bits, mask = int(_CODE_BITS), 2 ** int(_CODE_BITS) - 1
        return (np.roll(self._letter(run >> 2 * bits), 2) * np.roll(self._letter(run >> bits & mask), 1)
                * self._letter(run & mask))

    def __call__(self, runs: np.ndarray) -> np.ndarray:
        """One row for each of the distinct ``runs``."""
        if len(self.known) > REMEMBERED_RUNS:
            self.known, self.vectors = {}, self.vectors[:0]
        new = [run for run in runs.tolist() if run not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.vectors), len(self.vectors) + len(new))))
            self.vectors = np.concatenate([self.vectors, [self._bound(run) for run in new]])
        return self.vectors[[self.known[run] for run in runs.tolist()]]


def text_vectors(texts: list[str | None], vectors: RunVectors) -> Iterator[np.ndarray]:
    """The bundled vector of each text per run of letters, as groups of rows."""
    at = 0
    while at < len(texts):
        group, letters = [], 0
        while at < len(texts) and (not group or letters < LETTERS_AT_ONCE and len(group) < 128):
            group.append(letter_runs(texts[at]))
            letters += len(group[-1])
            at += 1
        runs, place = np.unique(np.concatenate(group), return_inverse=True)
        text = np.repeat(np.arange(len(group)), [len(g) for g in group])
        counts = np.bincount(text * len(runs) + place, minlength=len(group) * len(runs)).reshape(len(group), -1)
        shares = (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)
        bundled = np.zeros((len(group), DIMENSIONS), np.float32)
        for at_run in range(0, len(runs), RUNS_AT_ONCE):
            bundled += shares[:, at_run:at_run + RUNS_AT_ONCE] @ vectors(runs[at_run:at_run + RUNS_AT_ONCE])
        yield bundled


def _bundles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sum of the text vectors of each language in a batch."""
    vectors = RunVectors()
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            total = sum(group.sum(axis=0) for group in text_vectors(rows["text"].tolist(), vectors))
            yield pd.DataFrame({"lang": [lang], "bundle": [total.astype(np.float64)]})


def learn_prototypes(documents: DataFrame) -> dict[str, np.ndarray]:
    """A vector of length one for each language in documents ``(text, lang)``.

    There are as few of them as there are languages, so they fit in the driver.
    """
    sums = (documents.where("text is not null and lang is not null").select("text", "lang")
            .mapInPandas(_bundles, "lang string, bundle array<double>").groupBy("lang")
            .agg(vector_to_array(Summarizer.sum(array_to_vector("bundle"))).alias("bundle")).orderBy("lang").collect())
    sums = [r for r in sums if any(r["bundle"])]
    units = [np.array(r["bundle"]) / np.linalg.norm(r["bundle"]) for r in sums]
    if len(units) > 1:
        units = [u - np.mean(units, axis=0) for u in units]
        units = [u / max(np.linalg.norm(u), 1e-12) for u in units]
    return dict(zip([r["lang"] for r in sums], units))


def _predicted(prototypes: dict[str, np.ndarray]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    languages = np.array([*prototypes, UNDETERMINED], dtype=object)
    columns = np.array(list(prototypes.values()), np.float32).reshape(-1, DIMENSIONS).T

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors = RunVectors()
        for batch in batches:
            best, score = [], []
            for group in text_vectors(batch["text"].tolist(), vectors):
                length = np.linalg.norm(group, axis=1)
                if not prototypes:
                    length[:] = 0
                cosines = np.c_[group @ columns / np.maximum(length, 1e-12)[:, None], np.full(len(group), -2)]
                choice = np.where(length > 0, cosines.argmax(axis=1), -1)
                best += languages[choice].tolist()
                score += np.where(length > 0, cosines.max(axis=1).clip(0, 1), 0.0).tolist()
            yield batch.drop(columns="text").assign(lang_pred=best, score=score)
    return predict


def identify_languages(documents: DataFrame, learn_from: Column) -> DataFrame:
    """Predict the language of documents ``(doc_id, text)`` from those that ``learn_from`` marks.

    Learning uses ``text`` and ``lang`` of the marked documents, prediction the
    whole text only. Returns ``(doc_id, lang_pred, score)`` per row; the score
    is the cosine with the chosen prototype, negative values as 0. A null text
    or one without letters is ``und`` with score 0, as is every text if there is
    nothing to learn from. Equal cosines choose the first language by name.
    Other columns are ignored; an empty table gives no rows.
    """
    kind = dict(documents.dtypes)["doc_id"]
    prototypes = learn_prototypes(documents.where(learn_from))
    return documents.select("doc_id", "text").mapInPandas(
        _predicted(prototypes), f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify_languages(table(spark, data_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
