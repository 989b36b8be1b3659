"""Language of a text by bitmask n-gram filters.

The three-letter runs that are usual in a language go into a bit-sliced Bloom filter: each slot
has one bit per language, so one lookup returns all languages that have the run. Counts per
language, corrected for the filter's false positives, decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferryline.llm.words import mixed

#: Slots of the filter as a power of two, and lookups per run.
SLOT_BITS, LOOKUPS = 20, 2
#: A run is usual in a language from this share of its runs on. It bounds the runs that the filter
#: takes from a language, however large the corpus.
USUAL = 2e-5
UNDETERMINED = "und"

_letters: dict[str, np.ndarray] = {}


def _is_letter(points: np.ndarray) -> np.ndarray:
    if not _letters:
        _letters["all"] = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    return _letters["all"][points]


def letter_runs(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of three characters of whole texts, lower-cased, with one space for all that isn't a
    letter: the first row of a slice, and each run with its row. Runs without a letter in the
    middle are left out."""
    row = 0
    while row < len(texts):
        end, size = row, 0
        while end < len(texts) and (end == row or size < 1 << 19):
            size += len(texts[end] or "")
            end += 1
        lowered = [f" {(t or '').lower()} " for t in texts[row:end]]
        points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letters = _is_letter(points)
        values = np.where(letters, points, 32).astype(np.uint64)
        at = np.flatnonzero(letters)
        runs = values[at - 1] << np.uint64(42) | values[at] << np.uint64(21) | values[at + 1]
        rows = np.searchsorted(np.cumsum([len(t) for t in lowered]), at, side="right")
        yield row, runs, rows
        row = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.array(batch.column(1).to_pylist(), dtype=object)
        names, which = np.unique(languages.astype(str), return_inverse=True)
        for first, runs, rows in letter_runs(batch.column(0).to_pylist()):
            own = which[first + rows]
            for k in np.unique(own):
                values, counts = np.unique(runs[own == k], return_counts=True)
                yield pa.record_batch([pa.array([names[k]] * len(values)), pa.array(values.astype(np.int64)),
                                       pa.array(counts)], names=["lang", "run", "n"])


class LanguageFilter:
    """A fitted filter: languages, slots (one bit per language) and false-positive rates."""

    def __init__(self, usual: list[tuple[str, int]]):
        self.languages = sorted({lang for lang, _ in usual})
        bits = np.zeros((1 << SLOT_BITS, len(self.languages)), dtype=bool)
        for k, language in enumerate(self.languages):
            runs = np.array([run for lang, run in usual if lang == language], dtype=np.uint64)
            for slot in self._slots(runs):
                bits[slot, k] = True
        self.false_rates = bits.mean(axis=0) ** LOOKUPS
        self.slots = np.packbits(bits, axis=1)

    @staticmethod
    def _slots(runs: np.ndarray) -> Iterator[np.ndarray]:
        spread = mixed(runs)
        for k in range(LOOKUPS):
            yield spread >> np.uint64(k * SLOT_BITS) & np.uint64((1 << SLOT_BITS) - 1)

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """For each text and language, the corrected share of its runs usual there; NaN without runs."""
        shares = np.full((len(texts), len(self.languages)), np.nan)
        for first, runs, rows in letter_runs(texts):
            slots = list(self._slots(runs))
            found = self.slots[slots[0]]
            for slot in slots[1:]:
                found = found & self.slots[slot]
            own, starts = np.unique(rows, return_index=True)
            if len(own):
                ends = np.append(starts[1:], len(rows))
                for k in range(len(self.languages)):
                    has = np.add.reduceat((found[:, k // 8] >> (7 - k % 8) & 1).astype(np.int64), starts)
                    rate = self.false_rates[k]
                    shares[first + own, k] = np.clip((has / (ends - starts) - rate) / max(1 - rate, 1e-9), 0, 1)
        return shares


def fit_languages(labelled: DataFrame) -> LanguageFilter:
    """Fit on all rows of `labelled` (text, lang) whose text and lang aren't null."""
    counts = (labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
              .mapInArrow(_count, "lang string, run long, n long")
              .groupBy("lang", "run").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    usual = counts.join(totals, "lang").where(F.col("n") >= USUAL * F.col("total"))
    return LanguageFilter([(r.lang, r.run) for r in usual.select("lang", "run").collect()])


def language_of(model: LanguageFilter, text: Column) -> Column:
    """The struct (lang, score) of a text.

    lang is the language that most of the text's runs are usual in (of equals, the first in
    alphabetical order), and score their share, from 0 to 1. A null text and one without a letter
    are undetermined ('und', 0), as is every text if the model has no language.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        shares = model.shares(texts.tolist())
        known = ~np.isnan(shares).all(axis=1) if shares.shape[1] else np.zeros(len(shares), dtype=bool)
        best, score = np.full(len(shares), UNDETERMINED, dtype=object), np.zeros(len(shares))
        if known.any():
            best[known] = np.array(model.languages, dtype=object)[shares[known].argmax(axis=1)]
            score[known] = shares[known].max(axis=1)
        return pd.DataFrame({"lang": best, "score": score})

    return predict(text.cast("string"))


def in_known_language(documents: DataFrame, model: LanguageFilter, least: float = 0.25) -> DataFrame:
    """The documents whose text has a language of the model, with a score of at least `least`."""
    found = documents.select(F.struct(*documents.columns).alias("row"), language_of(model, documents["text"]).alias("found"))
    return found.where((F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= least)).select("row.*")
