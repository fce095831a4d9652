"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter sequence is bound into one
vector by rotating each letter's vector by its distance from the end and multiplying
them; a text's profile is the sum of its sequences' vectors. The profiles of a
language's texts bundle into its prototype, and a text speaks the language whose
prototype its own profile has the smallest angle to.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsight.llm.tables import prepare_workers, shuffled

DIMENSIONS = 512
SEQUENCE = 3
MAX_LABELLED = 10_000
UNDETERMINED = "und"
#: Sequences whose vectors a worker remembers before it starts afresh.
REMEMBERED = 40_000


class Profiler:
    """Profiles of texts; remembers the vectors of letters and letter sequences."""

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        self.number = np.full(0x110000, -1, np.int64)  # by code point; 0 is anything but a letter
        self.letters = [_random_vector(0)]
        self.known = np.empty(0, np.int64)
        self.row = np.empty(0, np.int64)
        self.vectors = np.empty((0, DIMENSIONS), np.float32)

    def _numbers(self, text: str) -> np.ndarray:
        """Letters as numbers, each run of other characters as one 0, with a 0 at both ends."""
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
        numbers = self.number[codes]
        if (numbers < 0).any():
            for code in np.unique(codes[numbers < 0]).tolist():
                self.number[code] = len(self.letters) if chr(code).isalpha() else 0
                if self.number[code]:
                    self.letters.append(_random_vector(code))
            numbers = self.number[codes]
        numbers = np.concatenate([[0], numbers, [0]])
        return numbers[np.concatenate([[True], (numbers[1:] > 0) | (numbers[:-1] > 0)])]

    def _learn(self, sequences: np.ndarray) -> None:
        """Bind the vectors of letter sequences (as keys) not seen before."""
        new = np.setdiff1d(sequences, self.known)
        letters = np.array(self.letters, np.float32)
        bound = np.ones((len(new), DIMENSIONS), np.float32)
        for back in range(SEQUENCE):
            bound *= np.roll(letters, back, axis=1)[new >> (20 * back) & 0xFFFFF]
        self.row = np.concatenate([self.row, len(self.vectors) + np.arange(len(new))])
        self.known = np.concatenate([self.known, new])
        self.vectors = np.concatenate([self.vectors, bound])
        order = np.argsort(self.known)
        self.known, self.row = self.known[order], self.row[order]

    def profiles(self, texts: Iterable[str | None]) -> list[np.ndarray | None]:
        """Unit vector of each whole text, or None for a text without a letter."""
        if len(self.known) > REMEMBERED:
            self.forget()
        counted = []
        for text in texts:
            numbers = self._numbers(text or "")
            keys = sum(numbers[SEQUENCE - 1 - back : len(numbers) - back] << (20 * back) for back in range(SEQUENCE))
            counted.append(np.unique(keys, return_counts=True) if numbers.any() else None)
        seen = [c[0] for c in counted if c]
        if seen:
            self._learn(np.concatenate(seen))
        return [self._profile(*c) if c else None for c in counted]

    def _profile(self, sequences: np.ndarray, counts: np.ndarray) -> np.ndarray:
        total = counts.astype(np.float32) @ self.vectors[self.row[np.searchsorted(self.known, sequences)]]
        return total / max(np.linalg.norm(total), 1e-9)


def _random_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).choice(np.array([-1, 1], np.float32), DIMENSIONS)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    prototypes: np.ndarray


def _bundles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum of the profiles of each language in a batch."""
    profiler = Profiler()
    for batch in batches:
        sums: dict[str, np.ndarray] = {}
        for lang, own in zip(batch["lang"], profiler.profiles(batch["text"])):
            if own is not None:
                sums[lang] = sums.get(lang, 0) + own
        yield pd.DataFrame({"lang": list(sums), "bundle": [s.astype(float) for s in sums.values()]})


def learn_languages(docs: DataFrame, max_labelled: int = MAX_LABELLED) -> LanguageModel:
    """Prototypes of the languages in ``docs`` (``doc_id``, ``text``, ``lang``).

    Fits on at most ``max_labelled`` texts, taken about evenly from all languages.
    Rows with a null id, text or language teach nothing.
    """
    prepare_workers(docs.sparkSession)
    labelled = docs.where("doc_id is not null and text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size"))
    chance = shuffled(F.col("doc_id")) / 2.0**64 + 0.5
    chosen = (
        labelled.select("doc_id", "lang").join(sizes, "lang")
        .orderBy(chance * F.col("size"), "doc_id").limit(max_labelled).select("doc_id").distinct()
    )
    bundles = (
        labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
        .select("lang", "text").mapInPandas(_bundles, "lang string, bundle array<double>").collect()
    )
    languages = sorted({r.lang for r in bundles})
    sums = [np.sum([r.bundle for r in bundles if r.lang == lang], axis=0) for lang in languages]
    return LanguageModel(languages, np.array([s / np.linalg.norm(s) for s in sums]).reshape(-1, DIMENSIONS))


def language_column(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` (the cosine, 0 at least) of each whole text.

    Texts that are null or have no letter are ``und`` with score 0, as is every text if
    the model knows no language.
    """

    @F.pandas_udf("lang_pred string, score double")
    def udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        profiler = Profiler()
        for texts in batches:
            rows = []
            for own in profiler.profiles(texts):
                if own is None or not model.languages:
                    rows.append((UNDETERMINED, 0.0))
                else:
                    cosines = model.prototypes @ own
                    best = int(cosines.argmax())
                    rows.append((model.languages[best], float(np.clip(cosines[best], 0, 1))))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return udf(text)
