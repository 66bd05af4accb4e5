"""Identify the language of texts in two steps: the language family, then the language within it.

Families are told apart by one linear support vector machine each, closely
related languages by one machine for each pair of them, so that the pairwise
machines can rest on the few spellings that differ. All machines see the
shares of runs of three symbols (see ``symbols``) in the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestframe.llm.symbols import SYMBOLS, runs
from nestframe.llm.text import texts

SAMPLE_PER_LANGUAGE = 500
FEATURES = 1024
UNDETERMINED = "und"

# Language families by ISO 639-1 code; any other code is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}


def family_of(language: str) -> str:
    return next((family for family, codes in FAMILIES.items() if language in codes), language)


def _shares(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The runs of three symbols in a text and the share of each."""
    numbers, times = np.unique(runs(text, 3), return_counts=True)
    return numbers, times / max(1, len(text))


def separate(features: np.ndarray, positive: np.ndarray, rounds: int = 200, penalty: float = 1e-4) -> np.ndarray:
    """Weights and, last, the offset of a linear support vector machine (hinge loss, averaged subgradient steps).

    Both classes count the same however many rows they have.
    """
    rows = np.hstack((features, np.ones((len(features), 1), dtype=features.dtype)))
    side = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    weights, total = np.zeros((2, rows.shape[1]), dtype=np.float32)
    for k in range(rounds):
        wrong = side * (rows @ weights) < 1
        weights -= np.float32(2 / (1 + 0.02 * k)) * (np.float32(penalty) * weights - (side * share * wrong) @ rows)
        total += weights * (k >= rounds // 2)
    return total / (rounds - rounds // 2)


class LanguageModel:
    """The machines of all families and of all pairs of languages within one."""

    def __init__(self, languages: list[str], sample: list[tuple[str, np.ndarray, np.ndarray]]) -> None:
        """``sample``: language, runs and their shares for each training text."""
        self.languages = languages
        self.families = sorted({family_of(language) for language in languages})
        mass = np.zeros(SYMBOLS**3)
        for _, numbers, shares in sample:
            mass[numbers] += shares
        used = np.sort(np.argsort(-mass, kind="stable")[:FEATURES])
        rows = np.zeros((len(sample), len(used)), dtype=np.float32)
        for row, (_, numbers, shares) in zip(rows, sample, strict=True):
            place = np.minimum(np.searchsorted(used, numbers), len(used) - 1)
            known = used[place] == numbers
            row[place[known]] = shares[known]
        scale = 1 / np.sqrt(rows.mean(axis=0) + 1e-5)
        rows *= scale
        labels = np.array([language for language, _, _ in sample])
        label_families = np.array([family_of(language) for language in labels])
        self.pairs = [pair for pair in combinations(languages, 2) if family_of(pair[0]) == family_of(pair[1])]
        machines = [separate(rows, label_families == family) for family in self.families]
        for first, second in self.pairs:
            both = np.isin(labels, (first, second))
            machines.append(separate(rows[both], labels[both] == first))
        machines = np.array(machines)
        self.weights = np.zeros((SYMBOLS**3, len(machines)), dtype=np.float32)
        self.weights[used] = (machines[:, :-1] * scale).T
        self.offsets = machines[:, -1]

    def predict(self, text: bytes) -> tuple[str, float]:
        """The language and how clearly it won, from 0 to 1."""
        numbers, shares = _shares(text)
        margins = shares @ self.weights[numbers] + self.offsets
        sure = 1 / (1 + np.exp(-4 * np.clip(margins, -20, 20)))
        best = int(np.argmax(margins[: len(self.families)]))
        members = [language for language in self.languages if family_of(language) == self.families[best]]
        wins = dict.fromkeys(members, 0.0)
        for (first, second), share in zip(self.pairs, sure[len(self.families) :], strict=True):
            if first in wins:
                wins[first] += share
                wins[second] += 1 - share
        language = max(members, key=wins.get)
        return language, float(sure[best] * (wins[language] / (len(members) - 1) if len(members) > 1 else 1))


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """A model from rows with ``text`` and ``lang``; None if no row has both.

    At most ``per_language`` different texts of each language are used, chosen by the hash of the text.
    """
    rows = labelled.select("text", "lang").filter("lang is not null and text is not null").withColumn("hash", F.xxhash64("text"))
    # Hashes are ranked without their texts, so that neither the corpus nor the copies of a text are moved.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = rows.select("lang", "hash").distinct().withColumn("place", place).filter(F.col("place") <= per_language)
    rows = rows.join(F.broadcast(chosen), ["lang", "hash"]).dropDuplicates(["lang", "hash"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_shares(text) for text in texts(batch.column("text"))]
            columns = [batch.column("lang"), pa.array([n.astype("<i4").tobytes() for n, _ in found], pa.binary()), pa.array([s.astype("<f4").tobytes() for _, s in found], pa.binary())]
            yield pa.record_batch(columns, names=["lang", "runs", "shares"])

    sample = rows.mapInArrow(describe, "lang string, runs binary, shares binary").collect()
    if not sample:
        return None
    sample = sorted(sample)
    described = [(row.lang, np.frombuffer(row.runs, "<i4"), np.frombuffer(row.shares, "<f4")) for row in sample]
    return LanguageModel(sorted({row.lang for row in sample}), described)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, from its whole text alone.

    Texts that are null or have no letter, and all texts without a model, are
    ``und`` with score 0. Other columns are ignored; repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                shared.value.predict(text.encode()) if shared.value and text and any(map(str.isalpha, text)) else (UNDETERMINED, 0.0)
                for text in batch.column("text").to_pylist()
            ]
            languages, scores = zip(*found, strict=True) if found else ((), ())
            yield pa.record_batch([batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
