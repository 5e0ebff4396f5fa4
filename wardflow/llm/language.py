"""Language of a text in two steps: the family first, then the language inside it.

A text is the frequencies of its letter trigrams, hashed to a fixed number of
slots. One linear support vector machine per pair of families picks the
family, and one per pair of languages of that family the language. Only text
enters a prediction.

A text that is null or has no letter is `und` with score 0. So is every text
if there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.exact_duplicates import named
from wardflow.llm.sampling import bounded_sample
from wardflow.llm.text import byte_classes, chunks
from wardflow.session import ensure_checkpoint_dir

TRAINING_ROWS = 6_000
SLOTS = 512
UNKNOWN = "und"

# Families of closely related languages by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo_aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}
LETTERS = byte_classes([*range(65, 91), *range(97, 123), *range(128, 256)])


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


def trigram_profiles(column: pa.Array) -> np.ndarray:
    """One unit vector per text: square roots of the hashed frequencies of letter trigrams, word edges included."""
    out = np.zeros((len(column), SLOTS), np.float32)
    for chunk in chunks(column):
        if len(chunk.data) < 3:
            continue
        letters = LETTERS[chunk.data].astype(np.uint32)
        code = (letters[:-2] * np.uint32(0x9E3779B1) ^ letters[1:-1] * np.uint32(0x85EBCA6B)) + letters[2:] * np.uint32(0xC2B2AE35)
        slot = (code * np.uint32(0x27D4EB2F) >> np.uint32(23)).astype(np.int64)
        text = np.repeat(np.arange(chunk.rows), np.diff(chunk.offsets))
        own = (text[:-2] == text[2:]) & (letters[1:-1] > 0)
        counts = np.bincount(text[:-2][own] * SLOTS + slot[own], minlength=chunk.rows * SLOTS).reshape(-1, SLOTS)
        roots = np.sqrt(counts)
        out[chunk.first : chunk.first + chunk.rows] = roots / np.maximum(np.linalg.norm(roots, axis=1, keepdims=True), 1)
    return out


@dataclass
class Duels:
    """Linear machines for every pair of classes."""

    classes: list[str]
    machines: list[tuple[int, int, np.ndarray, float]]

    def chances(self, profiles: np.ndarray) -> np.ndarray:
        """For each class, the mean chance of winning its duels, scaled to sum to 1."""
        n = len(self.classes)
        wins = np.ones((len(profiles), n)) if n == 1 else np.zeros((len(profiles), n))
        for a, b, weights, intercept in self.machines:
            first = 1 / (1 + np.exp(-np.clip(4 * (profiles @ weights + intercept), -30, 30)))
            wins[:, a] += first
            wins[:, b] += 1 - first
        return wins / wins.sum(axis=1, keepdims=True)


def _duels(sample: DataFrame, column: str, classes: list[str]) -> Duels:
    machines = []
    for a, b in combinations(range(len(classes)), 2):
        pair = sample.where(F.col(column).isin(classes[a], classes[b]))
        pair = pair.select("features", (F.col(column) == classes[a]).cast("double").alias("label"))
        model = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(pair)
        machines.append((a, b, model.coefficients.toArray(), float(model.intercept)))
    return Duels(classes, machines)


def languages(
    docs: DataFrame,
    learns_from: str = "true",
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """doc_id, lang_pred and score for every row of `docs`.

    Learned from about `training_rows` rows at most that have a language and meet the condition `learns_from` on doc_id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        named(id_column).alias("doc_id"), named(text_column).alias("text"), named(language_column).alias("lang")
    )
    texts = rows.select("doc_id", F.when(F.col("text").rlike("\\p{L}"), F.col("text")).alias("text"))

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = trigram_profiles(batch.column("text")).reshape(-1).astype(float)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * SLOTS
            yield pa.record_batch({"lang": batch.column("lang"), "profile": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))})

    sample = bounded_sample(rows.where("lang is not null").where(learns_from), "doc_id", training_rows)
    sample = sample.select("lang", "text").mapInArrow(profiles, "lang string, profile array<double>").checkpoint()
    known = sorted(r.lang for r in sample.select("lang").distinct().collect())
    if not known:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    families: dict[str, list[str]] = {}
    for language in known:
        families.setdefault(family_of(language), []).append(language)
    family = F.create_map(*[F.lit(x) for language in known for x in (language, family_of(language))])
    sample = sample.select("lang", family[F.col("lang")].alias("family"), array_to_vector("profile").alias("features"))
    between = _duels(sample, "family", sorted(families))
    within = [_duels(sample, "lang", families[f]) for f in between.classes]

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profile = trigram_profiles(batch.column("text"))
            chance = between.chances(profile)
            chosen = chance.argmax(axis=1)
            score, language = chance.max(axis=1), np.full(batch.num_rows, UNKNOWN, object)
            for k, inner in enumerate(within):
                own = np.flatnonzero(chosen == k)
                if len(own):
                    inside = inner.chances(profile[own])
                    language[own] = np.array(inner.classes, object)[inside.argmax(axis=1)]
                    score[own] *= inside.max(axis=1)
            none = np.asarray(batch.column("text").is_null())
            language[none], score[none] = UNKNOWN, 0.0
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "lang_pred": pa.array(language, pa.string()), "score": pa.array(score, pa.float64())}
            )

    return texts.mapInArrow(predicted, f"doc_id {dict(texts.dtypes)['doc_id']}, lang_pred string, score double")
