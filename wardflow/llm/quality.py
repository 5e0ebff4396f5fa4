"""Document quality from statistics of the text.

Statistics of every whole text (lengths, character classes, repetition) pass
through random Fourier features, which approximate a Gaussian kernel. Ridge
scores are fitted from normal equations that each partition sums on its own;
isotonic regression on a held-back part of the sample turns scores into
probabilities. Only the text enters a score.

Null and empty texts have all-zero statistics and get a score like any other.
Labels that are null are left out. Without labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.exact_duplicates import named
from wardflow.llm.sampling import bounded_sample
from wardflow.llm.text import SPACED_WORDS, chunks, find_words
from wardflow.session import ensure_checkpoint_dir

TRAINING_ROWS = 40_000
FEATURES = 384
RIDGE = 1e-3
SEED = 7
LEAST_SCORE = 0.3
# Partitions the sample is summed in; each hands one matrix of FEATURES**2 numbers to the driver.
SUMMED_PARTITIONS = 12

_CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": [32, *range(9, 14)],
    "newline": [10], "stop": [33, 46, 63], "comma": [44, 58, 59], "beyond_ascii": range(128, 256),
    "exclamation": [33], "bar": [124], "sign": [35, 36, 37, 38, 42, 43, 60, 61, 62, 64, 94, 95, 96, 126],
}
STATISTICS = ["log_bytes", "log_words", "word_length", "repeated_next", "distinct_words", "word_entropy", *_CLASSES]


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text: logs of lengths, mean word length, shares of words that repeat the one before,
    of distinct words, their entropy against the most possible, and shares of the character classes."""
    out = np.zeros((len(column), len(STATISTICS)))
    for chunk in chunks(column):
        words = find_words(chunk, SPACED_WORDS)
        counts, sizes = words.counts(), np.diff(chunk.offsets)
        rows = out[chunk.first : chunk.first + chunk.rows]
        rows[:, 0], rows[:, 1] = np.log1p(sizes), np.log1p(counts)
        lengths = np.concatenate([[0], np.cumsum(words.end - words.start)])
        rows[:, 2] = np.diff(lengths[words.first]) / np.maximum(counts, 1)
        same = np.concatenate([[0, 0], np.cumsum(words.hash[1:] == words.hash[:-1])]) if len(words.hash) else np.zeros(1)
        first, last = words.first[:-1], words.first[1:]
        inner = np.minimum(first + 1, last)
        rows[:, 3] = (same[last] - same[inner]) / np.maximum(counts, 1)
        for i in np.flatnonzero(counts):
            _, times = np.unique(np.sort(words.hash[first[i] : last[i]]), return_counts=True)
            rows[i, 4] = len(times) / counts[i]
            share = times / counts[i]
            rows[i, 5] = -(share * np.log(share)).sum() / max(1.0, np.log(counts[i]))
        histogram = np.bincount(
            np.repeat(np.arange(chunk.rows) * 256, sizes) + chunk.data, minlength=chunk.rows * 256
        ).reshape(-1, 256)
        for k, members in enumerate(_CLASSES.values()):
            rows[:, 6 + k] = histogram[:, list(members)].sum(axis=1) / np.maximum(sizes, 1)
    return out


@dataclass
class KernelScore:
    """Standardised statistics, random frequencies, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(SEED)
        width = statistics.shape[1]
        frequencies = random.normal(size=(width, FEATURES)) / np.sqrt(width)
        phase = random.uniform(0, 2 * np.pi, FEATURES)
        standard = np.clip((statistics - self.mean) / self.scale, -6, 6)
        waves = np.cos(standard @ frequencies + phase) * np.sqrt(2 / FEATURES)
        return np.hstack([waves, standard / 10, np.ones((len(statistics), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), *self.curve), 0, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=float).reshape(len(column), -1)


def _fit(sample: DataFrame) -> KernelScore | None:
    """Fit on rows `statistics`, `label`, `calibrates`."""
    spread = sample.select(
        *[f(F.col("statistics")[k]).alias(f"{n}{k}") for n, f in (("m", F.avg), ("s", F.stddev_pop)) for k in range(len(STATISTICS))]
    ).first()
    if spread["m0"] is None:
        return None
    model = KernelScore(
        np.array([spread[f"m{k}"] for k in range(len(STATISTICS))]),
        np.array([spread[f"s{k}"] or 1.0 for k in range(len(STATISTICS))]),
    )

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                x = model.features(_matrix(batch.column("statistics")))
                y = np.asarray(batch.column("label"), dtype=float)
                total = total + x.T @ np.hstack([x, y[:, None]])
        if not np.isscalar(total):
            yield pa.record_batch({"sums": pa.array([total.tobytes()], pa.binary())})

    fitted = sample.where("not calibrates").repartition(SUMMED_PARTITIONS)
    parts = fitted.select("statistics", "label").mapInArrow(summed, "sums binary").collect()
    size = FEATURES + len(STATISTICS) + 1
    if parts:
        total = sum(np.frombuffer(p.sums).reshape(size, size + 1) for p in parts)
        rows = total[-1, -2]
        model.weights = np.linalg.solve(total[:, :-1] + RIDGE * rows * np.eye(size) / size, total[:, -1])
    else:
        model.weights = np.zeros(size)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = model.raw(_matrix(batch.column("statistics")))
                yield pa.record_batch({"raw": pa.array(raw), "label": batch.column("label").cast(pa.float64())})

    curve_rows = sample.where("calibrates").select("statistics", "label").mapInArrow(scored, "raw double, label double")
    if curve_rows.isEmpty():
        curve_rows = sample.select("statistics", "label").mapInArrow(scored, "raw double, label double")
    isotonic = IsotonicRegression(featuresCol="raw", labelCol="label").fit(curve_rows)
    model.curve = isotonic.boundaries.toArray(), isotonic.predictions.toArray()
    return model


def _labelled(labels: DataFrame, id_column: str, label_column: str, learns_from: str, rows: int) -> DataFrame:
    marked = labels.select(named(id_column).alias("doc_id"), named(label_column).cast("double").alias("label"))
    return bounded_sample(marked.where("label is not null").where(learns_from), "doc_id", rows)


def _sample(measured: DataFrame, marked: DataFrame) -> DataFrame:
    calibrates = F.pmod(F.xxhash64(F.lit("calibrates"), "doc_id"), F.lit(4)) == 0
    return measured.join(marked, "doc_id").select("statistics", "label", calibrates.alias("calibrates")).checkpoint()


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    learns_from: str = "true",
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """doc_id and score, the probability of label 1, for every row of `docs`.

    `learns_from` is a condition on doc_id that labelled rows must meet to be learned from;
    about `training_rows` of them are used at most.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(named(id_column).alias("doc_id"), named(text_column).alias("text"))
    measured = with_statistics(texts).checkpoint()
    marked = _labelled(labels, id_column, label_column, learns_from, training_rows)
    return with_scores(measured, _fit(_sample(measured, marked)))


def without_poor_quality(
    docs: DataFrame,
    labels: DataFrame,
    least: float = LEAST_SCORE,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """The rows and columns of `docs` whose score is at least `least`, learned from all labelled documents or a sample."""
    ensure_checkpoint_dir(docs.sparkSession)
    marked = _labelled(labels, id_column, label_column, "true", training_rows)
    texts = docs.select(named(id_column).alias("doc_id"), named(text_column).alias("text"))
    # At most about `training_rows` ids and labels, so they may be sent to every task.
    model = _fit(_sample(with_statistics(texts.join(F.broadcast(marked.select("doc_id").distinct()), "doc_id", "left_semi")), marked))
    if model is None:
        return docs
    place = docs.columns.index(text_column)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(model.score(text_statistics(batch.column(place))) >= least))

    return docs.mapInArrow(good, docs.schema)


def with_statistics(texts: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_statistics(batch.column("text"))
            flat = pa.array(values.reshape(-1))
            ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "statistics": pa.ListArray.from_arrays(ends, flat)})

    return texts.mapInArrow(rows, f"doc_id {dict(texts.dtypes)['doc_id']}, statistics array<double>")


def with_scores(measured: DataFrame, model: KernelScore | None) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(_matrix(batch.column("statistics"))) if model and batch.num_rows else np.full(batch.num_rows, 0.5)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(score)})

    return measured.mapInArrow(rows, f"doc_id {dict(measured.dtypes)['doc_id']}, score double")
