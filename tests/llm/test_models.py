"""Held-out accuracy of the text models, and their defined results on odd rows."""

from __future__ import annotations

import pytest

from wardflow.llm import toxicity
from wardflow.llm.language import languages
from wardflow.llm.quality import quality_scores, without_poor_quality
from wardflow.llm.queries import document_languages, document_quality, document_toxicity
from wardflow.llm.text import ALNUM_WORDS, chunks, find_words
from wardflow.llm.toxicity import BlockMaxIndex, ExampleIndex, Terms, toxicity_scores, word_terms
from wardflow.sources.tables import read_table

import numpy as np
import pyarrow as pa


@pytest.fixture(scope="module")
def stored(data_root) -> str:
    return str(data_root / "sf0.1")


def held_out(spark, stored, query, label):
    found = query(spark, stored).where("held_out").join(read_table(spark, stored, "labels"), "doc_id")
    rows = found.select("predicted", label).collect()
    right = sum(p and y for p, y in rows)
    return right / max(1, sum(y for _, y in rows)), right / max(1, sum(p for p, _ in rows)), sum(p == y for p, y in rows) / len(rows)


def test_quality_held_out(spark, stored):
    assert held_out(spark, stored, document_quality, "quality")[2] >= 0.97


def test_toxicity_held_out(spark, stored):
    recall, precision, _ = held_out(spark, stored, document_toxicity, "toxic")
    assert recall >= 0.85 and precision >= 0.95


def test_language_held_out(spark, stored):
    found = document_languages(spark, stored).where("held_out")
    rows = found.join(read_table(spark, stored, "documents").select("doc_id", "lang"), "doc_id").select("lang", "lang_pred").collect()
    assert sum(a == b for a, b in rows) / len(rows) >= 0.97


def test_odd_rows_get_a_result(spark, documents, no_documents):
    labels = spark.createDataFrame([(1, 1, 0), (3, 0, 1), (3, None, None), (99, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    n = documents.count()
    for scores in (quality_scores, toxicity_scores):
        for marked in (labels, labels.limit(0)):
            rows = scores(documents, marked).collect()
            assert len(rows) == n and all(0 <= r.score <= 1 for r in rows)
        assert scores(no_documents, labels).count() == 0
    assert without_poor_quality(documents, labels.limit(0)).count() == n


def test_language_of_odd_rows(spark):
    # Made-up languages.
    rows = [(k, "ab ba abba " * 5, "aa") for k in range(6)] + [(10 + k, "xy yx yxxy " * 5, "bb") for k in range(6)]
    rows += [(20, None, None), (21, "", "aa"), (22, "12 ?! 3", None), (None, "ab abba", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in languages(docs).collect()}
    assert got[0][0] == "aa" and got[10][0] == "bb" and got[None][0] == "aa"
    assert got[20] == got[21] == got[22] == ("und", 0.0)
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert {r.lang_pred for r in languages(unlabelled).collect()} == {"und"}


def test_nearest_examples_are_exact():
    random = np.random.default_rng(5)
    dense = np.where(random.random((500, 12)) < 0.3, random.random((500, 12)), 0)
    example, term = np.nonzero(dense)
    index = BlockMaxIndex(example, term, dense[example, term], 500, 12)
    vectors = np.where(random.random((50, 12)) < 0.3, random.random((50, 12)), 0)
    vectors[7] = 0
    exact = vectors @ dense.T
    best, value = index.nearest(vectors, 15)
    assert np.allclose(value, -np.sort(-exact, axis=1)[:, :15], atol=2e-5)
    for row in range(50):
        near = value[row] > 0
        assert near.sum() == min(15, (exact[row] > 5e-6).sum())
        assert len(set(best[row][near])) == near.sum()
        assert np.allclose(value[row][near], exact[row][best[row][near]], atol=1e-5)


def test_a_copy_of_a_toxic_example_is_found_without_common_toxic_words(spark):
    # Made-up texts: every toxic one has words of its own.
    rows = [(k, " ".join(f"w{k}x{j} common{j}" for j in range(12))) for k in range(60)]
    docs = spark.createDataFrame([*rows, (100, rows[7][1]), (101, rows[8][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 10 == 7)) for k in range(60)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity_scores(docs, labels).collect()}
    assert got[100].evidence[0].doc_id == 7 and got[100].evidence[0].similarity > 0.999
    assert got[101].evidence[0].doc_id == 8 and got[100].score > got[101].score


def test_cosines_are_over_all_words(monkeypatch):
    monkeypatch.setattr(toxicity, "COLUMNS", 5)
    random = np.random.default_rng(6)
    texts = [" ".join(f"w{int(w)}" for w in random.zipf(1.4, 40) % 500) for _ in range(330)]
    examples, asked = (next(chunks(pa.array(t))) for t in (texts[:300], texts[290:]))
    text, word = word_terms(examples, find_words(examples, ALNUM_WORDS))
    index = ExampleIndex((np.zeros(0, np.int64),) * 2, np.split(word, np.searchsorted(text, np.arange(1, 300))), 0)
    index.open()
    best, value = index.nearest(asked, Terms([]), 15)
    held = [{(w, n) for w in t.split() for n in (1, 2, 4) if t.split().count(w) >= n} for t in texts]
    seen = {t: sum(t in h for h in held[:300]) for h in held for t in h}
    squares = {t: (np.log(301 / (1 + n)) + 1) ** 2 for t, n in seen.items()}
    size = [sum(squares[t] for t in h) ** 0.5 for h in held]
    for row in range(40):
        exact = np.array([sum(squares[t] for t in held[290 + row] & held[e]) / size[290 + row] / size[e] for e in range(300)])
        assert np.allclose(value[row], -np.sort(-exact)[:15], atol=3e-5) and np.allclose(value[row], exact[best[row]], atol=3e-5)


def test_short_texts_and_equal_examples(spark):
    """Made-up short texts without a repeated word, in one-row partitions; equal examples with different labels."""
    rows = [(k, "you are a nice person") for k in range(41)] + [(50, "quite another line"), (51, "gone fishing")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(20)
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)] + [(50, 0), (51, 0)], "doc_id long, toxic int")
    scores = {r.doc_id: r for r in toxicity_scores(docs, labels).collect()}
    assert 0.45 <= scores[40].score <= 0.55 and scores[50].score < 0.2
    assert [(e.doc_id, e.label) for e in scores[40].evidence] == [(0, 0.5)]
