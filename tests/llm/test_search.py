"""Nearest vectors and ranked documents against brute force over all rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.llm.nearest_vectors import nearest_vectors
from wardflow.llm.queries import benchmark_search, nearest_embeddings
from wardflow.llm.ranked_search import ranked_documents


def _brute_force(rows, asks, k):
    """query, rank, vector and distance of the nearest, over vectors that may take part."""
    usable = {}
    for key, vector in sorted(((r[0], r[1]) for r in rows if r[0] is not None and r[1] is not None), key=str):
        numbers = np.array([np.nan if v is None else v for v in vector], float)
        if np.isfinite(numbers).all() and numbers.any():
            usable[key] = numbers
    for q in filter(asks, usable):
        near = [(float(np.sqrt(((v - usable[q]) ** 2).sum())), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
        for rank, (distance, i) in enumerate(sorted(near)[:k]):
            yield q, rank + 1, i, round(distance, 9)


def _rounded(df):
    return sorted((r["query_id"], r["rank"], r["vec_id"], round(r["score"], 9)) for r in df.collect())


@pytest.mark.parametrize("group", [7, 8192])
def test_nearest_of_odd_vectors(spark, group):
    """Made-up vectors: copies, ties, zeros, gaps, other lengths and sizes far apart."""
    rng = np.random.default_rng(5)
    rows = [(i, (rng.integers(-2, 3, 6) * 10.0 ** (i % 3)).tolist()) for i in range(150)]
    rows += [(200 + i, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]) for i in range(40)]
    rows += [(300, None), (301, [0.0] * 6), (302, [None] + [1.0] * 5), (303, [float("nan")] * 6), (304, [float("inf")] * 6)]
    rows += [(310, []), (320, [1.0, 2.0]), (330, [1.0, 2.5]), (None, [1.0] * 6), rows[3]]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, part string")
    found = nearest_vectors(table, F.col("vec_id") % 10 == 0, k=5, group=group)
    assert _rounded(found) == sorted(_brute_force(rows, lambda i: i % 10 == 0, 5))
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_nearest_of_stored_vectors(spark, data_root, tables):
    rows = spark.read.parquet(f"{data_root}/{tables}/embeddings.parquet").select("vec_id", "embedding").collect()
    found = nearest_embeddings(spark, str(data_root / tables))
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert _rounded(found) == sorted(_brute_force(rows, lambda i: i % 100 == 0, 10))


TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [] if text is None else TERM.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), text.encode()))


def _best_documents(docs, items, best):
    """item, rank, document and score, by scoring every document."""
    held = [(i, Counter(t)) for i, t in ((i, _terms(text)) for i, text in docs) if t]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    for item in {i for i, _ in items}:
        terms = Counter(_terms(min((t for i, t in items if i == item and t is not None), default=None)))
        scores = []
        for i, uses in held:
            m = 75 + 25 * uses.total() * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
            score = sum(n * weight(t) * (10**9 * uses[t] // (1000 * uses[t] + 12 * m)) for t, n in terms.items() if t in uses)
            if score and i is not None:
                scores.append((-score, i))
        for rank, (score, i) in enumerate(sorted(scores)[:best]):
            yield item, rank + 1, i, -score


@pytest.mark.parametrize("query_chars", [1 << 18, 300])
def test_best_of_odd_documents(spark, documents, odd_documents, query_chars):
    items = [(k, odd_documents[k][1]) for k in (0, 4, 9, 15)] + [(20, "Ban KEL é ñ it it"), (21, None), (22, "..."), (None, "one"), (23, "one")]
    items += [items[0], (24, "unheard of")]
    queries = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string")
    found = ranked_documents(documents, queries, best=5, query_chars=query_chars)
    assert Counter(map(tuple, found.collect())) == Counter(_best_documents(odd_documents, items, 5))
    assert ranked_documents(documents.limit(0), queries).count() == 0
    assert ranked_documents(documents, queries.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_best_of_stored_documents(spark, data_root, tables):
    read = lambda name, *columns: list(map(tuple, spark.read.parquet(f"{data_root}/{tables}/{name}.parquet").select(*columns).collect()))
    expected = _best_documents(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"), 20)
    found = benchmark_search(spark, str(data_root / tables))
    assert dict(found.dtypes) == {"item_id": "bigint", "rank": "int", "doc_id": "bigint", "score": "bigint"}
    assert Counter(map(tuple, found.collect())) == Counter(expected)
