"""Shared word runs against brute force."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from wardflow.llm.decontamination import contamination, without_contamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def items(odd_documents):
    """Made-up items: passages of the documents, short ones, one split by signs, and rows to ignore."""
    long, shared = words(odd_documents[0][1]), words(odd_documents[5][1])
    return [
        (1, " ".join(long[20:45])), (2, "- ".join(long[100:110]).upper()), (3, " ".join(long[200:209])), (10, " ".join(shared[45:70])),
        (4, "two words"), (5, "one"), (6, None), (7, ""), (8, "not in any document at all, not even a part of it"), (1, " ".join(long[20:45])),
    ]


def test_contamination(spark, documents, no_documents, odd_documents, items):
    runs = {}
    for item, text in items:
        w = words(text)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            runs.setdefault(tuple(w[i : i + size]), set()).add(str(item))
    expected = Counter()
    for doc_id, text in odd_documents:
        w, hit, found = words(text), set(), set()
        for size in {len(r) for r in runs}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in runs:
                    hit |= set(range(i, i + size))
                    found |= runs[tuple(w[i : i + size])]
        expected[doc_id, len(w), len(hit), tuple(sorted(found))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(documents, benchmark)
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.items)) for r in got.collect()) == expected
    kept = without_contamination(documents, benchmark)
    assert kept.columns == documents.columns
    assert kept.count() == sum(n for (_, _, hit, _), n in expected.items() if not hit)
    assert contamination(no_documents, benchmark).count() == 0
    assert contamination(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0
