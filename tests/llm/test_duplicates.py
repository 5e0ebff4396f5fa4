"""Exact and near duplicates and repeated passages against brute force."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from wardflow.llm.exact_duplicates import duplicate_classes, without_duplicates
from wardflow.llm.near_duplicates import near_duplicate_classes, without_near_duplicates
from wardflow.llm.repeated_text import without_repeats


def evened(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_classes(documents, odd_documents):
    sizes = Counter(evened(t) for _, t in odd_documents)
    least = {}
    for i, t in odd_documents:
        least[evened(t)] = min(filter(lambda x: x is not None, (least.get(evened(t)), i)), default=None)
    expected = Counter((i, least[evened(t)], sizes[evened(t)]) for i, t in odd_documents)
    # A digest that is the same for all texts must not merge any.
    for digest in ({}, {"digest": lambda t: F.lit(1)}):
        rows = duplicate_classes(documents, **digest).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size) for r in rows) == expected
        assert sum(r.kept for r in rows) == len(sizes)


def test_exact_filter_keeps_columns(documents, no_documents, odd_documents):
    kept = without_duplicates(documents)
    assert kept.columns == documents.columns
    assert Counter(evened(r.text) for r in kept.collect()) == Counter({evened(t): 1 for _, t in odd_documents})
    assert without_duplicates(no_documents).count() == 0


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def brute_components(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    ids = {}
    for i, (doc_id, _) in enumerate(rows):
        ids.setdefault(root(i), []).append(doc_id)
    return Counter(
        (d, len(sets[i]), min((x for x in ids[root(i)] if x is not None), default=None)) for i, (d, _) in enumerate(rows)
    )


def test_near_classes(spark, documents, odd_documents):
    # Besides the odd rows, a group whose members drift apart, so that only some pairs are linked.
    drifting, words = [], odd_documents[0][1].split(" ")
    for k in range(60):
        words = words[:]
        words[(k * 37) % 300] = f"w{k}"
        words[(k * 91 + 5) % 300] = f"v{k}"
        drifting.append((1000 + (k * 17) % 60, " ".join(words)))
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(drifting, "doc_id long, text string"))
    for size, percent in ((3, 90), (5, 80)):
        found = near_duplicate_classes(docs, shingle=size, percent=percent)
        got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect())
        assert got == brute_components(odd_documents + drifting, size, percent)


def test_near_filter_keeps_one_of_each_class(documents, no_documents, odd_documents):
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns
    with_words = {(i, n, c) for i, n, c in brute_components(odd_documents, 5, 80) if n}
    rows = kept.collect()
    assert len([r for r in rows if shingles(r.text, 5)]) == len({c for _, _, c in with_words}) + 1  # id 40 names two texts
    assert without_near_duplicates(no_documents).count() == 0


def test_repeated_passages(documents, no_documents, odd_documents):
    span = 200
    data = [(t or "").encode() for _, t in odd_documents]
    seen = Counter(d[i : i + span] for d in data for i in range(len(d) - span + 1))
    expected = Counter()
    for (doc_id, _), d in zip(odd_documents, data):
        cut = bytearray(len(d))
        for i in range(len(d) - span + 1):
            if seen[d[i : i + span]] > 1:
                cut[i : i + span] = b"1" * span
        expected[doc_id, len(d), bytes(c for c, x in zip(d, cut) if not x)] += 1
    got = Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in without_repeats(documents).collect())
    assert got == expected
    assert without_repeats(no_documents).count() == 0
