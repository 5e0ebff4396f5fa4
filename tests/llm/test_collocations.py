"""Collocations against counts of every phrase of every text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from wardflow.llm.collocations import collocations, sorted_pointers
from wardflow.llm.queries import document_collocations


def _brute_force(docs, least, best, longer=50):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lower = re.sub(r"[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(zip(*(words[k:] for k in range(size))))
    for lang, f in counts.items():
        found = []
        frequent = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        within = Counter()
        for p, n in frequent.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    within[part] = max(within[part], n)
        for p, a in frequent.items():
            if len(p) == 3 or 100 * within[p] < longer * a or not within[p]:
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:best]):
            yield lang, rank + 1, phrase.decode(), -a, l, r, totals[lang], -score


def test_pointers_come_in_order():
    keys = np.random.default_rng(1).integers(0, 9, (3, 40_000)).astype(np.uint64)
    keys[0, :30_000] = 4
    assert (keys[:, sorted_pointers(keys)] == keys[:, np.lexsort(keys[::-1])]).all()


@pytest.mark.parametrize("group,common", [(2_000_000, 1_000_000), (500, 40)])
def test_phrases_of_odd_texts(spark, odd_documents, group, common):
    pick = random.Random(3)
    made_up = ["Aa", "bb", "cc", "é", "\x00x", "dd.", "ee\n", "ff,gg", "a-b", "A\tb", "hh!", "ii"]
    rows = [(pick.choice(["x", "y", None, "und"]), " ".join(pick.choices(made_up, weights=range(12, 0, -1), k=60))) for _ in range(200)]
    rows += [("x", None), (None, ""), ("z", "one"), ("z", ".. !"), *[("x", text) for _, text in odd_documents]]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, word int").repartition(4)
    found = collocations(table, least=4, best=150, group=group, common=common)
    assert sorted(map(tuple, found.collect())) == sorted(_brute_force(rows, 4, 150))
    assert collocations(table.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_phrases_of_stored_documents(spark, data_root, tables):
    rows = spark.read.parquet(f"{data_root}/{tables}/documents.parquet").select("lang", "text").collect()
    found = document_collocations(spark, str(data_root / tables))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {t for _, t in found.dtypes} == {"string", "bigint"}
    assert sorted(map(tuple, found.collect())) == sorted(_brute_force(rows, 10, 2000))
