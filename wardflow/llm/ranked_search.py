"""The best documents for each of a set of query texts, by exact whole-number scores.

A document is a vector of impacts, one per query term that it holds: how often it holds
the term against its length. A score is the product of that vector with the query's term
weights. Vectors are taken in order of their length and cut into buckets. A bucket whose
longest vector cannot reach a query's best scores so far, by the inequality of Cauchy and
Schwarz, is skipped for that query, and so are all later ones. Inside a bucket, a document's
impacts of the query's heaviest terms, with a bound for the others, leave few documents,
which are scored exactly in whole numbers.

Terms are runs of ASCII letters and digits and of characters beyond ASCII; only A to Z are
lower-cased. Null and empty texts hold none and don't count as documents. Documents
without an id count, but are never returned. Rows that repeat a document's id are documents
of their own; of several texts of one query id, the first in order counts.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.exact_duplicates import named
from wardflow.llm.text import ALNUM_WORDS, Chunk, chunks, find_words

# Queries whose texts have about so many characters are searched for at once: what every task is sent.
QUERY_CHARS = 1 << 18
# Documents in a bucket, and a query's heaviest terms that are looked at first.
BUCKET, HEAVIEST = 64, 8
# Impacts are at most this; a term adds its weight times the impact.
SCALE = 1_000_000_000


class Queries:
    """The terms of all queries in order, and each query's terms with how often it holds them."""

    def __init__(self, texts: list[str | None]):
        per_text = []
        for chunk in chunks(pa.array(texts, pa.string())):
            words = find_words(chunk, ALNUM_WORDS)
            per_text += np.split(words.hash, words.first[1:-1])
        held = [np.unique(words, return_counts=True) for words in per_text]
        self.terms = np.unique(np.concatenate([h for h, _ in held])) if held else np.zeros(0, np.uint64)
        self.of = [(np.searchsorted(self.terms, h), n) for h, n in held]
        self.flags = np.zeros(1 << 16, bool)
        self.flags[(self.terms >> np.uint64(48)).astype(np.int64)] = True

    def held_by(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Terms in each text of a chunk, and text, query term and number of uses of every query term held."""
        words = find_words(chunk, ALNUM_WORDS)
        maybe = np.flatnonzero(self.flags[(words.hash >> np.uint64(48)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.terms, words.hash[maybe]), len(self.terms) - 1)
        own = self.terms[place] == words.hash[maybe]
        text = np.searchsorted(words.first, maybe[own], "right") - 1
        pairs, uses = np.unique(text * len(self.terms) + place[own], return_counts=True)
        return words.counts(), pairs // len(self.terms), pairs % len(self.terms), uses


class Search:
    """The best documents so far of every query, over the documents seen."""

    def __init__(self, queries: Queries, weight: np.ndarray, best: int):
        self.best = best
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in queries.of]
        self.limit = np.ones(len(queries.of))  # the least score that counts
        self.terms = [t for t, _ in queries.of]
        self.weights = [weight[t] * n for t, n in queries.of]
        self.length = np.array([math.sqrt(float((w.astype(float) ** 2).sum())) for w in self.weights])
        self.heavy = np.zeros((len(queries.of), HEAVIEST), np.int64)
        self.heavy_weight = np.zeros((len(queries.of), HEAVIEST))
        for q, (terms, weights) in enumerate(zip(self.terms, self.weights)):
            first = np.argsort(-weights, kind="stable")[:HEAVIEST]
            self.heavy[q, : len(first)], self.heavy_weight[q, : len(first)] = terms[first], weights[first]
        self.rest = np.sqrt(np.maximum(self.length**2 - (self.heavy_weight**2).sum(axis=1), 0))

    def add(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, width: int) -> None:
        """Look at documents: their ids, and document, term and impact of every query term held, in order of documents."""
        length = np.sqrt(np.bincount(doc, impact.astype(float) ** 2, len(ids)))
        order = np.argsort(-length, kind="stable")
        order = order[length[order] > 0]
        first = np.searchsorted(doc, np.arange(len(ids) + 1))
        for start in range(0, len(order), BUCKET):
            docs = order[start : start + BUCKET]
            # Sums in double precision are a little off.
            active = np.flatnonzero(self.length * length[docs[0]] * (1 + 1e-9) >= self.limit)
            if not len(active):
                return
            sizes = first[docs + 1] - first[docs]
            row = np.repeat(np.arange(len(docs)), sizes)
            at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first[docs], sizes)
            impacts = np.zeros((len(docs), width), np.int64)
            impacts[row, term[at]] = impact[at]

            heavy = impacts[:, self.heavy[active]].astype(float) * (self.heavy_weight[active] > 0)
            known = (heavy * self.heavy_weight[active]).sum(axis=2)
            others = np.sqrt(np.maximum(length[docs, None] ** 2 * (1 + 1e-9) - (heavy**2).sum(axis=2), 0))
            reached = (known + others * self.rest[active]) * (1 + 1e-9) >= self.limit[active]
            for k in np.flatnonzero(reached.any(axis=0)):
                self._score(active[k], ids[docs[reached[:, k]]], impacts[reached[:, k]])

    def _score(self, query: int, ids: np.ndarray, impacts: np.ndarray) -> None:
        scores = impacts[:, self.terms[query]] @ self.weights[query]
        heap = self.heaps[query]
        good = scores >= self.limit[query]
        for entry in zip(scores[good].tolist(), (-ids[good]).tolist()):
            if len(heap) < self.best:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)
        if len(heap) == self.best:
            self.limit[query] = heap[0][0]


def _search(docs: DataFrame, queries: Queries, best: int) -> DataFrame:
    """query (its number), doc_id and score of each query's best documents of every task."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Documents that hold each term, then all documents and all their terms.
        totals = np.zeros(len(queries.terms) + 2, np.int64)
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                sizes, _, term, _ = queries.held_by(chunk)
                totals[:-2] += np.bincount(term, minlength=len(queries.terms))
                totals[-2:] += (sizes > 0).sum(), sizes.sum()
        yield pa.record_batch({"term": pa.array(np.arange(len(totals))), "n": pa.array(totals)})

    sums = docs.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(len(queries.terms) + 2, np.int64)
    for r in sums:
        totals[r["term"]] = r["n"]
    *holding, n_docs, n_terms = totals.tolist()
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding], np.int64)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(queries, weight, best)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column("text")):
                sizes, doc, term, uses = queries.held_by(chunk)
                norm = 75 + 25 * sizes * n_docs // max(n_terms, 1)
                impact = SCALE * uses // (1000 * uses + 12 * norm[doc])
                search.add(ids[chunk.first : chunk.first + chunk.rows], doc, term, impact, len(queries.terms))
        found = [(q, -doc, score) for q, heap in enumerate(search.heaps) for score, doc in heap]
        columns = zip(*found) if found else ((), (), ())
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    named_docs = docs.where("doc_id is not null")
    return named_docs.mapInArrow(searched, "query long, doc_id long, score long")


def ranked_documents(
    docs: DataFrame,
    queries: DataFrame,
    best: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_text_column: str = "text",
    query_chars: int = QUERY_CHARS,
) -> DataFrame:
    """item_id, rank, doc_id and score of the `best` highest-scoring documents of each query, ties by id.

    Documents with score 0 are left out. Queries are searched for in portions of about
    `query_chars` characters, each in one pass over the documents after one that counts.
    """
    texts = docs.select(named(id_column).cast("long").alias("doc_id"), named(text_column).alias("text"))
    asked = queries.groupBy(named(query_id_column).alias("item_id")).agg(F.min(named(query_text_column)).alias("text"))
    kind = dict(asked.dtypes)["item_id"]
    total = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    portions = max(1, math.ceil(total / query_chars))
    portion = F.pmod(F.xxhash64("item_id"), F.lit(portions))
    results = []
    for number in range(portions):
        rows = asked.where((portion == number) & F.col("text").isNotNull()).collect()
        items = Queries([r["text"] for r in rows])
        if not len(items.terms):
            continue
        # As many rows as queries in the portion.
        ids = docs.sparkSession.createDataFrame([(q, r["item_id"]) for q, r in enumerate(rows)], f"query long, item_id {kind}")
        ranked = _search(texts, items, best).withColumn(
            "rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        )
        results.append(ranked.where(F.col("rank") <= best).join(F.broadcast(ids), "query"))
    if not results:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, results).select("item_id", "rank", "doc_id", "score")
