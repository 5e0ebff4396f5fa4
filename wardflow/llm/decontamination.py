"""Benchmark decontamination by winnowed fingerprints.

A shared span is a run of `WINDOW` words that also occurs in a benchmark item.
Every such run is represented by its fingerprint, the smallest hash of the
`GRAM`-word grams inside it, so equal runs always have equal fingerprints and
no shared run is missed. Fingerprints of documents are first tried against a
fixed-size bit table of the benchmark's fingerprints inside the scan; what
passes is joined with the benchmark on fingerprint and hash of the whole run,
and runs that hold are merged into the spans of each document.

A benchmark item with fewer words than a window is one window of its own
length. Null and empty texts have no words. Items with a null id are ignored;
each document row is judged on its own, also where ids repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.bit_table import bit_table, passes
from wardflow.llm.exact_duplicates import named
from wardflow.llm.text import ALNUM_WORDS, Words, chunks, find_words, grams, mixed

WINDOW = 10
GRAM = 5


def windows(words: Words, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and fingerprint of every run of `length` words inside one text."""
    at, run = grams(words, length)
    gram = min(gram, length)
    gram_at, gram_hash = grams(words, gram)
    by_word = np.full(len(words.hash), np.iinfo(np.uint64).max, np.uint64)
    by_word[gram_at] = gram_hash
    least = by_word[at]
    for k in range(1, length - gram + 1):
        np.minimum(least, by_word[at + k], out=least)
    return at, run, least


def _benchmark_windows(window: int, gram: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                words = find_words(chunk, ALNUM_WORDS)
                counts = words.counts()
                for length in np.unique(np.minimum(counts[counts > 0], window)):
                    at, run, least = windows(words, int(length), gram)
                    text = np.searchsorted(words.first, at, "right") - 1
                    own = counts[text] == length if length < window else np.ones(len(at), bool)
                    yield pa.record_batch(
                        {
                            "item": batch.column("item").take(pa.array(chunk.first + text[own])),
                            "length": pa.array(np.full(own.sum(), length, np.int32)),
                            "fingerprint": pa.array(least[own].view(np.int64)),
                            "run": pa.array(run[own].view(np.int64)),
                        }
                    )

    return rows


def _document_windows(lengths: list[int], gram: int, table: np.ndarray):
    """Per document one row with length 0 and its number of words, then its runs that the bit table lets through."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row").to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column("text")):
                words = find_words(chunk, ALNUM_WORDS)
                own = row[chunk.first : chunk.first + chunk.rows]
                none = np.zeros(chunk.rows, np.int64)
                yield pa.record_batch(
                    {
                        "row": pa.array(own),
                        "length": pa.array(none.astype(np.int32)),
                        # Never equal to a benchmark run, whose length is over 0; spread evenly for the join.
                        "fingerprint": pa.array(mixed(own.astype(np.uint64)).view(np.int64)),
                        "run": pa.array(none),
                        "start": pa.array(words.counts().astype(np.int64)),
                        "doc_id": batch.column("doc_id").slice(chunk.first, chunk.rows),
                    }
                )
                for length in lengths:
                    at, run, least = windows(words, length, gram)
                    maybe = passes(table, least)
                    at, run, least = at[maybe], run[maybe], least[maybe]
                    if not len(at):
                        continue
                    text = np.searchsorted(words.first, at, "right") - 1
                    yield pa.record_batch(
                        {
                            "row": pa.array(own[text]),
                            "length": pa.array(np.full(len(at), length, np.int32)),
                            "fingerprint": pa.array(least.view(np.int64)),
                            "run": pa.array(run.view(np.int64)),
                            "start": pa.array(at - words.first[text]),
                            "doc_id": pa.nulls(len(at), batch.schema.field("doc_id").type),
                        }
                    )

    return rows


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW,
    gram: int = GRAM,
) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (words inside any shared run), spans
    (merged [start, end) word ranges) and items (ids of the items with a run in the document, as sorted strings).
    """
    index = (
        benchmark.select(named(item_column).cast("string").alias("item"), named(item_text_column).alias("text"))
        .where("item is not null")
        .mapInArrow(_benchmark_windows(window, gram), "item string, length int, fingerprint long, run long")
        .distinct()
    )
    lengths = sorted(r.length for r in index.select("length").distinct().collect())
    found = docs.select(
        F.monotonically_increasing_id().alias("row"),
        named(id_column).alias("doc_id"),
        named(text_column).alias("text"),
    )
    kind = dict(found.dtypes)["doc_id"]
    found = found.mapInArrow(
        _document_windows(lengths, gram, bit_table(index, "fingerprint")),
        f"row long, length int, fingerprint long, run long, start long, doc_id {kind}",
    )
    # Runs shared by many items are one row here, however many items hold them.
    runs = index.groupBy("length", "fingerprint", "run").agg(F.collect_set("item").alias("items"))
    per_row = (
        found.join(runs, ["length", "fingerprint", "run"], "left")
        .where("length = 0 or items is not null")
        .groupBy("row")
        .agg(
            F.first(F.when(F.col("length") == 0, F.struct("doc_id", "start")), ignorenulls=True).alias("doc"),
            F.collect_set(F.when(F.col("length") > 0, F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("runs"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    return per_row.select(
        "doc.doc_id", F.col("doc.start").alias("n_words"), merged_spans(F.array_sort("runs")).alias("spans"), "items"
    ).select(
        "doc_id",
        "n_words",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_hit"),
        "spans",
        "items",
    )


def merged_spans(runs):
    """Sorted [start, end) structs with touching and overlapping ones joined, in one pass over the array."""
    kind = "array<struct<start:bigint,end:bigint>>"
    opens = F.filter(
        F.transform(runs, lambda r, i: F.struct(r["start"].alias("start"), i.alias("i"))),
        lambda r: (r["i"] == 0) | (F.get(runs, r["i"] - 1)["end"] < r["start"]),
    )
    # Runs of several lengths may nest, so an opening also has to lie beyond every earlier end.
    reach = lambda i: F.array_max(F.transform(F.slice(runs, 1, i), lambda r: r["end"]))
    opens = F.filter(opens, lambda r: (r["i"] == 0) | (reach(r["i"]) < r["start"]))
    return F.transform(
        opens,
        lambda r, i: F.struct(
            r["start"].alias("start"),
            F.when(i + 1 < F.size(opens), reach(F.get(opens, i + 1)["i"])).otherwise(reach(F.size(runs))).alias("end"),
        ),
    ).cast(kind)


def without_contamination(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", **settings
) -> DataFrame:
    """The input's rows and columns without the documents that hold a run of a benchmark item."""
    kept = contamination(
        docs.select(F.struct(*[named(c) for c in docs.columns]).alias("doc_id"), named(text_column).alias("text")),
        benchmark, **settings,
    )
    return kept.where("n_hit = 0").select("doc_id.*")
