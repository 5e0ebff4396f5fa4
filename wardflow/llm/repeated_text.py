"""Removal of every passage of `SPAN` bytes that occurs twice in the corpus, by prefix-free parsing.

Parse. The window of SPAN bytes at each position has a trigger: its gram with
the smallest rolling hash. Neighbouring windows with the same trigger form a
phrase. Phrases overlap by SPAN - 1 bytes, so each window lies in exactly one
phrase, and equal windows have equal triggers wherever they occur.

Dictionary. Equal phrases are one dictionary entry. If an entry occurs twice,
all its windows are repeated; if its trigger occurs once, none is. Where a
trigger has several entries, their suffixes, cut at SPAN bytes, are put in
order, and equal neighbours are repeats. All repeated windows of a phrase hold
its trigger, so they cover one range.

Counts are by hash and combined in the map tasks, so a passage in a third of
all documents is a handful of rows per task. An entry that occurs often is put
in order from one of its places. A trigger with very many entries is spread
over tasks by the content of its windows. Texts that lose something move once,
to meet their ranges. Null text is empty. Rows that repeat id and text are two
occurrences, and both lose the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.bit_table import bit_table, passes
from wardflow.llm.exact_duplicates import named
from wardflow.llm.text import BYTE_CODES, Chunk, PrefixHash, chunks, mixed
from wardflow.session import ensure_checkpoint_dir

SPAN = 200
GRAM = 64
# Most entries of one trigger that a single task compares.
TOGETHER = 4096


@dataclass
class Phrases:
    """Phrases of a chunk: text, first window, number of windows, hashes of trigger and content."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    trigger: np.ndarray
    content: np.ndarray
    bytes: PrefixHash


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of `width` values, from running minima inside blocks of that width."""
    blocks = np.full((-(-len(values) // width), width), np.iinfo(np.uint64).max, np.uint64)
    blocks.reshape(-1)[: len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def phrases(chunk: Chunk, span: int, gram: int) -> Phrases:
    hashes = PrefixHash(BYTE_CODES[chunk.data])
    n = len(chunk.data)
    none = np.zeros(0, np.int64)
    if n < span:
        return Phrases(none, none, none, none.view(np.uint64), none.view(np.uint64), hashes)
    at = np.arange(n - gram + 1)
    grams = hashes.ranges(at, at + gram)
    # The place takes the low bits, so that the first of equal grams is the trigger.
    bits = np.uint64(int(n).bit_length())
    place = sliding_minimum((grams >> bits << bits) | at.astype(np.uint64), span - gram + 1) & ((np.uint64(1) << bits) - np.uint64(1))
    text = np.repeat(np.arange(chunk.rows), np.diff(chunk.offsets))[: len(place)]
    inside = np.arange(len(place)) + span <= chunk.offsets[text + 1]
    starts = inside.copy()
    starts[1:] &= (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(starts)
    counted = np.append(0, np.cumsum(inside))
    windows = np.diff(np.append(counted[start], counted[-1]))
    return Phrases(
        text[start], start, windows, grams[place[start].astype(np.int64)], hashes.ranges(start, start + windows + span - 1), hashes
    )


def _rows(span: int, gram: int, emit):
    """An Arrow task that yields the columns `emit(chunk, phrases, row, start in the text)` for every chunk."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            row = np.asarray(batch.column("row"))
            for chunk in chunks(batch.column("text"), 1 << 20):
                found = phrases(chunk, span, gram)
                columns = emit(chunk, found, row[chunk.first + found.text], found.start - chunk.offsets[found.text], seen)
                yield pa.record_batch(
                    {k: v if isinstance(v, pa.Array) else pa.array(v.view(np.int64)) for k, v in columns.items()}
                )

    return rows


# Entries compared at once by a task, besides those of one trigger.
_ENTRIES = 1 << 13


def _repeats_in_order(span: int):
    """For entries in order of their triggers: the range of each that other entries of its trigger hold too."""

    def compared(held: pa.Table) -> pa.RecordBatch:
        texts = held.column("entry").combine_chunks().cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data, offsets = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
        windows = np.diff(offsets) - span + 1
        entry = np.repeat(np.arange(len(windows)), windows)
        step = np.arange(len(entry)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = offsets[entry] + step
        trigger = np.asarray(held.column("trigger")).view(np.uint64)[entry]
        suffix = PrefixHash(BYTE_CODES[data]).ranges(at, at + span) ^ mixed(trigger)
        order = np.argsort(suffix)
        same = suffix[order][1:] == suffix[order][:-1]
        twice = np.zeros(len(entry), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        entry, step = entry[twice], step[twice]
        edge = np.append(True, entry[1:] != entry[:-1])
        first, last = np.flatnonzero(edge[: len(entry)]), np.flatnonzero(np.append(edge[1:], True)[: len(entry)])
        start = np.asarray(held.column("start"))[entry[first]]
        return pa.record_batch(
            {
                "row": pa.array(np.asarray(held.column("row"))[entry[first]]),
                "start": pa.array(start + step[first]),
                "end": pa.array(start + step[last] + span),
            }
        )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, _ENTRIES):
                held.append(batch.slice(first, _ENTRIES))
                count += held[-1].num_rows
                if count < _ENTRIES:
                    continue
                table = pa.Table.from_batches(held)
                trigger = np.asarray(table.column("trigger"))
                # The last trigger may go on in the next rows.
                cut = int(np.searchsorted(trigger, trigger[-1]))
                if cut:
                    yield compared(table.slice(0, cut))
                held, count = table.slice(cut).to_batches(), count - cut
        if count:
            yield compared(pa.Table.from_batches(held))

    return rows


def repeated_ranges(texts: DataFrame, span: int = SPAN, gram: int = GRAM, together: int = TOGETHER) -> DataFrame:
    """For rows `row`, `text`: the byte ranges `start`, `end` covered by strings of `span` bytes that start elsewhere too."""
    parsed = lambda emit, schema: texts.mapInArrow(_rows(span, gram, emit), schema)
    content_of = lambda p: mixed(p.content + p.trigger)
    place_of = lambda row, start: mixed(row.view(np.uint64) + start.astype(np.uint64))

    triggers = (
        parsed(lambda chunk, p, row, start, seen: {"trigger": p.trigger, "content": content_of(p)}, "trigger long, content long")
        .groupBy("trigger")
        .agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("least"), F.max("content").alias("most"))
        .where("n > 1")
        .select("trigger", (F.col("least") != F.col("most")).alias("several"))
        .checkpoint()
    )
    shared, several = bit_table(triggers, "trigger"), bit_table(triggers.where("several"), "trigger")

    def entries_of_several(chunk, p, row, start, seen):
        k = passes(several, p.trigger)
        return {"trigger": p.trigger[k], "content": content_of(p)[k], "place": place_of(row, start)[k]}

    entries = (
        parsed(entries_of_several, "trigger long, content long, place long")
        .groupBy("trigger", "content")
        .agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("place"))
        .checkpoint()
    )
    repeated = entries.where("n > 1").select(F.col("content").alias("key"))
    known = bit_table(repeated, "key")

    def taken_as_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(known, np.asarray(batch.column("content")).view(np.uint64)))).select(["place"])

    # One place for each entry that passes as repeated, also for those that pass by chance.
    chosen = bit_table(entries.select("content", "place").mapInArrow(taken_as_known, "place long"), "place")
    crowded = bit_table(entries.groupBy("trigger").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > together), "trigger")

    # Phrases that are repeated as a whole: by their trigger if it has one entry, else by their content.
    def whole_phrases(chunk, p, row, start, seen):
        by_content = passes(several, p.trigger)
        key = np.where(by_content, content_of(p), p.trigger)
        k = np.where(by_content, passes(known, key), passes(shared, key))
        return {"key": key[k], "row": row[k], "start": start[k], "end": (start + p.windows + span - 1)[k]}

    whole = parsed(whole_phrases, "key long, row long, start long, end long").join(
        triggers.where("not several").select(F.col("trigger").alias("key")).union(repeated), "key", "left_semi"
    )

    # Each entry of the other triggers, from one of its places; a place that passes by chance adds a copy, which changes nothing.
    def opened(p: Phrases, row: np.ndarray, start: np.ndarray, seen: set[int], many: bool) -> np.ndarray:
        k = np.flatnonzero(passes(several, p.trigger) & (passes(crowded, p.trigger) == many))
        k = k[~passes(known, content_of(p)[k]) | passes(chosen, place_of(row, start)[k])]
        often = passes(known, content_of(p)[k])
        new = [not o or not (c in seen or seen.add(c)) for o, c in zip(often.tolist(), content_of(p)[k].tolist())]
        return k[np.array(new, bool)]

    def entry_texts(chunk, p, row, start, seen):
        k, data = opened(p, row, start, seen, many=False), chunk.data.tobytes()
        ends = p.start[k] + p.windows[k] + span - 1
        texts = [data[a:b] for a, b in zip(p.start[k].tolist(), ends.tolist())]
        return {"trigger": p.trigger[k], "row": row[k], "start": start[k], "entry": pa.array(texts, pa.binary())}

    parts = (
        parsed(entry_texts, "trigger long, row long, start long, entry binary")
        .repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "trigger")
        .sortWithinPartitions("trigger")
        .mapInArrow(_repeats_in_order(span), "row long, start long, end long")
    )
    ranges = whole.select("row", "start", "end").union(parts)
    if not crowded.any():
        return ranges

    def entry_windows(chunk, p, row, start, seen):
        k = opened(p, row, start, seen, many=True)
        times = p.windows[k]
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        at = np.repeat(p.start[k], times) + step
        return {
            "trigger": np.repeat(p.trigger[k], times),
            "window": p.bytes.ranges(at, at + span),
            "row": np.repeat(row[k], times),
            "phrase": np.repeat(start[k], times),
            "step": step,
        }

    windows = parsed(entry_windows, "trigger long, window long, row long, phrase long, step long")
    twice = windows.groupBy("trigger", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("trigger", "window")
    return ranges.union(
        windows.join(twice, ["trigger", "window"])
        .groupBy("row", "phrase")
        .agg(F.min("step").alias("first"), F.max("step").alias("last"))
        .select("row", (F.col("phrase") + F.col("first")).alias("start"), (F.col("phrase") + F.col("last") + span).alias("end"))
    )


def without_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", span: int = SPAN, gram: int = GRAM
) -> DataFrame:
    """One row per document: doc_id, n_bytes, removed (the byte ranges cut out, merged) and kept (the bytes left)."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(named(id_column).alias("doc_id"), F.coalesce(named(text_column), F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    ranges = repeated_ranges(texts.select("row", "text"), span, gram)
    cuts = ranges.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("cuts")).checkpoint()
    have_cuts = bit_table(cuts, "row")

    def in_cuts(batch: pa.RecordBatch) -> np.ndarray:
        return passes(have_cuts, np.asarray(batch.column("row")).view(np.uint64))

    def with_cuts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(in_cuts(batch)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                removed, kept = [], []
                for text, found in zip(part.column("text").cast(pa.binary()), part.column("cuts")):
                    data, found = text.as_py(), found.as_py() or []
                    merged: list[list[int]] = []
                    for r in found:
                        if merged and r["start"] <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], r["end"])
                        else:
                            merged.append([r["start"], r["end"]])
                    edges = [0, *(x for m in merged for x in m), len(data)]
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    removed.append([{"start": a, "end": b} for a, b in merged])
                sizes = [len(t.as_py()) for t in part.column("text").cast(pa.binary())]
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_bytes": pa.array(sizes, pa.int64()),
                        "removed": pa.array(removed, kind),
                        "kept": pa.array(kept, pa.binary()),
                    }
                )

    def untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = batch.filter(pa.array(~in_cuts(batch)))
            columns = {"doc_id": rest.column("doc_id"), "text": rest.column("text"), "cuts": pa.nulls(rest.num_rows)}
            yield from cut(iter([pa.record_batch(columns)]))

    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    # Only texts that may lose something move to meet their cuts.
    met = texts.mapInArrow(with_cuts, texts.schema).join(cuts, "row", "left").select("doc_id", "text", "cuts")
    return met.mapInArrow(cut, schema).union(texts.mapInArrow(untouched, schema))
