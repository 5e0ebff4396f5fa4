"""Packing of token streams into training sequences of a fixed length.

Each task lays its documents end to end in their order and chooses the cuts
between sequences by dynamic programming: a cut may fall after a document,
after a sentence, or, in long stretches without either, every few tokens. The cost
of a sequence is its padding plus a penalty for where it ends; the cheapest
earlier cut within reach comes from a monotone queue, so the work is linear.
What is left at the end of a task is cut into powers of two, which need no padding.

Null text is an empty document, which is its end token alone. No document is
dropped and no shuffle takes place; a task holds one block of documents at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wardflow.llm.exact_duplicates import named

LENGTH = 2048
END_ID = 1
# Penalties in tokens of padding for ending a sequence after a document, a sentence, or within one.
AFTER_DOCUMENT, AFTER_SENTENCE, WITHIN_SENTENCE = 0, 1, 64
# Only stretches of more tokens than this without a boundary may be cut inside, every so many tokens.
LONG_STRETCH, STRIDE = 256, 16
# Tokens cut at once.
BLOCK = 1 << 20


def cut_candidates(total: int, documents: np.ndarray, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a sequence may end, and the penalty of each."""
    natural = np.union1d(documents, sentences)
    bounds = np.concatenate([[0], natural, [total]])
    gaps = np.diff(bounds)
    extra = np.where(gaps > LONG_STRETCH, (gaps - 1) // STRIDE, 0)
    steps = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    forced = np.repeat(bounds[:-1], extra) + steps * STRIDE
    at = np.union1d(np.concatenate([natural, forced]), [total])
    penalty = np.full(len(at), WITHIN_SENTENCE)
    penalty[np.isin(at, sentences)] = AFTER_SENTENCE
    penalty[np.isin(at, documents)] = AFTER_DOCUMENT
    return at[at > 0], penalty[at > 0]


def best_cuts(at: np.ndarray, penalty: np.ndarray, length: int) -> list[int]:
    """Ends of the sequences that minimise padding plus penalties. The last sequence, which ends at the
    last candidate, is a rest that is not padded."""
    positions, penalties = [0, *at.tolist()], [0, *penalty.tolist()]
    back = [0] * len(positions)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost so far + position, index), least first
    spent = [0] * len(positions)
    for j in range(1, len(positions)):
        here = positions[j]
        while positions[queue[0][1]] < here - length:
            queue.popleft()
        least, back[j] = queue[0]
        # cost = earlier cost + (length - (here - earlier)) + penalty; kept with the position added.
        value = least + length + penalties[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
        spent[j] = value - here
    cuts, j = [], len(positions) - 1
    reach = bisect_left(positions, positions[j] - length)
    back[j] = min(range(reach, j), key=spent.__getitem__, default=0)
    while j:
        cuts.append(positions[j])
        j = back[j]
    return cuts[::-1]


def powers_of_two(size: int) -> list[int]:
    return [1 << b for b in reversed(range(size.bit_length())) if size >> b & 1]


def _packed(tokenizer_file: str, length: int, end_id: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from wardflow.llm.tokens import TextEncoder

        encoder = TextEncoder(tokenizer_file)
        next_id = TaskContext.get().partitionId() << 32
        # The block: ids, and per document its id, the end in the block, its tokens in all and those before the block.
        ids, sentences, held = [], [], 0
        docs: list[tuple[object, int, int, int]] = []

        def cut(last: bool):
            """Pieces of the finished sequences; what the last one held stays in the block."""
            nonlocal ids, sentences, held, docs, next_id
            flat = np.concatenate(ids)
            ends = np.array([d[1] for d in docs])
            cuts = best_cuts(*cut_candidates(held, ends, np.concatenate([np.zeros(0, np.int64), *sentences])), length)
            rest = cuts[-2] if len(cuts) > 1 else 0
            cuts = cuts[:-1]
            if last:
                cuts += (rest + np.cumsum(powers_of_two(held - rest))).tolist()
                rest = held
            bounds = np.union1d(cuts, ends[ends < rest]).astype(np.int64)
            starts = np.concatenate([[0], bounds[:-1]]).astype(np.int64)
            doc, sequence = np.searchsorted(ends, starts, "right"), np.searchsorted(cuts, starts, "right")
            begins = np.concatenate([[0], ends[:-1]])
            before = np.array([d[3] for d in docs])
            sequence_start = np.concatenate([[0], cuts]).astype(np.int64)[sequence]
            raw, offsets = flat[:rest].astype("<u4").tobytes(), np.append(starts, rest) * 4
            yield pa.record_batch(
                {
                    "doc_id": pa.array([docs[d][0] for d in doc], kind),
                    "start": pa.array(starts - begins[doc] + before[doc]),
                    "length": pa.array(bounds - starts),
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(raw)]
                    ),
                    "doc_tokens": pa.array(np.array([d[2] for d in docs])[doc]),
                    "sequence_id": pa.array(next_id + sequence),
                    "offset": pa.array(starts - sequence_start),
                }
            )
            next_id += len(cuts)
            keep = int(np.searchsorted(ends, rest, "right"))
            docs = [
                (d[0], d[1] - rest, d[2], d[3] + max(0, rest - int(begins[keep + k]))) for k, d in enumerate(docs[keep:])
            ]
            sentences = [s[s > rest] - rest for s in sentences[-1:]]
            ids, held = [flat[rest:]], held - rest

        kind = None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            doc_ids = batch.column("doc_id").to_pylist()
            texts = [t or "" for t in batch.column("text").to_pylist()]
            done = 0
            for new, ends, closing in encoder.encode(texts, end_id):
                sizes = np.diff(ends, prepend=0)
                docs += [(doc_ids[done + k], held + int(e), int(n), 0) for k, (e, n) in enumerate(zip(ends, sizes))]
                done += len(ends)
                ids.append(new)
                sentences.append(closing + held)
                held += len(new)
                if held >= BLOCK:
                    yield from cut(last=False)
        if held:
            yield from cut(last=True)

    return rows


def packed_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """One row per piece of a document in a sequence.

    doc_id; start: the document's tokens before the piece; length; ids: the piece's
    ids as little-endian unsigned 32-bit numbers; doc_tokens: the document's tokens
    with its end token; sequence_id; offset: the piece's place in the sequence.
    A sequence shorter than `length` is padded unless its length is a power of two.
    """
    texts = docs.select(named(id_column).alias("doc_id"), named(text_column).cast("string").alias("text"))
    kind = dict(texts.dtypes)["doc_id"]
    return texts.mapInArrow(
        _packed(tokenizer_file, length, end_id),
        f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
