"""Toxicity from the nearest labelled examples.

Each example is a TF-IDF vector over all its words in an inverted index. The
words and word beginnings whose document frequency differs most between toxic
and clean examples are further terms of extra weight, so that they decide
wherever a text holds one. The index is cut into blocks: frequent terms are
columns of a matrix per block, which the documents of a chunk visit together as
one matrix product; all others are lists of the examples that hold them. A
document visits only blocks that could beat its nearest examples so far, by the
largest cosine that the block's weights allow, so the neighbours are exact.
Votes weighted by similarity, drawn towards the share of toxic examples among
those without a term of extra weight, give the score; the neighbours are its
evidence.

Null and empty texts, and texts that share no word with an example, get that
share as score. Without labelled rows it is 0. Null labels are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.exact_duplicates import named
from wardflow.llm.sampling import bounded_sample
from wardflow.llm.text import ALNUM_WORDS, Chunk, Words, chunks, find_words, mixed
from wardflow.session import ensure_checkpoint_dir

TRAINING_ROWS = 20_000
TERMS = 384
# Besides whole words, their first so many bytes are terms, so that one stem counts in all its forms.
BEGINNINGS = (4, 5, 6, 7)
# A form that occurs at least so often is a further term each time, so that a vector tells one use from many.
TIMES = (1, 2, 4)
# A term's frequency must differ by so many standard errors, and it must occur in this share of the toxic examples.
LEAST_Z, LEAST_SHARE = 6.0, 0.02
NEIGHBOURS = 15
BLOCK = 256
# Texts compared at once; each takes room for a cosine with every example.
TEXTS = 64
# Weight of the chosen terms, in units of a word's.
EXTRA_WEIGHT = 30.0
# So many of the most frequent words are columns of the blocks' matrices.
COLUMNS = 640
# A neighbour's vote is this power of its cosine, so that a copy outweighs many texts that only share common words.
VOTE_POWER = 3
# Weight of the share of toxic examples among those without a term, in units of one neighbour's similarity.
PRIOR_WEIGHT = 0.5


def forms(chunk: Chunk, words: Words, table: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every word and word beginning of a chunk, or of those that a table of 2**16 flags lets through."""
    text = np.repeat(np.arange(chunk.rows), words.counts())
    texts, hashes = [], []
    for size in (0, *BEGINNINGS):
        longer = np.flatnonzero(words.end - words.start > size) if size else slice(None)
        start = words.start[longer]
        form = words.folded.ranges(start, start + size) if size else words.hash
        own = text[longer]
        if table is not None:
            maybe = table[(form >> np.uint64(48)).astype(np.int64)]
            form, own = form[maybe], own[maybe]
        texts.append(own)
        hashes.append(form)
    return np.concatenate(texts), np.concatenate(hashes)


def distinct(text: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every form of every text once, in order of texts, and how often the text holds it."""
    order = np.lexsort((form, text))
    text, form = text[order], form[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (form[1:] != form[:-1])))[: len(text)]
    return text[first], form[first], np.diff(np.append(first, len(form)))


def word_terms(chunk: Chunk, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of the terms that all words of a chunk make, in order of texts."""
    text, form, times = distinct(np.repeat(np.arange(chunk.rows), words.counts()), words.hash)
    held, level = np.nonzero(times[:, None] >= np.array(TIMES))
    return text[held], mixed(form[held] + level.astype(np.uint64))


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every term of the examples of a chunk: examples and toxic examples that hold it."""
    for batch in batches:
        label = np.asarray(batch.column("label"), dtype=float)
        for chunk in chunks(batch.column("text")):
            text, form, times = distinct(*forms(chunk, find_words(chunk, ALNUM_WORDS)))
            for level, least in enumerate(TIMES):
                held = np.unique(np.sort(form[times >= least]))
                seen = np.searchsorted(held, form[times >= least])
                yield pa.record_batch(
                    {
                        "form": pa.array(held.view(np.int64)),
                        "level": pa.array(np.full(len(held), level, np.int32)),
                        "seen": pa.array(np.bincount(seen, minlength=len(held)).astype(float)),
                        "toxic": pa.array(np.bincount(seen, label[chunk.first + text[times >= least]], len(held)).astype(float)),
                    }
                )


class Terms:
    """The chosen terms: forms, and how often at least a text must hold them."""

    def __init__(self, chosen: list[tuple[int, int]]):
        pairs = sorted((form % (1 << 64), level) for form, level in chosen)
        self.count = len(pairs)
        self.forms = np.array(sorted({form for form, _ in pairs}), np.uint64)
        place = {int(form): k for k, form in enumerate(self.forms)}
        self.number = np.full((len(self.forms), len(TIMES)), -1)
        for k, (form, level) in enumerate(pairs):
            self.number[place[form], level] = k
        self.table = np.zeros(1 << 16, bool)
        self.table[(self.forms >> np.uint64(48)).astype(np.int64)] = True

    def held(self, chunk: Chunk, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Text and term, in order of texts, for every term that a text of the chunk holds."""
        if not self.count:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        text, form = forms(chunk, words, self.table)
        place = np.minimum(np.searchsorted(self.forms, form), len(self.forms) - 1)
        own = self.forms[place] == form
        pairs, times = np.unique(np.sort(text[own] * len(self.forms) + place[own]), return_counts=True)
        text, place = pairs // len(self.forms), pairs % len(self.forms)
        numbers = np.where(times[:, None] >= np.array(TIMES), self.number[place], -1)
        row, level = np.nonzero(numbers >= 0)
        return text[row], numbers[row, level]


class BlockMaxIndex:
    """Inverted index of unit vectors, cut into blocks of examples, with the largest weight per block and term."""

    def __init__(self, example: np.ndarray, term: np.ndarray, weight: np.ndarray, count: int, terms: int):
        blocks = max(1, -(-count // BLOCK))
        # Per block and term, the weights of the block's examples.
        self.postings = np.zeros((blocks, terms, BLOCK), np.float32)
        self.postings[example // BLOCK, term, example % BLOCK] = weight
        self.block_max = np.ascontiguousarray(self.postings.max(axis=2).T)

    def nearest(self, vectors: np.ndarray, k: int, others: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """For each row of `vectors`, the k examples of largest cosine and the cosines, largest first.

        `others` is what terms outside the index add to the cosine: by row, block and example of the block.
        Equal cosines are ordered by the example's number. A cosine of 0 stands for no example.
        """
        vectors = vectors.astype(np.float32)
        reach = vectors @ self.block_max
        if others is not None:
            reach += others.max(axis=2)
        # Cosine to five places and, below it, the example's number counted down: one integer that orders both.
        best = np.zeros((len(vectors), k), np.int64)
        for block in np.argsort(-reach.sum(axis=0), kind="stable"):
            rows = np.flatnonzero((reach[:, block] > 0) & (reach[:, block] * 1e5 + 1 >= best[:, 0] >> 32))
            if not len(rows):
                continue
            cosine = vectors[rows] @ self.postings[block]
            if others is not None:
                cosine += others[rows, block]
            cosine = np.rint(cosine * 1e5).astype(np.int64)
            ranked = (cosine << 32) + ((1 << 32) - 1 - block * BLOCK - np.arange(BLOCK))
            # The smallest of the k best comes first.
            best[rows] = np.partition(np.concatenate([best[rows], ranked], axis=1), BLOCK, axis=1)[:, BLOCK:]
        best = -np.sort(-best, axis=1)
        return (1 << 32) - 1 - (best & 0xFFFFFFFF), (best >> 32) / 1e5


class ExampleIndex:
    """The examples' unit vectors: chosen terms and frequent words in a block index, all other words as lists of examples.

    `chosen` holds example and term of every chosen term held, `words` the hashes of each example's word terms.
    """

    def __init__(self, chosen: tuple[np.ndarray, np.ndarray], words: list[np.ndarray], terms: int):
        self.count, self.terms = len(words), terms
        # Hash and, in the low bits, example: sorted in place, as all words of all examples take much room.
        self.bits = np.uint64(self.count.bit_length())
        held, at = np.empty(sum(map(len, words)), np.uint64), 0
        for example, own in enumerate(words):
            held[at : at + len(own)] = own >> self.bits << self.bits | np.uint64(example)
            at += len(own)
        held.sort()
        by_term = np.argsort(chosen[1], kind="stable")
        self.example = np.concatenate([chosen[0][by_term].astype(np.int32), (held & ((np.uint64(1) << self.bits) - np.uint64(1))).astype(np.int32)])
        held >>= self.bits
        first = np.flatnonzero(np.append(True, held[1:] != held[:-1]))
        self.words, seen = held[first], np.diff(np.append(first, len(held)))
        del held
        frequent = terms + np.sort(np.argsort(-seen, kind="stable")[:COLUMNS])
        seen = np.concatenate([np.bincount(chosen[1], minlength=terms), seen])
        # The last entry stands for a word in no example.
        self.idf = (np.log((1 + self.count) / (1 + np.append(seen, 0))) + 1).astype(np.float32)
        self.idf[:terms] *= EXTRA_WEIGHT
        self.column = np.full(len(self.idf), -1, np.int32)
        self.columns = np.append(np.arange(terms), frequent)
        self.column[self.columns] = np.arange(len(self.columns))
        self.starts = np.append(0, np.cumsum(seen))
        square, squares = np.repeat(self.idf[:-1] ** 2, seen), np.zeros(self.count)
        for at in range(0, len(square), 1 << 20):
            squares += np.bincount(self.example[at : at + (1 << 20)], square[at : at + (1 << 20)], self.count)
        self.length = np.sqrt(np.maximum(squares, 1e-9)).astype(np.float32)

    def postings(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples that hold each of the terms, one after another, and how many hold each."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        return self.example[np.arange(sizes.sum()) + np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes)], sizes

    def open(self) -> None:
        """Lay out the blocks; done where the index is used, as they take more room than the lists."""
        example, sizes = self.postings(self.columns)
        weight = np.repeat(self.idf[self.columns], sizes) / self.length[example]
        self.blocks = BlockMaxIndex(example, np.repeat(np.arange(len(sizes)), sizes), weight, self.count, len(sizes))

    def nearest(self, chunk: Chunk, terms: Terms, k: int) -> tuple[np.ndarray, np.ndarray]:
        """For each text of a chunk, the k nearest examples and their cosines, as in `BlockMaxIndex.nearest`."""
        words = find_words(chunk, ALNUM_WORDS)
        text, term = terms.held(chunk, words)
        word_text, word = word_terms(chunk, words)
        word = word >> self.bits
        place = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
        number = np.where(self.words[place] == word, self.terms + place, len(self.idf) - 1)
        text, term = np.concatenate([text, word_text]), np.concatenate([term, number])
        order = np.argsort(text, kind="stable")
        text, term = text[order], term[order]
        weight = self.idf[term]
        weight = weight / np.sqrt(np.bincount(text, weight**2, chunk.rows))[text]
        found = []
        for first in range(0, chunk.rows, TEXTS):
            rows = min(TEXTS, chunk.rows - first)
            part = slice(*np.searchsorted(text, [first, first + rows]))
            row, own, by = text[part] - first, term[part], weight[part]
            column = self.column[own]
            dense, rare = column >= 0, (column < 0) & (own < len(self.idf) - 1)
            vectors = np.zeros((rows, len(self.columns)), np.float32)
            vectors[row[dense], column[dense]] = by[dense]
            example, sizes = self.postings(own[rare])
            width = len(self.blocks.postings) * BLOCK
            added = np.repeat(by[rare] * self.idf[own[rare]], sizes) / self.length[example]
            others = np.bincount(np.repeat(row[rare] * width, sizes) + example, added, rows * width)
            found.append(self.blocks.nearest(vectors, k, others.astype(np.float32).reshape(rows, -1, BLOCK)))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    learns_from: str = "true",
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """doc_id, score and evidence: the nearest examples as structs of doc_id, label and similarity.

    `learns_from` is a condition on doc_id that labelled rows must meet to be learned from;
    about `training_rows` of them are used at most.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(named(id_column).alias("doc_id"), named(text_column).alias("text"))
    kind = dict(texts.dtypes)["doc_id"]
    marked = labels.select(named(id_column).alias("doc_id"), named(label_column).cast("double").alias("label"))
    marked = bounded_sample(marked.where("label is not null").where(learns_from), "doc_id", training_rows)
    # At most about `training_rows` ids and labels, so they may be sent to every task.
    examples = texts.join(F.broadcast(marked), "doc_id").checkpoint()

    total, toxic = examples.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    seen, share = F.col("seen"), F.col("seen") / max(total, 1)
    rate = F.col("toxic") / max(toxic, 1.0)
    error = F.sqrt(share * (1 - share) * (1 / max(toxic, 1.0) + 1 / max(total - toxic, 1.0)))
    chosen = (
        examples.mapInArrow(_example_terms, "form long, level int, seen double, toxic double")
        .groupBy("form", "level")
        .agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
        # A term of all examples has no standard error and tells nothing.
        .withColumn("z", F.try_divide(rate - (seen - F.col("toxic")) / max(total - toxic, 1.0), error))
        .where((F.col("z") >= LEAST_Z) & (rate >= LEAST_SHARE))
        .orderBy(F.desc("z"), "form", "level")
        .limit(TERMS)
        .collect()
    )
    evidence = f"array<struct<doc_id:{kind},label:double,similarity:double>>"
    terms = Terms([(r.form, r.level) for r in chosen])

    def as_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                words = find_words(chunk, ALNUM_WORDS)
                columns = {c: batch.column(c).slice(chunk.first, chunk.rows) for c in ("doc_id", "label")}
                for name, (text, term) in (("chosen", terms.held(chunk, words)), ("words", word_terms(chunk, words))):
                    ends = np.searchsorted(text, np.arange(chunk.rows + 1))
                    raw = term.astype(np.int64, copy=False).tobytes()
                    columns[name] = pa.array([raw[8 * a : 8 * b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())
                yield pa.record_batch(columns)

    # The terms of a bounded number of examples.
    held = examples.mapInArrow(as_terms, f"doc_id {kind}, label double, chosen binary, words binary").where("length(words) > 0")
    # Examples with the same terms are one entry, so that their order doesn't decide which of them are nearest.
    held = held.groupBy("chosen", "words").agg(F.min("doc_id").alias("doc_id"), F.avg("label").alias("label"), F.count("label").alias("copies"))
    held = held.collect()
    if not held:
        prior = float(toxic / total) if total else 0.0
        return texts.select("doc_id", F.lit(prior).alias("score"), F.expr(f"cast(array() as {evidence})").alias("evidence"))
    # Examples with like terms share blocks, which keeps the bounds of the blocks tight.
    held.sort(key=lambda r: (bytes(r.chosen), r.label, str(r.doc_id)))

    chosen_terms = np.frombuffer(b"".join(r.chosen for r in held), np.int64)
    chosen_by = np.repeat(np.arange(len(held)), [len(r.chosen) // 8 for r in held])
    index = ExampleIndex((chosen_by, chosen_terms), [np.frombuffer(r.words, np.uint64) for r in held], terms.count)
    # How many equal examples an entry stands for, and the share of toxic ones among them.
    copies = np.array([r.copies for r in held])
    example_label = np.array([r.label for r in held])
    example_id = [r.doc_id for r in held]
    plain = np.array([not r.chosen for r in held])
    toxic_copies = copies * example_label
    prior = float((toxic - toxic_copies[~plain].sum()) / max(1, total - copies[~plain].sum()))
    del held

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index.open()
        for batch in batches:
            ids = pa.array(example_id, batch.schema.field("doc_id").type)
            for chunk in chunks(batch.column("text")):
                best, cosine = index.nearest(chunk, terms, NEIGHBOURS)
                near = cosine > 0
                best = np.where(near, best, 0)
                # The nearest examples, copies included; the last entry may count in part.
                counted = np.where(near, copies[best], 0)
                counted = np.clip(NEIGHBOURS - np.cumsum(counted, axis=1) + counted, 0, counted)
                near &= counted > 0
                vote = cosine**VOTE_POWER * counted
                votes = (vote * example_label[best]).sum(axis=1)
                evidence = pa.StructArray.from_arrays(
                    [ids.take(pa.array(best[near])), pa.array(example_label[best[near]]), pa.array(cosine[near])],
                    ["doc_id", "label", "similarity"],
                )
                ends = np.append(0, np.cumsum(near.sum(axis=1))).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(chunk.first, chunk.rows),
                        "score": pa.array((votes + PRIOR_WEIGHT * prior) / (vote.sum(axis=1) + PRIOR_WEIGHT)),
                        "evidence": pa.ListArray.from_arrays(pa.array(ends), evidence),
                    }
                )

    return texts.mapInArrow(scored, f"doc_id {kind}, score double, evidence {evidence}")
