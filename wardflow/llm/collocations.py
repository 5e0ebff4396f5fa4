"""Phrases whose words occur together far more often than apart, per language.

Every word of a text is the start of a suffix. A multikey three-way quicksort orders
pointers to suffixes by their first three words; suffixes that start with the same words
end up in one partition, whose size is the number of times the phrase occurs. Each task
sorts the suffixes of its own texts first and passes on every partition once with its
size. The partitions are then routed by their leading words, so that all of a phrase meet
in one group, sorted again, and abandoned where they stay below the least count.

A phrase occurs at most as often as each of its words, so suffixes are cut before the first
word that is rare in its language; that takes one pass over the texts beforehand. Phrases
of two very common words could crowd a group: those are routed by three words.

Words are compared by 64-bit hashes that take in the language; null languages count as `und`.
Null and empty texts hold no words, and rows that repeat a text count each time.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.bit_table import bit_table, passes
from wardflow.llm.exact_duplicates import named
from wardflow.llm.text import Chunk, byte_classes, chunks, find_words, mixed
from wardflow.session import ensure_checkpoint_dir

WORDS = 3
# Phrases never cross these bytes; spaces and tabs separate words.
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(10, 14)]] = True
PHRASE_WORDS = byte_classes([b for b in range(256) if b not in (9, 32) and not BREAKS[b]])
# The byte 0 is a word character too; it folds to a value that no other byte has in UTF-8.
PHRASE_WORDS[0] = 255
CHUNK_BYTES = 4 << 20
# Suffixes in a group, about, and the size from which a word is very common, as a share of all words but this at least.
GROUP, COMMON_SHARE, COMMON = 2_000_000, 1e-6, 1_000_000
# Partitions of so few pointers are ordered at once.
SMALL = 1 << 13


def sorted_pointers(keys: np.ndarray) -> np.ndarray:
    """Positions of the columns of `keys` in order of their first, then second, then further rows."""
    order = np.arange(keys.shape[1])
    parts = [(0, keys.shape[1], 0)]
    while parts:
        start, end, depth = parts.pop()
        own = order[start:end]
        if end - start <= SMALL:
            order[start:end] = own[np.lexsort(keys[depth:, own][::-1])]
            continue
        key = keys[depth, own]
        pivot = np.sort(key[:: max(1, len(key) // 99)])[49]
        less, greater = key < pivot, key > pivot
        below, above = start + np.count_nonzero(less), end - np.count_nonzero(greater)
        order[start:end] = np.concatenate([own[less], own[~(less | greater)], own[greater]])
        parts += [(start, below, depth), (above, end, depth)]
        if depth + 1 < len(keys):
            parts.append((below, above, depth + 1))
    return order


def partitions(keys: np.ndarray, sizes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The different first `depth` rows of ordered columns, and the summed sizes of the columns that share them."""
    if not len(sizes):
        return keys[:depth], sizes
    first = np.flatnonzero(np.append(True, (keys[:depth, 1:] != keys[:depth, :-1]).any(axis=0)))
    return keys[:depth, first], np.add.reduceat(sizes, first)


def _words(chunk: Chunk, languages: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of a chunk, its hash within its language, and the number of its piece."""
    words = find_words(chunk, PHRASE_WORDS)
    seeds = {name: int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in set(languages)}
    seed = np.repeat(np.array([seeds[name] for name in languages], np.uint64), words.counts())
    breaks = np.append(0, np.cumsum(BREAKS[chunk.data]))
    text = np.repeat(np.arange(chunk.rows), words.counts())
    # 0 stands for no word.
    return words.start, words.end, np.maximum(mixed(words.hash ^ seed), np.uint64(1)), breaks[words.start] + text


def _languages(batch: pa.RecordBatch, chunk: Chunk) -> list[str]:
    return batch.column("lang").slice(chunk.first, chunk.rows).to_pylist()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of a chunk and language once, with its text and number of uses."""
    for batch in batches:
        for chunk in chunks(batch.column("text"), CHUNK_BYTES):
            languages = _languages(batch, chunk)
            start, end, word, _ = _words(chunk, languages)
            if not len(word):
                continue
            different, first, uses = np.unique(word, return_index=True, return_counts=True)
            text = np.searchsorted(chunk.offsets, start[first], "right") - 1
            upper = (chunk.data >= 65) & (chunk.data <= 90)
            lower = (chunk.data + 32 * upper.astype(np.uint8)).tobytes()
            spelt = [lower[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())]
            yield pa.record_batch(
                {
                    "code": pa.array(different.view(np.int64)),
                    "lang": pa.array(languages, pa.string()).take(pa.array(text)),
                    "word": pa.array(spelt, pa.binary()).cast(pa.string()),
                    "uses": pa.array(uses),
                }
            )


def _routed(keys: np.ndarray, common: np.ndarray, routes: int) -> np.ndarray:
    """The group of each suffix: by its first two words, or by all three if both are very common."""
    both = np.isin(keys[0], common) & np.isin(keys[1], common)
    leading = keys[0] * np.uint64(3) + mixed(keys[1])
    return (mixed(np.where(both, mixed(leading) + keys[2], leading)) % np.uint64(routes)).astype(np.int64)


def frequent_phrases(texts: DataFrame, frequent: np.ndarray, common: np.ndarray, least: int, routes: int) -> DataFrame:
    """Hashes a, b, c and count f of phrases of two (c is 0) and three words that occur `least` times or more.

    `frequent` is a bit table that lets the words pass that may be part of such a phrase.
    """

    def sort_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text"), CHUNK_BYTES):
                _, _, word, piece = _words(chunk, _languages(batch, chunk))
                if len(word) < 2:
                    continue
                word = np.append(np.where(passes(frequent, word), word, np.uint64(0)), np.uint64(0))
                piece = np.append(piece, -1)
                second = np.where(piece[1:] == piece[:-1], word[1:], np.uint64(0))
                third = np.where((second[:-1] > 0), second[1:], np.uint64(0))
                keys = np.stack([word[:-2], second[:-1], third])
                keys = keys[:, (keys[0] > 0) & (keys[1] > 0)]
                keys, sizes = partitions(keys[:, sorted_pointers(keys)], np.ones(keys.shape[1], np.int64), WORDS)
                route = _routed(keys, common, routes)
                order = np.argsort(route, kind="stable")
                keys, sizes, route = keys[:, order], sizes[order], route[order]
                first = np.flatnonzero(np.append(True, route[1:] != route[:-1])) if len(route) else np.zeros(0, np.int64)
                bounds = list(zip(first.tolist(), [*first[1:].tolist(), len(route)]))
                yield pa.record_batch(
                    {
                        "route": pa.array(route[first]),
                        "keys": pa.array([keys[:, a:b].tobytes() for a, b in bounds], pa.binary()),
                        "sizes": pa.array([sizes[a:b].astype(np.uint32).tobytes() for a, b in bounds], pa.binary()),
                    }
                )

    def sort_group(group: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(k, np.uint64).reshape(WORDS, -1) for k in group.column("keys").to_pylist()], axis=1)
        sizes = np.concatenate([np.frombuffer(s, np.uint32) for s in group.column("sizes").to_pylist()]).astype(np.int64)
        order = sorted_pointers(keys)
        keys, sizes = keys[:, order], sizes[order]
        pairs, uses = partitions(keys, sizes, 2)
        # Pairs of very common words have further partitions in other groups.
        kept = (uses >= least) | (np.isin(pairs[0], common) & np.isin(pairs[1], common))
        pairs, uses = np.append(pairs[:, kept], np.zeros((1, kept.sum()), np.uint64), axis=0), uses[kept]
        triples, times = partitions(keys, sizes, WORDS)
        kept = (times >= least) & (triples[2] > 0)
        found = np.concatenate([pairs, triples[:, kept]], axis=1).view(np.int64)
        return pa.table({**{name: pa.array(row) for name, row in zip("abc", found)}, "f": pa.array(np.append(uses, times[kept]))})

    suffixes = texts.mapInArrow(sort_own, "route long, keys binary, sizes binary")
    # As many tasks as groups, so that no task holds more than its share however large the input is.
    found = suffixes.repartition(routes, "route").groupBy("route").applyInArrow(sort_group, "a long, b long, c long, f long")
    return found.groupBy("a", "b", "c").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def _score(a: Column, first: Column, rest: Column) -> Column:
    """floor(1,000,000 a² / (first rest)), whose products may pass 64 bits."""
    wide = lambda c: c.cast("decimal(15,0)")
    million = F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", wide(a) * wide(a) * million, wide(first) * wide(rest))


def collocations(
    docs: DataFrame,
    least: int = 10,
    best: int = 2000,
    part_of_longer: int = 50,
    text_column: str = "text",
    lang_column: str = "lang",
    group: int = GROUP,
    common: int = COMMON,
) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's `best` phrases of two and three words.

    a is how often the phrase occurs, n the number of words of its language. Cut after its
    first words, the phrase has parts that occur l and r times; its score is a million times
    a² / (l r), rounded down, for the cut that gives the least, the first of equal ones.
    Phrases that occur fewer than `least` times are left out, as are pairs of which
    `part_of_longer` percent or more lie within one phrase of three words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(named(lang_column).cast("string"), F.lit("und")).alias("lang"), named(text_column).alias("text"))
    counted = texts.mapInArrow(_count_words, "code long, lang string, word string, uses long")
    counted = counted.groupBy("code", "lang", "word").agg(F.sum("uses").alias("uses")).checkpoint()
    totals = counted.groupBy("lang").agg(F.sum("uses").alias("n"))
    words = counted.where(F.col("uses") >= least)

    total = counted.agg(F.sum("uses")).first()[0] or 0
    # At most 1 / COMMON_SHARE words.
    very_common = words.where(F.col("uses") > max(common, total * COMMON_SHARE)).select("code").toArrow()["code"]
    phrases = frequent_phrases(
        texts, bit_table(words, "code"), np.sort(very_common.to_numpy().view(np.uint64)), least, math.ceil(total / group) or 1
    ).checkpoint()

    pairs, triples = phrases.where("c = 0").drop("c"), phrases.where("c <> 0")
    word = lambda key: words.select(F.col("code").alias(key), F.col("uses").alias(f"n_{key}"), F.col("word").alias(f"word_{key}"))
    pair = lambda x, y: pairs.select(F.col("a").alias(x), F.col("b").alias(y), F.col("f").alias(f"n_{x}{y}"))
    within = triples.select(F.inline(F.array(F.struct("a", "b", "f"), F.struct(F.col("b").alias("a"), F.col("c").alias("b"), "f"))))
    longest = within.groupBy("a", "b").agg(F.max("f").alias("longer"))
    lang = words.select(F.col("code").alias("a"), "lang")

    alone = pairs.join(longest, ["a", "b"], "left").where(F.coalesce(100 * F.col("longer") < part_of_longer * F.col("f"), F.lit(True)))
    two = alone.join(word("a"), "a").join(word("b"), "b").join(lang, "a").select(
        "lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), F.col("f").alias("a"), F.col("n_a").alias("l"), F.col("n_b").alias("r")
    ).withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))

    full = triples.join(pair("b", "c"), ["b", "c"]).join(pair("a", "b"), ["a", "b"])
    full = full.join(word("a"), "a").join(word("b"), "b").join(word("c"), "c").join(lang, "a")
    cut = lambda k, first, rest: F.struct(
        _score(F.col("f"), F.col(first), F.col(rest)).alias("score"), F.lit(k).alias("k"), F.col(first).alias("l"), F.col(rest).alias("r")
    )
    three = full.select(
        "lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("f").alias("a"),
        F.least(cut(1, "n_a", "n_bc"), cut(2, "n_ab", "n_c")).alias("cut"),
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = two.unionByName(three).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
