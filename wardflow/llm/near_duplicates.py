"""Near duplicates: an exact join of word-shingle sets on Jaccard similarity.

Candidates. Sets are grouped in bands of similar size. Inside a band every
shingle is hashed to one of a few segments. Two similar sets differ in at most
`errors` shingles, so with enough segments some segment must be equal in both
(or, where a segment may lack one element, equal after one deletion). Each
set is indexed under its segments' hashes; `allocation` picks, for each band,
the number and kind of segments with the least expected cost.

Verification without all pairs. Of the sets that share a segment, only pairs
with one of them, the leader b, are verified at first, exactly, and linked sets
merge into components. That leaves pairs x, y in different components of which
one, say x, is not linked with b. Let dx be the elements in which x differs from
b. If x and y were linked, with at most e differences between them, dx and dy
would have to share at least (|dx| + |dy| - e) / 2 elements, which is more than
none. So the smaller of dx and dy shares one of its e / 2 + 1 rarest elements
with the e + 1 rarest of the other. Rare elements bring few pairs together, and
those are verified too.

Equal sets are one node of the graph, so copies cost nothing. A text with
fewer words than a shingle is one shingle; a text without words has no set and
is linked with nothing. Null text is empty; rows may repeat ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.bit_table import bit_table, passes
from wardflow.llm.components import connected_components
from wardflow.llm.exact_duplicates import named
from wardflow.llm.text import SPACED_WORDS, chunks, find_words, grams, mixed
from wardflow.session import ensure_checkpoint_dir

SHINGLE = 5
PERCENT = 80

_SECOND = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every text of an Arrow column."""
    for chunk in chunks(column):
        words = find_words(chunk, SPACED_WORDS)
        counts = words.counts()
        at, run = grams(words, size)
        cut = np.searchsorted(at, words.first)
        for i in range(chunk.rows):
            if counts[i] >= size:
                yield chunk.first + i, np.unique(run[cut[i] : cut[i + 1]])
            elif counts[i]:
                short = words.hash[words.first[i] : words.first[i + 1]]
                yield chunk.first + i, mixed(np.bitwise_xor.reduce(mixed(short + np.arange(1, len(short) + 1, dtype=np.uint64)), keepdims=True))
            else:
                yield chunk.first + i, np.zeros(0, np.uint64)


@lru_cache(maxsize=None)
def bands(percent: int) -> list[int]:
    """Smallest set size of each band. A band spans three times the ratio that similar sets may differ by, or one
    for low thresholds, where segments would get too small."""
    ratio = (100 / percent) ** (3 if percent >= 90 else 1)
    lower = [1]
    while lower[-1] < 1 << 40:
        lower.append(int(lower[-1] * ratio) + 1)
    return lower


@lru_cache(maxsize=None)
def allocation(percent: int, band: int) -> tuple[int, int, int]:
    """Numbers of exact and of one-deletion segments of a band, and the spare credits.

    An exact segment withstands no error and a one-deletion segment one, so they
    are worth 1 and 2 credits; credits beyond `errors + 1` are spare: that many
    may fall on empty segments, which need no index entry then. The cost is the
    number of index entries plus the entries under empty segments, where unlike sets would meet.
    """
    lower, upper = bands(percent)[band], bands(percent)[band + 1] - 1
    errors = 2 * upper * (100 - percent) // (100 + percent)
    best = None
    for deleting in {0, (errors + 1) // 4, (errors + 2) // 2}:
        for spare in (0, 1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 64):
            exact = max(0, errors + 1 + spare - 2 * deleting)
            segments = exact + deleting
            if not segments:
                continue
            fill = lower / segments
            bare = exact * math.exp(-fill) + 2 * deleting * (1 + fill) * math.exp(-fill)
            beyond = 1 - sum(math.exp(-bare + k * math.log(bare + 1e-300) - math.lgamma(k + 1)) for k in range(spare + 1))
            cost = exact + deleting * (1 + fill) + 1000 * max(0.0, beyond) * (segments > 1)
            if best is None or cost < best[0]:
                best = cost, exact, deleting, exact + 2 * deleting - errors - 1
    return best[1:]


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of one set: under its own band, and under the next if a similar set may lie there."""
    lower = bands(percent)
    band = int(np.searchsorted(lower, len(shingles), "right")) - 1
    found = []
    for key in (band, band + 1) if len(shingles) * 100 // percent >= lower[band + 1] else (band,):
        exact, deleting, spare = allocation(percent, key)
        segments = exact + deleting
        code = mixed(shingles + np.uint64(key + 1))
        segment = (code % np.uint64(segments)).astype(np.int64)
        sums, sizes = np.zeros(segments, np.uint64), np.bincount(segment, minlength=segments)
        np.add.at(sums, segment, code)
        bare = (sizes[:exact] == 0).sum() + 2 * (sizes[exact:] <= 1).sum()
        where = np.arange(segments)
        if deleting:
            lacking = segment >= exact
            sums = np.concatenate([sums, sums[segment[lacking]] - code[lacking]])
            where = np.concatenate([where, segment[lacking]])
        if bare <= spare:
            where, sums = where[sums != 0], sums[sums != 0]
        found.append(mixed(mixed(sums) + (where + (key + 1) * 0x100000001).astype(np.uint64)))
    return np.unique(np.concatenate(found))


def set_digest(shingles: np.ndarray) -> bytes:
    """128 bits that tell sets apart."""
    return np.array(
        [mixed(shingles).sum(dtype=np.uint64), mixed(shingles ^ _SECOND).sum(dtype=np.uint64)], np.uint64
    ).tobytes()


def _head(digest: bytes) -> int:
    """The first 8 bytes of a digest as a long."""
    return int.from_bytes(digest[:8], "little", signed=True)


def _may_hold(table: np.ndarray, digest: bytes) -> bool:
    return bool(passes(table, np.frombuffer(digest, np.uint64, 1))[0])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    flat = np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


# Sets handed on in one Arrow batch.
_BATCH = 2000


def _indexed(size: int, percent: int):
    """Size, digest and index entries of every set; of equal sets in a task only the first has entries."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(batch, at, counts, digests, keys):
            return pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(at, pa.int64())),
                    "n": pa.array(counts, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "head": pa.array([d and _head(d) for d in digests], pa.int64()),
                    "keys": _lists(keys),
                }
            )

        seen = set()
        for batch in batches:
            held = [], [], [], []
            for i, shingles in shingle_sets(batch.column("text"), size):
                digest = set_digest(shingles) if len(shingles) else None
                held[0].append(i)
                held[1].append(len(shingles))
                held[2].append(digest)
                held[3].append(np.zeros(0, np.uint64) if digest is None or digest in seen else signatures(shingles, percent))
                seen.add(digest)
                if len(held[0]) == _BATCH:
                    yield out(batch, *held)
                    held = [], [], [], []
            yield out(batch, *held)

    return rows


def _shared_entries(table: np.ndarray):
    """Index entries whose key the bit table lets through."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("keys")
            keys = np.asarray(lists.flatten()).view(np.uint64)
            hit = np.flatnonzero(passes(table, keys))
            owner = np.repeat(np.arange(batch.num_rows), np.asarray(lists.value_lengths()))[hit]
            yield pa.record_batch({"key": pa.array(keys[hit].view(np.int64)), "head": batch.column("head").take(pa.array(owner))})

    return rows


def _chosen_sets(size: int, table: np.ndarray):
    """Digest and shingles of the sets whose digest the bit table lets through."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sets, held = [], [], 0
            for _, shingles in shingle_sets(batch.column("text"), size):
                if len(shingles) and _may_hold(table, digest := set_digest(shingles)):
                    digests.append(digest)
                    sets.append(shingles)
                    held += len(shingles)
                    if held > 1 << 20:
                        yield pa.record_batch({"digest": pa.array(digests, pa.binary()), "shingles": _lists(sets)})
                        digests, sets, held = [], [], 0
            yield pa.record_batch({"digest": pa.array(digests, pa.binary()), "shingles": _lists(sets)})

    return rows


def _differing(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs `node`, `leader` with the shingles only one of them has, and whether they are linked."""
    common = F.size("shingles") - F.size("added")
    return (
        pairs.join(sets, "node")
        .join(sets.select(F.col("node").alias("leader"), F.col("shingles").alias("led")), "leader")
        .withColumn("added", F.array_except("shingles", "led"))
        .select(
            "node",
            "leader",
            F.size("shingles").alias("n"),
            F.concat("added", F.array_except("led", "shingles")).alias("differing"),
            (100 * common >= percent * (F.size("shingles") + F.size("led") - common)).alias("linked"),
        )
    )


# Cells of the fixed-size table that estimates how many sets around a leader differ from it in an element.
_CELL_BITS = 20


def _cells(leader: int, differing: np.ndarray) -> np.ndarray:
    return mixed(differing ^ mixed(np.array([leader], np.int64).view(np.uint64)))


def _cell_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _CELL_BITS, np.int64)
    for batch in batches:
        for leader, differing in zip(batch.column("leader").to_pylist(), batch.column("differing")):
            cells = _cells(leader, np.asarray(differing.values).view(np.uint64)) >> np.uint64(64 - _CELL_BITS)
            np.add.at(counts, cells.astype(np.int64), 1)
    cell = np.flatnonzero(counts)
    yield pa.record_batch({"cell": pa.array(cell), "n": pa.array(counts[cell])})


def _rarest(percent: int, counts: np.ndarray):
    """For every set around a leader, index entries of its e + 1 rarest differing elements; `few` marks the first e / 2 + 1."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, few = [], []
            for leader, n, differing in zip(batch.column("leader").to_pylist(), batch.column("n").to_pylist(), batch.column("differing")):
                key = _cells(leader, np.asarray(differing.values).view(np.uint64))
                errors = n * (100 - percent) // percent
                order = np.lexsort((key, counts[(key >> np.uint64(64 - _CELL_BITS)).astype(np.int64)]))[: errors + 1]
                keys.append(key[order])
                few.append(np.arange(len(order)) <= errors // 2)
            times = np.array([len(k) for k in keys], np.int64)
            at = pa.array(np.repeat(np.arange(batch.num_rows), times))
            yield pa.record_batch(
                {
                    "key": pa.array(np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)),
                    "few": pa.array(np.concatenate([*few, np.zeros(0, bool)])),
                    "node": batch.column("node").take(at),
                    "part": batch.column("part").take(at),
                    "open": batch.column("open").take(at),
                    "size": pa.array(np.repeat([len(d.values) for d in batch.column("differing")], times).astype(np.int64)),
                    "place": pa.array(np.concatenate([np.zeros(0, np.int64), *(np.arange(t) for t in times)])),
                    "n": batch.column("n").take(at),
                }
            )

    return rows


def _remaining_pairs(verified: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be linked although they are not linked through a leader."""
    parts = connected_components(links)
    # A leader with one other set has no pair left.
    unfinished = verified.groupBy("leader").agg(F.count(F.lit(1)).alias("sets"), F.min("linked").alias("all")).where("sets > 1 and not all")
    around = (
        verified.join(unfinished, "leader", "left_semi")
        .join(parts, "node", "left")
        .select("leader", "node", "n", "differing", (~F.col("linked")).alias("open"), F.coalesce("component", "node").alias("part"))
    )
    counted = around.select("leader", "differing").mapInArrow(_cell_counts, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells, counts = counted.toArrow(), np.zeros(1 << _CELL_BITS, np.int64)
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    entries = around.mapInArrow(
        _rarest(percent, counts), "key long, few boolean, node long, part long, open boolean, size long, place long, n int"
    ).checkpoint()
    alive = (
        entries.groupBy("key")
        .agg(F.min("part").alias("a"), F.max("part").alias("b"), F.max("open").alias("open"), F.max("few").alias("few"))
        .where("a <> b and open and few")
        .select("key")
    )
    entries = entries.join(alive, "key", "left_semi")
    small, large = entries.where("few").alias("s"), entries.alias("l")
    # The rarest element that both share lies as early in either as the number of elements they may differ in
    # allows, and the elements from there on must suffice for what they have to share.
    errors = f"cast((s.n + l.n) * {100 - percent} / {100 + percent} as int)"
    return small.join(
        large,
        F.expr(
            f"""s.key = l.key and s.part <> l.part and (s.open or l.open) and s.size <= l.size
            and 2 * s.place <= s.size - l.size + {errors} and 2 * l.place <= l.size - s.size + {errors}
            and 2 * least(s.size - s.place, l.size - l.place) >= s.size + l.size - {errors}"""
        ),
    ).select(F.greatest("s.node", "l.node").alias("node"), F.least("s.node", "l.node").alias("leader")).distinct()


def near_duplicate_classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = SHINGLE,
    percent: int = PERCENT,
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id: the smallest id that links reach.

    Two documents link when 100 * |intersection| >= percent * |union| of their sets of `shingle`-word runs.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(named(id_column).alias("doc_id"), named(text_column).alias("text"))
    kind = dict(texts.dtypes)["doc_id"]
    found = texts.mapInArrow(
        _indexed(shingle, percent), f"doc_id {kind}, n long, digest binary, head long, keys array<long>"
    ).checkpoint()

    nodes = (
        found.where("n > 0")
        .groupBy("digest")
        .agg(F.first("head").alias("head"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    # Entries name their set by the head of its digest, so they need no shuffle to get a node's number first. Should
    # different sets share a head, a pair becomes several, and each is verified.
    entries = found.select(F.explode("keys").alias("key"), "head")
    leaders = entries.groupBy("key").agg(F.min("head").alias("leader"), F.max("head").alias("last")).where("leader <> last")
    leaders = leaders.select("key", "leader").checkpoint()
    # Most keys belong to one set alone; their entries need no second shuffle.
    shared = found.where("n > 0").select("keys", "head").mapInArrow(_shared_entries(bit_table(leaders, "key")), "key long, head long")
    pairs = (
        shared.join(leaders, "key")
        .where("head <> leader")
        .select("head", "leader")
        .distinct()
        .join(nodes.select("head", "node"), "head")
        .join(nodes.select(F.col("head").alias("leader"), F.col("node").alias("first")), "leader")
        .select("node", F.col("first").alias("leader"))
        .checkpoint()
    )

    paired = pairs.select("node").union(pairs.select("leader")).distinct().join(nodes.select("node", "digest", "head"), "node").checkpoint()
    sets = (
        texts.select("text")
        .mapInArrow(_chosen_sets(shingle, bit_table(paired, "head")), "digest binary, shingles array<long>")
        .groupBy("digest")
        .agg(F.first("shingles").alias("shingles"))
        .join(paired, "digest")
        .select("node", "shingles")
        .checkpoint()
    )

    as_links = lambda v: v.where("linked").select(F.col("node").alias("a"), F.col("leader").alias("b"))
    verified = _differing(pairs, sets, percent).checkpoint()
    more = _differing(_remaining_pairs(verified, as_links(verified), percent), sets, percent).select("node", "leader", "linked")
    links = as_links(verified).union(as_links(more))

    classes = found.select("doc_id", "n", "digest").join(nodes.select("digest", "node"), "digest", "left")
    classes = classes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = classes.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return classes.join(least, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def without_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = SHINGLE,
    percent: int = PERCENT,
) -> DataFrame:
    """The input's rows and columns with one row of each class: the one with the smallest id.

    Every text without words is a class of its own; of rows that repeat id and text one stays.
    """
    row_id = named(id_column)
    own = F.struct(row_id.isNull().alias("none"), row_id.alias("id"), F.xxhash64(named(text_column)).alias("text"))
    rows = docs.select(F.struct(*[named(c) for c in docs.columns]).alias("row"), named(text_column).alias("text"), own.alias("own"))
    classes = near_duplicate_classes(rows.select("own", "text"), "own", "text", shingle, percent)
    kept = classes.where("doc_id <=> component_id").select(F.col("doc_id").alias("own")).distinct()
    # `<=>`, as the id inside may be null.
    return (
        rows.select("row", "own")
        .join(kept.withColumnRenamed("own", "kept"), F.col("own").eqNullSafe(F.col("kept")), "left_semi")
        .dropDuplicates(["own"])
        .select("row.*")
    )
