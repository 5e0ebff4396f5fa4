"""Token ids of many texts with a byte-level BPE tokenizer file.

Encoding whole texts spends most of its time on words seen before. Here texts
are cut into the tokenizer's own pre-tokens with array operations, and only
pre-tokens new to the worker are encoded, by the tokenizer itself. Texts that
hold one of the tokenizer's added tokens are encoded whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from wardflow.llm.text import PrefixHash, mixed, range_hashes

LETTER, NUMBER, OTHER, SPACE, EDGE = 0, 1, 2, 3, 4
# Pre-tokens remembered by one worker before it starts afresh.
REMEMBERED = 1 << 20
CHUNK_CHARS = 2 << 20


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point, as the pre-tokenizer's pattern sees it."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    table = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            start, end = (x + 0x800 * (x >= 0xD800) for x in (run.start(), run.end() - 1))
            table[start : end + 1] = kind
    return table


def pretokens(points: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """First positions of the pre-tokens of texts laid end to end, each followed by a point of kind EDGE.

    A single space joins the word, number or sign run after it; white space before
    it stays on its own; an apostrophe starts a token with the English endings.
    """
    n = len(points)
    starts = np.ones(n, bool)
    starts[1:] = kinds[1:] != kinds[:-1]
    run = np.flatnonzero(starts)
    run_end = np.append(run[1:], n)
    before_word = (kinds[run] == SPACE) & (kinds[np.minimum(run_end, n - 1)] != EDGE)
    last = run_end[before_word] - 1
    starts[last] = True
    joined = last[points[last] == 32]
    starts[joined + 1] = False

    quote = run[(points[run] == 39) & (kinds[run] == OTHER) & (run_end - run == 1) & starts[run]]
    quote = quote[kinds[quote + 1] == LETTER]
    first, second = points[quote + 1], points[np.minimum(quote + 2, n - 1)]
    size = np.where(np.isin(first, [*map(ord, "stmd")]), 2, 0)
    for a, b in ("re", "ve", "ll"):
        size[(first == ord(a)) & (second == ord(b))] = 3
    quote, size = quote[size > 0], size[size > 0]
    starts[quote + 1] = False
    starts[quote + size] = True
    # Neighbouring edges, around empty texts, are pre-tokens of their own.
    starts[kinds == EDGE] = True
    return np.flatnonzero(starts)


def _merger(tokenizer_file: str) -> tiktoken.Encoding | None:
    """An encoder of single pre-tokens by the file's own merges, several times faster on short words.

    None if the file's merges are not in the order of their ids, which such an encoder relies on.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = json.load(file)["model"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    order = [model["vocab"][a + b] for a, b in pairs]
    if order != sorted(order) or not set(byte_of) <= set(model["vocab"]):
        return None
    merged = {*byte_of, *(a + b for a, b in pairs)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token in merged}
    return tiktoken.Encoding("pretokens", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})


class TextEncoder:
    """Ids of texts as one flat array, with the positions where texts and sentences end."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.merger = _merger(tokenizer_file)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.flat, self.used = np.zeros(1 << 20, np.uint32), 0
        self.offset, self.size = np.zeros(REMEMBERED * 2, np.int64), np.zeros(REMEMBERED * 2, np.int32)

    def _encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, keys: list[int], words: list[str]) -> None:
        for key, ids in zip(keys, map(self.merger.encode_ordinary, words) if self.merger else self._encode(words)):
            if self.used + len(ids) > len(self.flat):
                self.flat = np.concatenate([self.flat, np.zeros(max(len(self.flat), len(ids)), np.uint32)])
            slot = len(self.known)
            if slot == len(self.offset):
                self.offset, self.size = np.tile(self.offset, 2), np.tile(self.size, 2)
            self.known[key] = slot
            self.flat[self.used : self.used + len(ids)] = ids
            self.offset[slot], self.size[slot] = self.used, len(ids)
            self.used += len(ids)

    def encode(self, texts: list[str], end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For runs of texts: ids with `end_id` after each text, the end of each text, and the ends of sentences."""
        i = 0
        while i < len(texts):
            j, held = i, 0
            while j < len(texts) and (j == i or held + len(texts[j]) <= CHUNK_CHARS):
                if self.added is not None and self.added.search(texts[j]):
                    break
                held += len(texts[j]) + 1
                j += 1
            if j > i:
                yield self._run(texts[i:j], end_id)
                i = j
            else:
                ids = np.array(self._encode([texts[i]])[0] + [end_id], np.uint32)
                yield ids, np.array([len(ids)]), np.zeros(0, np.int64)
                i += 1

    def _run(self, texts: list[str], end_id: int):
        if len(self.known) > REMEMBERED:
            self._forget()
        whole = "\n".join(texts) + "\n"
        points = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        edges = np.cumsum([len(t) + 1 for t in texts]) - 1
        kinds = character_classes()[points]
        kinds[edges] = EDGE
        start = pretokens(points, kinds)
        end = np.append(start[1:], len(points))
        is_edge = kinds[start] == EDGE
        keys = range_hashes(PrefixHash(mixed(points.astype(np.uint64) + np.uint64(1))), points, start, end)
        distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
        slots = [self.known.get(k, -1) for k in distinct.tolist()]
        new = [k for k, slot in enumerate(slots) if slot < 0]
        if new:
            self._learn([int(distinct[k]) for k in new], [whole[start[first[k]] : end[first[k]]] for k in new])
            for k in new:
                slots[k] = self.known[int(distinct[k])]
        slot = np.array(slots)[which]
        size = np.where(is_edge, 1, self.size[slot]).astype(np.int64)
        ends = np.cumsum(size)
        at = np.repeat(self.offset[slot] - (ends - size), size) + np.arange(ends[-1])
        ids = self.flat[np.minimum(at, len(self.flat) - 1)]
        ids[ends[is_edge] - 1] = end_id
        closing = np.isin(points[end - 1], [*map(ord, ".!?\n")]) & ~is_edge
        return ids, ends[is_edge], ends[closing]
