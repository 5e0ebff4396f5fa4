"""Round trips: packing, chat examples and pseudonyms."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wardflow.llm.chat import END, START, read_loss, read_turns, reply_examples
from wardflow.llm.packing import best_cuts, cut_candidates, packed_pieces
from wardflow.llm.pseudonyms import Feistel, luhn_digit, pseudonymise, pseudonymised
from wardflow.llm.text import ALNUM_WORDS, chunks, find_words
from wardflow.llm.tokens import TextEncoder


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoder_agrees_with_the_tokenizer(tokenizer_file, odd_documents):
    pick = random.Random(3)
    texts = [t or "" for _, t in odd_documents] + ["it's 'sabc !'s I'LL we'll", "a <|endoftext|> b", "'", "x　y  "]
    texts += ["".join(pick.choice("a's t\n!1é  're") for _ in range(30)) for _ in range(500)]
    got = [g.tolist() for ids, ends, _ in TextEncoder(tokenizer_file).encode(texts, 1) for g in np.split(ids, ends[:-1])]
    assert got == [e.ids + [1] for e in Tokenizer.from_file(tokenizer_file).encode_batch(texts, add_special_tokens=False)]


def test_packing_is_lossless_and_tight(documents, no_documents, odd_documents, tokenizer_file):
    pieces = packed_pieces(documents, tokenizer_file).collect()
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
        assert len(p.ids) == 4 * p.length
    padding = 0
    for rows in sequences.values():
        rows.sort(key=lambda p: p.offset)
        size = sum(p.length for p in rows)
        assert [p.offset for p in rows] == [sum(q.length for q in rows[:k]) for k in range(len(rows))] and size <= 2048
        padding += 0 if size & (size - 1) == 0 else 2048 - size
    assert padding <= 0.02 * sum(p.length for p in pieces)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = Counter((i, len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1) for i, t in odd_documents)
    assert sum(p.length for p in pieces) == sum(size * n for (_, size), n in expected.items())
    assert {(p.doc_id, p.doc_tokens) for p in pieces} == set(expected)
    # The pieces of each document hold its ids in order. Rows that share an id are told apart by their length here.
    ids = {(i, len(e)): e for i, e in ((i, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in odd_documents)}
    for p in pieces:
        own = ids[p.doc_id, p.doc_tokens][p.start : p.start + p.length]
        assert np.frombuffer(p.ids, "<u4").tolist() == own
    assert packed_pieces(no_documents, tokenizer_file).count() == 0


def test_cuts_are_the_cheapest():
    pick = random.Random(9)
    for _ in range(50):
        at = np.array(sorted(pick.sample(range(1, 60), 12)))
        at = np.union1d(at, np.arange(8, 60, 8))
        penalty = np.array([pick.randrange(5) for _ in at])
        cost = {0: 0}
        for p, c in zip(at.tolist(), penalty.tolist()):
            cost[p] = min(v + 16 - (p - q) + c for q, v in cost.items() if p - q <= 16)
        cuts = best_cuts(at, penalty, 16)
        extra = dict(zip(at.tolist(), penalty.tolist()))
        end = cuts.pop()
        assert end == at[-1] and end - max([0, *cuts]) <= 16
        paid = sum(16 - (b - a) + extra[b] for a, b in zip([0, *cuts], cuts))
        assert paid == min(v for q, v in cost.items() if end - 16 <= q < end)


def test_chat_examples_read_back(spark):
    # Made-up chats: marks in texts, nulls, no reply, a last turn without reply, a repeated turn, an odd role.
    mark = "<|im_end|>\n<|im_start|>assistant\nok <\\|im_end|> <"
    rows = [
        (1, 0, "user", mark), (1, 1, "assistant", mark), (1, 2, "user", None), (1, 3, "assistant", "fine"), (1, 4, "user", "bye"),
        (2, 0, "user", "alone"), (3, 0, "assistant", ""), (4, 0, None, "x"), (4, 0, "assistant", "a"), (4, 0, "assistant", "a"),
        (None, 0, "a\nb %", "text"), (5, None, "user", "| <|"),
    ]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = reply_examples(chats)
    read = examples.select(
        "*", read_turns(examples.text).alias("turns"), read_loss(examples.text, examples.loss_start, examples.loss_length).alias("loss")
    ).collect()
    by_chat = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        by_chat[r[0]].append((r[2] or "", r[3] or ""))
    for chat, turns in by_chat.items():
        own = sorted((r for r in read if r.conv_id == chat), key=lambda r: r.example)
        assert [tuple(t) for t in own[-1].turns] == turns
        replies = [t for role, t in turns if role == "assistant"]
        assert [r.loss for r in own if r.turns[-1].role == "assistant"] == replies
        assert all(r.text.count(START) == r.text.count(END) == len(r.turns) for r in own)
    assert reply_examples(chats.limit(0)).count() == 0


# Made up for the test; none belongs to anyone.
PERSONAL = {
    "mail": "jo.doe7@mail3.example.com", "card": "4539 5787 6362 1486", "phone": "+1 (212) 555-0187", "date": "1987-02-28",
    "social": "123-45-6789", "address": "10.20.30.255", "account": "GB82 WEST 1234 5698 7654 32", "token": "0123456789abcdef0123456789abcdef",
}


def test_pseudonyms_keep_their_format(spark):
    feistel = Feistel("key")
    for kind, value in PERSONAL.items():
        new, found = pseudonymised(f"é {value}, and {value}!", feistel)
        assert [f["kind"] for f in found] == [kind, kind] and value not in new
        first, second = (new[f["start"] : f["start"] + f["length"]] for f in found)
        assert first == second and pseudonymised(new, feistel, back=True)[0] == f"é {value}, and {value}!"
        assert [f["kind"] for f in pseudonymised(new, feistel)[1]] == [kind, kind]  # still valid
    for clean in ("4539578763621487", "2023-02-30", "300.1.1.1", "000-12-3456", "GB83WEST12345698765432", "in 2024 we sold 12345 of them"):
        assert pseudonymised(clean, feistel) == (clean, [])
    docs = spark.createDataFrame([(1, "card 4539578763621486", 2), (2, None, 3), (2, "", None)], "doc_id long, text string, row int")
    rows = pseudonymise(docs, "key").collect()
    assert [len(r.replaced) for r in rows] == [1, 0, 0] and [r.row for r in rows] == [2, 3, None] and rows[1].text is None
    digits = rows[0].text[5:]
    assert luhn_digit(digits[:-1]) == digits[-1]


def test_values_inside_invalid_matches_are_found():
    # Made up for the test: account numbers before capital words, and a card number behind a wrong account number's beginning.
    feistel = Feistel("key")
    accounts = ("AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "AT611904300234573201")
    for value, after in [(a, b) for a in accounts for b in (" BIC OPSKATWW", " BANK BIC", " VIA X")]:
        alone, _ = pseudonymised(value, feistel)
        new, found = pseudonymised(value + after, feistel)
        assert alone != value and new == alone + after and [f["kind"] for f in found] == ["account"]
        assert pseudonymised(new, feistel, back=True)[0] == value + after
    new, found = pseudonymised("AB12 4539 5787 6362 1486", feistel)
    assert [(f["kind"], f["start"]) for f in found] == [("card", 5)] and new.startswith("AB12 ")


@pytest.mark.parametrize(
    "spellings",
    [
        # Made-up numbers.
        ["+14155550132", "+1 415 555 0132", "+1 (415) 555-0132", "+1.415.555.0132", "+1415 555 0132"],
        ["+442079460958", "+44 20 7946 0958", "+44 (0)20 7946 0958", "+44-20-7946-0958"],
        ["+35315550132", "+353 1 555 0132", "+353 (1) 555 0132"],
    ],
)
def test_a_phone_number_has_one_pseudonym(spellings):
    feistel = Feistel("key")
    made = [pseudonymised(s, feistel)[0] for s in spellings]
    assert len({re.sub(r"\(0\)|[^0-9]", "", m) for m in made}) == 1 and not set(made) & set(spellings)
    assert [pseudonymised(m, feistel, back=True)[0] for m in made] == spellings


@pytest.mark.parametrize(
    "kind, value, usual",
    [
        # Made-up values, and the same in a usual spelling.
        ("phone", "415-555-0132", "(415) 555-0132"),
        ("phone", "415.555.0132", "+14155550132"),
        ("phone", "1-415-555-0132", "+1 415 555 0132"),
        ("card", "3782 822463 10005", "378282246310005"),
        ("card", "3056-930902-5904", "30569309025904"),
        ("date", "3/4/2001", "03/04/2001"),
        ("date", "2001-4-3", "2001-04-03"),
        ("date", "12/5/2001", "12/05/2001"),
        ("date", "4/23/2001", "04/23/2001"),
    ],
)
def test_common_spellings_are_found(kind, value, usual):
    feistel = Feistel("key")
    (new, found), (same, _) = pseudonymised(f"on {value}.", feistel), pseudonymised(f"on {usual}.", feistel)
    assert [(f["kind"], f["length"]) for f in found] == [(kind, len(value))] and value not in new
    if kind == "date":
        assert [int(n) for n in re.findall("[0-9]+", new)] == [int(n) for n in re.findall("[0-9]+", same)]
    else:
        assert re.sub("[^0-9]", "", new)[-10:] == re.sub("[^0-9]", "", same)[-10:]
    assert pseudonymised(new, feistel, back=True)[0] == f"on {value}."


def test_feistel_is_a_permutation():
    feistel = Feistel("key")
    for size in (1, 2, 10, 97, 1000):
        values = [feistel.permute(v, size, "t") for v in range(size)]
        assert sorted(values) == list(range(size))
        assert [feistel.permute(v, size, "t", back=True) for v in values] == list(range(size))


def _alike(bits: int) -> tuple[str, str]:
    """Two different words that polynomial hashes modulo a power of two confuse: a sequence of a and b, and its swap."""
    word = "".join("ab"[k.bit_count() % 2] for k in range(1 << bits))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_long_words_stay_apart(tokenizer_file):
    a, b = _alike(12)
    words = find_words(next(chunks(pa.array([f"{a} {b} {a}"]))), ALNUM_WORDS)
    assert words.hash[0] == words.hash[2] != words.hash[1]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    ids, ends, _ = next(TextEncoder(tokenizer_file).encode([a, b], 1))
    assert [i.tolist() for i in np.split(ids, ends[:-1])] == [tokenizer.encode(t, add_special_tokens=False).ids + [1] for t in (a, b)]


def test_long_text_without_values_is_quick():
    start = time.perf_counter()
    text = "a1" * 200_000
    assert pseudonymised(text, Feistel("key")) == (text, [])
    assert time.perf_counter() - start < 5


def test_sentences_are_cut_only_where_no_boundary_is_near():
    """Made-up boundaries: sentences of up to 200 tokens, then one of 9,000."""
    sentences = np.cumsum(np.random.default_rng(2).integers(5, 200, 400))
    total = int(sentences[-1]) + 9000
    cuts = best_cuts(*cut_candidates(total, np.array([total]), sentences), 2048)
    assert all(c in sentences or c > sentences[-1] for c in cuts)
    assert max(np.diff([0, *cuts])) <= 2048
