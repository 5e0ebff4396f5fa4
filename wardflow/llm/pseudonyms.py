"""Format-preserving pseudonyms for personal data in texts.

Card and account numbers, phone and social security numbers, dates, network
and mail addresses and access tokens are found by pattern and validated (check
digits, calendar, ranges). Each is replaced by a keyed permutation of its own
format: digits stay digits, check digits stay right, dates stay dates. Equal
values get equal pseudonyms in every document, however they are spaced, and
whoever holds the key can reverse them. Numbers that fail validation stay, but
valid values inside them are found.

Null text stays null and nothing is found in it. The permutation is a Feistel
network over the integers below the size of the format; values that leave the
range walk on until they are back inside.
"""

from __future__ import annotations

import datetime
import hashlib
import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.llm.exact_duplicates import named

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()


class Feistel:
    """Keyed permutations of the integers below any size."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode(), digest_size=32).digest()

    def _round(self, number: int, tweak: str, half: int) -> int:
        data = f"{number}|{tweak}|{half}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=32).digest(), "big")

    def permute(self, value: int, size: int, tweak: str, back: bool = False) -> int:
        left_size = math.isqrt(size - 1) + 1 if size > 1 else 1
        right_size = -(-size // left_size)
        while True:
            left, right = divmod(value, right_size)
            for r in reversed(range(ROUNDS)) if back else range(ROUNDS):
                sign = -1 if back else 1
                if r % 2:
                    right = (right + sign * self._round(r, tweak, left)) % right_size
                else:
                    left = (left + sign * self._round(r, tweak, right)) % left_size
            value = left * right_size + right
            if value < size:
                return value

    def characters(self, text: str, tweak: str, back: bool = False) -> str:
        """Permute all letters and digits of a text inside their kinds; other characters stay."""
        kinds = [next((k for k in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c in k), "") for c in text]
        return self._mixed_radix(text, kinds, tweak, back)

    def _mixed_radix(self, text: str, kinds: list[str], tweak: str, back: bool) -> str:
        value, size = 0, 1
        for c, kind in zip(text, kinds):
            if kind:
                value, size = value * len(kind) + kind.index(c), size * len(kind)
        value = self.permute(value, size, f"{tweak}{size}", back)
        out = []
        for c, kind in zip(reversed(text), reversed(kinds)):
            if kind:
                value, digit = divmod(value, len(kind))
                c = kind[digit]
            out.append(c)
        return "".join(reversed(out))

    def hexadecimal(self, text: str, tweak: str, back: bool = False) -> str:
        digits = "0123456789ABCDEF" if text.upper() == text else "0123456789abcdef"
        return self._mixed_radix(text, [digits if c in digits else "" for c in text], tweak, back)


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _refill(shape: str, digits: str) -> str:
    """The text with its digits replaced in order."""
    it = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(it), shape)


def luhn_digit(payload: str) -> str:
    total = sum(sum(divmod(int(d) * (2 if k % 2 == 0 else 1), 10)) for k, d in enumerate(reversed(payload)))
    return str(-total % 10)


def _card(f: Feistel, text: str, back: bool) -> str | None:
    digits = _digits(text)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    # The first digit names the industry and stays.
    payload = digits[0] + f.characters(digits[1:-1], "card", back)
    return _refill(text, payload + luhn_digit(payload))


# Calling codes of one and two digits; all others have three.
CALLING_CODE = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}")


def _phone(f: Feistel, text: str, back: bool) -> str | None:
    digits = _digits(text)
    # Without a plus sign, eleven digits are a ten-digit number behind its calling code 1.
    kept = CALLING_CODE.match(digits)[0] if text.startswith("+") else digits[:-10]
    # The zero in +44 (0)20 is dialled only inside the country.
    if kept and re.match(r"[^(]*\(0\)", text) and digits[len(kept)] == "0":
        kept += "0"
    old = digits[len(kept) :]
    new = f.characters(old, "phone", back)
    # A first digit other than zero stays so, or the pseudonym could show such a zero where there was none.
    while (new[0] == "0") != (old[0] == "0"):
        new = f.characters(new, "phone", back)
    return _refill(text, kept + new)


def _social(f: Feistel, text: str, back: bool) -> str | None:
    area, group, serial = text.split("-")
    valid = [a for a in range(1, 900) if a != 666]
    if int(area) not in valid or int(group) == 0 or int(serial) == 0:
        return None
    value = (valid.index(int(area)) * 99 + int(group) - 1) * 9999 + int(serial) - 1
    value, serial = divmod(f.permute(value, len(valid) * 99 * 9999, "social", back), 9999)
    return f"{valid[value // 99]:03}-{value % 99 + 1:02}-{serial + 1:04}"


def _address(f: Feistel, text: str, back: bool) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    value = f.permute(int.from_bytes(bytes(parts), "big"), 1 << 32, "address", back)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _mail(f: Feistel, text: str, back: bool) -> str | None:
    owner, _, top = text.rpartition(".")
    return f.characters(owner, "mail", back) + "." + top


# Letters and digits of an account number, by country.
ACCOUNT_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
        28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
        32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


def _account(f: Feistel, text: str, back: bool) -> str | None:
    plain = text.replace(" ", "")
    number = lambda t: int("".join(str(int(c, 36)) for c in t))
    if number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    body = f.characters(plain[4:], "account" + plain[:2], back)
    plain = plain[:2] + f"{98 - number(body + plain[:2] + '00') % 97:02}" + body
    it = iter(plain)
    return "".join(" " if c == " " else next(it) for c in text)


def _date(f: Feistel, text: str, back: bool) -> str | None:
    mark = re.search(r"[./-]", text)[0]
    parts = text.split(mark)
    year_first = len(parts[0]) == 4
    year, month, day = map(int, parts if year_first else reversed(parts))
    swapped = not year_first and month > 12
    if swapped:
        day, month = month, day
    try:
        old = new = datetime.date(year, month, day)
    except ValueError:
        return None
    if not FIRST_DAY <= old.toordinal() <= LAST_DAY:
        return None
    # One-digit days and months stay so, and days that cannot be months, so that the pseudonym is written and read like the date.
    look = lambda d: (d.day < 10, d.day > 12, d.month < 10)
    while True:
        new = datetime.date.fromordinal(
            FIRST_DAY + f.permute(new.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date", back)
        )
        if look(new) == look(old):
            break
    # A date such as 03/04/2001 reads both ways; it is read day first.
    order = (new.year, new.month, new.day) if year_first else (new.month, new.day, new.year) if swapped else (new.day, new.month, new.year)
    return mark.join(f"{n:0{len(part)}}" for n, part in zip(order, parts))


def _token(f: Feistel, text: str, back: bool) -> str | None:
    return f.hexadecimal(text, "token", back)


# Kind, pattern and pseudonym; the first pattern that matches at a place decides.
KINDS: list[tuple[str, str, Callable[[Feistel, str, bool], str | None]]] = [
    ("mail", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _mail),
    ("token", r"(?<![0-9A-Za-z])(?:(?=[0-9a-f]*[a-f])(?=[0-9a-f]*[0-9])[0-9a-f]{32,64}|(?=[0-9A-F]*[A-F])(?=[0-9A-F]*[0-9])[0-9A-F]{32,64})(?![0-9A-Za-z])", _token),
    ("account", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _account),
    ("phone", r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])|(?<![0-9])(?<![0-9][.-])(?:1[ .-])?[0-9]{3}(?P<p>[ .-])[0-9]{3}(?P=p)[0-9]{4}(?![0-9]|[.-][0-9])", _phone),
    ("date", r"(?<![0-9./-])(?:[0-9]{4}(?P<a>[./-])[0-9]{1,2}(?P=a)[0-9]{1,2}|[0-9]{1,2}(?P<b>[./-])[0-9]{1,2}(?P=b)[0-9]{4})(?![0-9]|[./-][0-9])", _date),
    ("social", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9]|-[0-9])", _social),
    ("address", r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])", _address),
    ("card", r"(?<![0-9])[0-9]{4}(?P<c>[ -])(?:[0-9]{4}(?P=c)){2}[0-9]{4}(?![0-9])|(?<![0-9])[0-9]{4}(?P<d>[ -])[0-9]{6}(?P=d)[0-9]{4,5}(?![0-9])|(?<![0-9])[0-9]{13,19}(?![0-9])", _card),
]
_PLACES = re.compile(r"[0-9@]")
_PATTERN = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern, _ in KINDS))
_WHOLE = {kind: re.compile(pattern) for kind, pattern, _ in KINDS}
_PSEUDONYM = {kind: make for kind, _, make in KINDS}


def _endings(kind: str, text: str) -> list[str]:
    """The text and its beginnings of whole groups that have the kind's form too, in the order in which to try them."""
    found = [text]
    while " " in text:
        text = text.rpartition(" ")[0]
        if _WHOLE[kind].fullmatch(text):
            found.append(text)
    if kind == "account":
        # Capital words behind a number look like groups of it; the country's own length tells them apart.
        found.sort(key=lambda t: len(t.replace(" ", "")) != ACCOUNT_LENGTHS.get(t[:2]))
    return found


def pseudonymised(text: str | None, feistel: Feistel, back: bool = False) -> tuple[str | None, list[dict]]:
    """The text with pseudonyms, and kind, start and length of each in the new text."""
    if not text or not _PLACES.search(text):
        return text, []
    out, found, done, size = [], [], 0, 0
    at = 0
    while match := _PATTERN.search(text, at):
        kind, start = match.lastgroup, match.start()
        for old in _endings(kind, match[0]):
            new = _PSEUDONYM[kind](feistel, old, back)
            if new is not None:
                break
        else:
            # Another value may begin inside what is not valid.
            at = start + 1
            continue
        out += [text[done:start], new]
        size += start - done
        found.append({"kind": kind, "start": size, "length": len(new)})
        size, at = size + len(new), start + len(old)
        done = at
    return "".join(out) + text[done:] if out else text, found


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """The input's rows and columns with pseudonyms in the text, and the column `replaced`: kind, start and length of each."""
    replaced = StructType.fromDDL("replaced array<struct<kind:string,start:int,length:int>>")
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feistel = Feistel(key)
        for batch in batches:
            done = [pseudonymised(t, feistel) for t in batch.column("text").to_pylist()]
            yield pa.record_batch(
                [batch.column("row"), pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], spans)],
                ["row", "text", "replaced"],
            )

    others = [c for c in docs.columns if c != text_column]
    packed = docs.select(F.struct(F.lit(0), *[named(c) for c in others]).alias("row"), named(text_column).cast("string").alias("text"))
    done = packed.mapInArrow(rows, StructType([*packed.schema, *replaced]))
    return done.select(
        *[F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns], "replaced"
    )
