"""Format-preserving pseudonyms for personal data in texts.

Numbers, dates and identifiers are found by their form and validated (card check
digits, octets, calendar, area codes). Each is replaced by another valid value of the
same format: a Feistel network keyed with a secret permutes all values of the format, so
equal values get equal pseudonyms in every document, different ones never meet, and only
the holder of the key can reverse them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import secrets
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_SETTING = "spark.hatloom.pseudonym.key"
ROUNDS = 8
PIECE = 200  # characters of a secret that are permuted together
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()
_ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
_HEX = "0123456789abcdef"

# What is looked for, most specific first.
FORMS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "secret": r"(?i:(?<=password=)|(?<=passwd=)|(?<=secret=)|(?<=token=))[^\s\"']{4,}"
              r"|\b(?:AKIA|ASIA)[A-Z0-9]{16}\b|\bgh[pousr]_[A-Za-z0-9]{36}\b",
    "hex": r"\b[0-9a-f]{32,128}\b",
    "date": r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\d/-]|\.\d)",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "national": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
    "phone": r"(?<![\d(])(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)",
}
_PATTERN = re.compile("|".join(f"(?P<{name}>{form})" for name, form in FORMS.items()))
# Only runs of words that can hold a value are searched closely. Its first word has one of
# these signs or, as access keys and hex digits may be all letters, 20 characters. The words
# after it have a digit or, in account numbers, capitals.
_RUN = re.compile(r"(?<!\S)(?:[^\s0-9@=]*+[0-9@=]|\S{20})\S*+(?: (?:[^\s0-9]*+[0-9]|[A-Z]++(?![a-z]))\S*+)*+")
# Characters of an account number in each country that has them.
_IBAN_LENGTHS = {country: int(n) for n, countries in (line.split(":") for line in (
    "15:NO", "16:BE", "18:DK FI FK FO GL NL SD", "19:MK SI", "20:AT BA EE KZ LT LU MN XK", "21:CH HR LI LV",
    "22:BG BH CR DE GB GE IE ME RS VA", "23:AE GI IL IQ OM SO TL", "24:AD CZ ES MD PK RO SA SE SK TN VG", "25:LY PT ST",
    "26:IS TR", "27:BI DJ FR GR IT MC MR SM", "28:AL AZ BY CY DO GT HN HU LB NI PL SV", "29:BR EG PS QA UA",
    "30:JO KW MU YE", "31:MT SC", "32:LC", "33:RU")) for country in countries.split()}


class Feistel:
    """A keyed permutation of the numbers below any size."""

    def __init__(self, key: bytes):
        self.key = key

    def _round(self, tweak: str, step: int, value: int, bits: int) -> int:
        data = f"{tweak}|{step}|{bits}|{value}".encode()
        digest = hashlib.blake2b(data, key=self.key[:64], digest_size=max(8, -(-bits // 8))).digest()
        return int.from_bytes(digest[:64]) & ((1 << bits) - 1)

    def permute(self, value: int, size: int, tweak: str, back: bool = False) -> int:
        """Another number below ``size``; ``back`` undoes it. Values that leave the range walk on."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
                if back:
                    left, right = right ^ self._round(tweak, step, left, half), left
                else:
                    left, right = right, left ^ self._round(tweak, step, right, half)
            value = left << half | right
            if value < size:
                return value

    def characters(self, text: str, tweak: str, alphabets: list[str] = _ALPHABETS, back: bool = False) -> str:
        """Permute letters and digits among those of their kind; other characters stay."""
        places = [next((a for a in alphabets if c in a), "") for c in text]
        value, size = 0, 1
        for c, a in zip(text, places, strict=True):
            if a:
                value, size = value * len(a) + a.index(c), size * len(a)
        if size == 1:
            return text
        value = self.permute(value, size, f"{tweak}|{''.join(a[:1] or '-' for a in places)}", back)
        out = list(text)
        for i in reversed([i for i, a in enumerate(places) if a]):
            value, digit = divmod(value, len(places[i]))
            out[i] = places[i][digit]
        return "".join(out)


def luhn_digit(digits: str) -> str:
    """The check digit that belongs after ``digits``."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(form: str, characters: str) -> str:
    """``characters`` in the places of letters and digits in ``form``."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in form)


def _walk(feistel: Feistel, text: str, tweak: str, back: bool, valid: Callable[[str], bool]) -> str:
    """Permute until the value is valid again, which keeps the permutation one to one."""
    while True:
        text = feistel.characters(text, tweak, back=back)
        if valid(text):
            return text


def _card(f: Feistel, value: str, back: bool) -> str | None:
    digits = re.sub(r"\D", "", value)
    if luhn_digit(digits[:-1]) != digits[-1]:  # an account number without a check digit
        return _refill(value, f.characters(digits, "account", back=back))
    body = f.characters(digits[:-1], "card", back=back)
    return _refill(value, body + luhn_digit(body))


def _date(f: Feistel, value: str, back: bool) -> str | None:
    form = "%Y-%m-%d" if value[4] == "-" else f"%d{value[2]}%m{value[2]}%Y"
    try:
        day = dt.datetime.strptime(value, form).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    return dt.date.fromordinal(FIRST_DAY + f.permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date", back)).strftime(form)


def _address(f: Feistel, value: str, back: bool) -> str | None:
    octets = list(map(int, value.split(".")))
    if max(octets) > 255:
        return None
    return ".".join(map(str, f.permute(int.from_bytes(bytes(octets)), 1 << 32, "address", back).to_bytes(4)))


def _iban_check(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _without_followers(value: str) -> str:
    """An account number without the capitals or digits that stand after it."""
    words = value.split(" ")
    size = _IBAN_LENGTHS.get(value[:2])
    ends = [i for i in range(1, len(words)) if sum(map(len, words[:i])) == size]
    return " ".join(words[:ends[0]]) if ends else value


def _iban(f: Feistel, value: str, back: bool) -> str | None:
    plain = value.replace(" ", "")
    if _iban_check(plain[:2], plain[4:]) != plain[2:4]:
        return None
    account = f.characters(plain[4:], "iban", back=back)
    return _refill(value, plain[:2] + _iban_check(plain[:2], account) + account)


def _phone(f: Feistel, value: str, back: bool) -> str | None:
    digits = re.sub(r"\D", "", value)
    if len(digits) < 10:
        return _refill(value, f.characters(digits, "phone", back=back))
    country, rest = digits[:-10], digits[-10:]
    # North American area codes and exchanges start with 2 to 9; others stay outside that plan.
    kind = rest[0] > "1" and rest[3] > "1"
    return _refill(value, country + _walk(f, rest, "phone", back, lambda n: (n[0] > "1" and n[3] > "1") == kind))


def _email(f: Feistel, value: str, back: bool) -> str | None:
    name, _, host = value.rpartition("@")
    return f"{f.characters(name, f'email|{host.lower()}', back=back)}@{host}"


def _secret(f: Feistel, value: str, back: bool) -> str | None:
    kind = re.match("(?:AKIA|ASIA|gh[pousr]_)?", value)[0]
    rest = value[len(kind):]
    return kind + "".join(f.characters(rest[i:i + PIECE], f"secret{i or ''}", back=back) for i in range(0, len(rest), PIECE))


_CHANGES: dict[str, Callable[[Feistel, str, bool], str | None]] = {
    "email": _email, "date": _date, "address": _address, "iban": _iban, "card": _card, "phone": _phone,
    "secret": _secret,
    "national": lambda f, v, back: f.characters(v, "national", back=back),
    "hex": lambda f, v, back: f.characters(v, "hex", [_HEX], back),
}


class Pseudonymiser:
    """Replaces personal data in texts under one key."""

    def __init__(self, key: bytes):
        feistel = Feistel(key)

        @lru_cache(100_000)
        def change(kind: str, value: str, back: bool) -> str | None:
            return _CHANGES[kind](feistel, value, back)

        self.change = change

    def replace(self, text: str | None, back: bool = False) -> tuple[str | None, int]:
        """The text with pseudonyms, and how many. Values that fail validation stay."""
        if not text:
            return text, 0
        found = 0

        def put(run: re.Match) -> str:
            nonlocal found
            new, n = self.search(run[0], back)
            found += n
            return new

        return _RUN.sub(put, text), found

    def search(self, text: str, back: bool = False) -> tuple[str, int]:
        """Like ``replace``, with a close look at every character."""
        out, found, done = [], 0, 0
        while match := _PATTERN.search(text, done):
            value = _without_followers(match[0]) if match.lastgroup == "iban" else match[0]
            change = self.change if len(value) <= PIECE else self.change.__wrapped__  # long values are not kept
            new = change(match.lastgroup, value, back)
            found += new is not None
            out += text[done:match.start()], value if new is None else new
            done = match.start() + len(value)
        return "".join(out) + text[done:], found


def session_key(spark: SparkSession) -> bytes:
    """The secret in ``spark.hatloom.pseudonym.key``. Without it, a new one for each call:
    values stay linked within the result, and nobody can reverse them."""
    given = spark.conf.get(KEY_SETTING, None)
    return hashlib.blake2b(given.encode()).digest() if given else secrets.token_bytes(64)


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with personal data in its text replaced, and if named their number in
    ``count_col`` (replacing a column of that name). All other columns, null texts and
    repeated rows stay as they are."""

    @F.pandas_udf("text string, n long")
    def change(texts: pd.Series) -> pd.DataFrame:
        found = cached(key)
        return pd.DataFrame([found.replace(t) for t in texts], columns=["text", "n"])

    changed = docs.withColumn("__changed", change(F.col(text_col)))
    columns = [F.col("__changed.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != count_col]
    return changed.select(*columns, *([F.col("__changed.n").alias(count_col)] if count_col else []))


@lru_cache(1)
def cached(key: bytes) -> Pseudonymiser:
    """One per worker, so that values met before are not computed again."""
    return Pseudonymiser(key)


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal data: doc_id, text, n_replaced."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymise(docs, session_key(spark), count_col="n_replaced")
