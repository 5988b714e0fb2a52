"""Replacement of personal data by pseudonyms of the same format."""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import ipaddress
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# Written without separators, a number shows only by this list where its country code ends.
COUNTRY_CODE = re.compile(r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
# How long the account numbers of each country are; it shows where one in groups ends.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


@functools.lru_cache(maxsize=10_000)
def _alphabet(char: str) -> tuple[str, bool]:
    """The characters that can stand for a letter or digit, from the same part of Unicode, and whether they have cases."""
    def kind(c: str) -> str:
        cased = c.isalpha() and len(c.upper()) == 1 and c.upper() != c and c.upper().lower() == c
        return "cased" if cased else "letter" if c.isalpha() else "digit" if c.isdecimal() else ""

    wanted = "cased" if kind(char.lower()[0]) == "cased" else kind(char)
    first = ord(char.lower()[0] if wanted == "cased" else char) & ~127
    return "".join(c for c in map(chr, range(first, first + 128)) if kind(c) == wanted and (wanted != "letter" or c == c.lower() or c == char)), wanted == "cased"


class Permuter:
    """A keyed permutation of whole numbers: a Feistel network that is run again until its result is in range."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def __call__(self, value: int, size: int, kind: str) -> int:
        """Where ``value``, from 0 to under ``size``, goes; each ``kind`` has a permutation of its own."""
        half = max(1, (size - 1).bit_length() + 1 >> 1)
        mask, width = (1 << half) - 1, half + 7 >> 3
        while True:
            left, right = value >> half, value & mask
            for i in range(ROUNDS):
                mixed = hashlib.blake2b(right.to_bytes(width, "big"), digest_size=min(64, width + 8), key=self.key,
                                        person=f"{kind[:8]}{size % 99991:05d}{i}".encode()[:16]).digest()
                left, right = right, left ^ int.from_bytes(mixed, "big") & mask
            value = left << half | right
            if value < size:
                return value

    def fields(self, values: list[tuple[int, int, int]], kind: str) -> list[int]:
        """Permute several numbers together, each given with its least and largest value."""
        whole, size = 0, 1
        for value, low, high in values:
            whole = whole * (high - low + 1) + value - low
            size *= high - low + 1
        whole, out = self(whole, size, kind), []
        for _, low, high in reversed(values):
            whole, rest = divmod(whole, high - low + 1)
            out.append(rest + low)
        return out[::-1]

    def characters(self, text: str, kind: str) -> str:
        """Permute letters among letters of their script and digits among digits. Case stays and doesn't count; other characters stay."""
        places = [(i, *_alphabet(c)) for i, c in enumerate(text) if c.isalpha() or c.isdecimal()]
        values = [(alphabet.index(text[i].lower() if cased else text[i]), 0, len(alphabet) - 1) for i, alphabet, cased in places]
        out = list(text)
        for (i, alphabet, cased), v in zip(places, self.fields(values, kind) if values else []):
            out[i] = alphabet[v].upper() if cased and text[i] != text[i].lower() else alphabet[v]
        return "".join(out)


def _with_digits(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in text)


def _luhn_digit(body: str) -> str:
    total = sum(sum(divmod(int(c) * (2 if i % 2 == 0 else 1), 10)) for i, c in enumerate(reversed(body)))
    return str(-total % 10)


def card(text: str, permute: Permuter) -> str | None:
    """A payment card number with a right check digit; the pseudonym has one too, and the same first digit."""
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or digits[0] == "0" or _luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = digits[0] + permute.characters(digits[1:-1], "card" + digits[0])
    return _with_digits(text, body + _luhn_digit(body))


def address(text: str, permute: Permuter) -> str | None:
    """An IPv4 address whose parts keep their number of digits."""
    ranges = {1: (0, 9), 2: (10, 99), 3: (100, 255)}
    parts = text.split(".")
    if any(int(p) > 255 or len(p) != len(str(int(p))) for p in parts):
        return None
    return ".".join(map(str, permute.fields([(int(p), *ranges[len(p)]) for p in parts], "ip")))


def phone(text: str, permute: Permuter) -> str | None:
    """A number of ten digits, or one with a country code, which stays. Separators don't count."""
    country = COUNTRY_CODE.match(text)
    lead = country.group() if country else ""
    digits = re.sub(r"\D", "", text[len(lead):])
    new = _ten_digits(digits, permute) if lead in ("", "+1") and len(digits) == 10 else permute.characters(digits, "phone")
    return lead + _with_digits(text[len(lead):], new)


def _ten_digits(digits: str, permute: Permuter) -> str:
    """Numbers whose area code and exchange start with 2 to 9, as real ones do, are permuted among themselves, and so are the others."""
    def real(number: str) -> bool:
        return number[0] > "1" and number[3] > "1"

    if not real(digits):
        digits = permute.characters(digits, "phone")
        while real(digits):
            digits = permute.characters(digits, "phone")
        return digits
    a, b, c = permute.fields([(int(digits[:3]), 200, 999), (int(digits[3:6]), 200, 999), (int(digits[6:]), 0, 9999)], "phone")
    return f"{a}{b}{c:04d}"


def social_security(text: str, permute: Permuter) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    area, group, serial = permute.fields([(area - (area > 666), 1, 898), (group, 1, 99), (serial, 1, 9999)], "ssn")
    return f"{area + (area >= 666):03d}-{group:02d}-{serial:04d}"


def _iban_check(country: str, account: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in account + country + "00")) % 97


def iban(text: str, permute: Permuter) -> str | None:
    """A bank account number with right check digits, in one piece or in groups; country and check digits stay right.

    Words or numbers after the last group can look like more groups. They are left out of what is returned.
    """
    while len(plain := text.replace(" ", "")) >= 15:
        country, check, account = plain[:2], plain[2:4], plain[4:]
        ends = " " not in text or len(plain) == IBAN_LENGTHS.get(country, len(plain))
        if ends and _iban_check(country, account) == int(check):
            account = permute.characters(account, "iban" + country)
            new = iter(f"{country}{_iban_check(country, account):02d}{account}")
            return "".join(c if c == " " else next(new) for c in text)
        text = text.rpartition(" ")[0]
    return None


def _read_date(parts: list[str]) -> tuple[str, int] | None:
    """The order of day, month and year, and the day's number. What can be read day first is."""
    for order in ["ymd"] if len(parts[0]) == 4 else ["dmy", "mdy"]:
        found = dict(zip(order, map(int, parts)))
        try:
            day = dt.date(found["y"], found["m"], found["d"]).toordinal()
        except ValueError:
            continue
        return (order, day) if FIRST_DAY <= day <= LAST_DAY else None
    return None


def date(text: str, permute: Permuter) -> str | None:
    """A day from 1900 to 2099 as year-month-day, or as day and month, in either order, before the year.

    Dates are permuted among those of the same order and lengths, so that no two share a pseudonym.
    """
    mark = re.search(r"\D", text).group()
    parts = text.split(mark)
    read = _read_date(parts)
    if read is None:
        return None
    order, day = read
    while True:
        day = permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date" + order) + FIRST_DAY
        found = dt.date.fromordinal(day)
        values = {"d": found.day, "m": found.month, "y": found.year}
        new = [str(values[o]).zfill(len(p)) for o, p in zip(order, parts)]
        if list(map(len, new)) == list(map(len, parts)) and _read_date(new)[0] == order:
            return mark.join(new)


def long_address(text: str, permute: Permuter) -> str | None:
    """An IPv6 address; its digits are permuted among all hexadecimal ones."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return None
    places = [i for i, c in enumerate(text) if c != ":"]
    new = permute.fields([(int(text[i], 16), 0, 15) for i in places], "ipv6")
    out = list(text)
    for i, v in zip(places, new):
        out[i] = f"{v:X}" if text.isupper() else f"{v:x}"
    return "".join(out)


def national_phone(text: str, permute: Permuter) -> str | None:
    """A number that starts with the 0 of long-distance calls, which stays."""
    return "0" + _with_digits(text[1:], permute.characters(re.sub(r"\D", "", text[1:]), "phone0"))


def email(text: str, permute: Permuter) -> str | None:
    """The name before the at sign; the domain stays."""
    name, _, domain = text.partition("@")
    return f"{permute.characters(name, 'email')}@{domain}"


def secret(text: str, permute: Permuter) -> str | None:
    return permute.characters(text, "secret")


# Longer formats stand before those that could match a part of them.
NUMBERS: list[tuple[str, str, Callable[[str, Permuter], str | None]]] = [
    ("iban", r"\b[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b", iban),
    ("secret", r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b", lambda t, p: t[:4] + secret(t[4:], p)),
    ("secret", r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_(?:live|test)_[A-Za-z0-9]{16,})", lambda t, p: t[:4] + secret(t[4:], p)),
    ("address", r"(?<![\w:.])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])", long_address),
    ("address", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", address),
    ("date", r"(?<![\d/.-])(?:\d{4}([/-])\d\d?\1\d\d?|\d\d?([/.-])\d\d?\2\d{4})(?![/-]?\d)", date),
    ("ssn", r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", social_security),
    ("card", r"(?<![\d+-])\d(?:[ -]?\d){12,18}(?![ -]?\d)", card),
    ("phone", r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)", phone),
    ("phone", r"(?<![\w+])\+(?:\d{8,15}|\d(?:[ .-]?\d){7,14})(?!\d)", phone),
    ("phone", r"(?<![\w+.,/-])(?<!\d )0\d{1,4}[ -]\d{3,4}[ -]?\d{3,4}(?![\w-]|[ .,]\d)", national_phone),
    ("phone", r"(?<![\w+])(?<!\d[.,/-])\d{10}(?!\w|[.,/-]\d)", phone),
]
NAMED_SECRET = re.compile(r"(\b(?:password|passwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?)([^\s\"'<>,;]{8,})", re.I)
EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}\b")
FINDERS = [(name, re.compile(pattern), change) for name, pattern, change in NUMBERS]


def pseudonymise(text: str, permute: Permuter) -> tuple[str, dict[str, int]]:
    """The text with pseudonyms, and how many values of each kind were replaced."""
    spans: list[tuple[int, int, str, str]] = []  # of the text as it was, so that no pseudonym is replaced again

    def take(kind: str, start: int, end: int, new: str | None) -> None:
        if new is not None and all(end <= a or b <= start for a, b, _, _ in spans):
            spans.append((start, end, new, kind))

    if "@" in text:
        for m in EMAIL.finditer(text):
            take("email", *m.span(), email(m.group(), permute))
    for m in NAMED_SECRET.finditer(text):
        # After a colon, a plain word may be ordinary prose.
        if "=" in m.group(1) or m.group(1)[-1] in "\"'" or re.search(r"\d", m.group(2)):
            take("secret", *m.span(2), secret(m.group(2), permute))
    if re.search(r"\d", text):
        for kind, pattern, change in FINDERS:
            m = pattern.search(text)
            while m:
                new = change(m.group(), permute)
                end = m.end() if new is None else m.start() + len(new)
                take(kind, m.start(), end, new)
                m = pattern.search(text, end)
    out, at, counts = [], 0, {}
    for start, end, new, kind in sorted(spans):
        out += [text[at:start], new]
        at = end
        counts[kind] = counts.get(kind, 0) + 1
    return "".join([*out, text[at:]]), counts


def replace_private_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace e-mail names, card, account, phone and social security numbers, addresses, dates and secrets in whole texts.

    Numbers and dates are replaced only if they are valid: check digits, ranges and the calendar must be right, and are
    right in the pseudonym. Phone numbers are replaced whatever their digits are. A keyed Feistel network permutes the
    values of each format, so equal values have equal pseudonyms in all documents and different values have different
    ones. Whoever has ``key`` can undo it.

    Returns the columns of ``docs`` with the text replaced and ``replaced``, the number of values by kind, in place of
    a column of that name. Null texts stay null, with nothing replaced; an empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c not in (text_col, "replaced")]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("rest"), F.col(f"`{text_col}`").alias("text"))

    def change(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permute = Permuter(key.encode())
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                out = [(None, {}) if t is None else pseudonymise(t, permute) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("rest"), pa.array([t for t, _ in out], pa.string()),
                     pa.array([list(n.items()) for _, n in out], pa.map_(pa.string(), pa.int32()))], ["rest", "text", "replaced"])

    out = rows.mapInArrow(change, f"rest {rows.schema['rest'].dataType.simpleString()}, text string, replaced map<string,int>")
    return out.select(*[F.col("text").alias(c) if c == text_col else F.col(f"rest.`{c}`") for c in docs.columns if c != "replaced"], "replaced")
