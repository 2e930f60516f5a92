"""Format-preserving pseudonyms for personal data in text.

Numbers, dates and addresses are recognised, validated (check digits, calendar, ranges), and replaced by another valid value of the same
format. The replacement is a keyed permutation of all values of that format (a Feistel network with cycle walking), so
equal values stay equal in all documents, different ones stay different, and the owner of the key can turn them back.
"""

from __future__ import annotations

import datetime as dt
import math
import re
import string
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, types as T

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """A keyed permutation of ``range(size)``, or its inverse."""
    if size < 2:
        return value
    half = math.isqrt(size - 1) + 1
    order = range(ROUNDS)
    while True:
        left, right = divmod(value, half)
        for i in reversed(order) if back else order:
            source = right if i % 2 else left
            mask = int.from_bytes(blake2b(f"{kind}:{size}:{i}:{source}".encode(), key=key, digest_size=16).digest())
            mask = -mask if back else mask
            if i % 2:
                left = (left + mask) % half
            else:
                right = (right + mask) % half
        value = left * half + right
        if value < size:
            return value


def _characters(text: str, key: bytes, kind: str, back: bool,
                alphabets: tuple[str, ...] = (string.digits, string.ascii_lowercase, string.ascii_uppercase)) -> str:
    """Permute digits among digits and ASCII letters among letters of their case; all else stays."""
    groups = [next((g for g in alphabets if c in g), None) for c in text]
    size, value = 1, 0
    for c, group in zip(text, groups):
        if group:
            size, value = size * len(group), value * len(group) + group.index(c)
    value, out = permute(value, size, key, kind, back), []
    for c, group in zip(reversed(text), reversed(groups)):
        if group:
            value, place = divmod(value, len(group))
            c = group[place]
        out.append(c)
    return "".join(reversed(out))


def _luhn(digits: str) -> int:
    """The check digit that follows ``digits``."""
    doubled = (int(c) * (2 if k % 2 == 0 else 1) for k, c in enumerate(reversed(digits)))
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def _card(text: str, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19:
        return None
    if _luhn(digits[:-1]) != int(digits[-1]):  # not a card: an account number without a check digit
        new = _characters(digits, key, "account", back)
        while _luhn(new[:-1]) == int(new[-1]):
            new = _characters(new, key, "account", back)
    else:
        body = _characters(digits[:-1], key, "card", back)
        new = body + str(_luhn(body))
    places = iter(new)
    return re.sub(r"\d", lambda _: next(places), text)


def _date(text: str, key: bytes, back: bool) -> str | None:
    if not re.match(r"\d{4}", text):
        return _year_last(text, key, back)
    year, sep, month, day = re.fullmatch(r"(\d{4})([-/.])(\d\d)\2(\d\d)", text).groups()
    try:
        number = dt.date(int(year), int(month), int(day)).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= number <= LAST_DAY - FIRST_DAY:
        return None
    new = dt.date.fromordinal(FIRST_DAY + permute(number, LAST_DAY - FIRST_DAY + 1, key, "date", back))
    return f"{new.year:04}{sep}{new.month:02}{sep}{new.day:02}"


def _year_last(text: str, key: bytes, back: bool) -> str | None:
    """A date with the day or the month first. One that can be read both ways stays so; the others keep their order."""
    first, sep, second, year = re.fullmatch(r"(\d\d?)([-/.])(\d\d?)\2(\d{4})", text).groups()
    month_first = int(second) > 12
    day, month = (second, first) if month_first else (first, second)
    try:
        old = dt.date(int(year), int(month), int(day))
    except ValueError:
        return None
    if not FIRST_DAY <= old.toordinal() <= LAST_DAY:
        return None

    def shape(date: dt.date) -> tuple[bool, ...]:
        """What a new date must share: whether its day can be a month, and the digits of numbers written without zeros."""
        return date.day > 12, *((date.day > 9, date.month > 9) if len(first + second) < 4 else ())

    new = old
    while new is old or shape(new) != shape(old):
        new = dt.date.fromordinal(FIRST_DAY + permute(new.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date", back))
    day, month = f"{new.day:0{len(day)}}", f"{new.month:0{len(month)}}"
    return sep.join([month, day] if month_first else [day, month]) + f"{sep}{new.year:04}"


def _iban_check(country: str, account: str) -> str:
    """The two check digits between ``country`` and ``account``."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in f'{account}{country}00')) % 97:02}"


def _iban(text: str, key: bytes, back: bool) -> str | None:
    def valid(iban: str) -> bool:
        plain = re.sub("[ -]", "", iban)
        return _iban_check(plain[:2], plain[4:]) == plain[2:4]

    if valid(text):
        plain = re.sub("[ -]", "", text)
        account = _characters(plain[4:], key, "iban", back)
        places = iter(plain[:2] + _iban_check(plain[:2], account) + account)
        return re.sub("[0-9A-Z]", lambda _: next(places), text)
    new, found = pseudonymise(text[4:], key, back)  # a wrong check digit: what follows may be an account number
    while valid(text[:4] + new):
        new, found = pseudonymise(new, key, back)
    return text[:4] + new if found else None


def _address(text: str, key: bytes, back: bool) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255 or any(str(n) != x for n, x in zip(parts, text.split("."))):
        return None
    value = permute(int.from_bytes(bytes(parts)), 1 << 32, key, "ip", back)
    return ".".join(map(str, value.to_bytes(4)))


def _plain(kind: str) -> Callable[[str, bytes, bool], str]:
    """Permute until the result has the kind's form again, so that invalid numbers are never made."""
    def replace(text: str, key: bytes, back: bool) -> str:
        new = _characters(text, key, kind, back)
        while not re.fullmatch(KINDS[kind][0], new, re.ASCII):
            new = _characters(new, key, kind, back)
        return new
    return replace


def _email(text: str, key: bytes, back: bool) -> str:
    name, _, domain = text.rpartition("@")
    return f"{_characters(name, key, 'email', back)}@{domain}"


def _secret(text: str, key: bytes, back: bool) -> str:
    head = re.match(r"AKIA|[a-z]+=|", text)[0]
    if re.fullmatch(r"[0-9a-f]+", text[len(head):]):
        return head + _characters(text[len(head):], key, "hex", back, ("0123456789abcdef",))
    new = _characters(text[len(head):], key, "secret", back)
    while re.fullmatch(r"[0-9a-f]+", new):
        new = _characters(new, key, "secret", back)
    return head + new


#: Characters of an IBAN in each country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = (r"(?<!\w)(?=[A-Z]{2}\d\d)(?:" + "|".join(rf"(?:{'|'.join(c.split())})\d\d(?:[ -]?[0-9A-Z]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items()) + r")(?!\w)")
DATE = (r"(?<![\d.-])\d{4}(?P<sep>[-/.])\d\d(?P=sep)\d\d(?![\d-]|\.\d)"
        r"|(?<!\d)(?<!\d[-/.])\d\d?(?P<mark>[-/.])\d\d?(?P=mark)\d{4}(?!\d|[-/.]\d)")
#: With an area code in brackets, with a country code, North American without either, and with a leading zero as in Europe.
PHONE = (r"(?<![\w+])\+?\d{0,3}[ .-]?\(\d{3}\) ?\d{3}[ -]\d{4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)"
         r"|(?<![\w+])(?<!\d[.-])(?:(?:1[ .-])?[2-9]\d\d(?P<gap>[ .-])[2-9]\d\d(?P=gap)\d{4}"
         r"|0[1-9](?P<pause>[ .-])\d\d(?:(?P=pause)\d\d){3}|0\d\d[ -]\d{4}[ -]\d{4}|0\d{3}[ -]\d{3}[ -]\d{4}|0\d{2,4}[ /-]\d{6,8})(?!\w|[.-]\d)")

#: Looked for at the start of a run of its characters, and elsewhere, as after a number, no more than 64 characters ahead: long runs without an @ cost one pass.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++|[A-Za-z0-9._%+-]{1,64}+)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+"

#: Kinds of personal data, the form of each, and how it is validated and replaced. The first that fits wins.
KINDS: dict[str, tuple[str, Callable[[str, bytes, bool], str | None]]] = {
    "email": (EMAIL, _email),
    "secret": (r"\bAKIA[0-9A-Z]{16}\b|\bpassword=[^\s.,;]{6,}|\b[0-9a-f]{40}\b", _secret),
    "iban": (IBAN, _iban),
    "date": (DATE, _date),
    "phone": (PHONE, _plain("phone")),
    "national_id": (r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])", _plain("national_id")),
    "ip": (r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)", _address),
    "card": (r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])", _card),
}
PERSONAL = re.compile("|".join(f"(?P<{kind}>{form})" for kind, (form, _) in KINDS.items()), re.ASCII)
HINT = re.compile(r"[0-9@=]")


def pseudonymise(text: str, key: bytes, back: bool = False) -> tuple[str, list[str]]:
    """``text`` with all personal data replaced (or restored with ``back``), and the kinds found in order."""
    found: list[str] = []
    if not HINT.search(text):
        return text, found

    def replace(match: re.Match[str]) -> str:
        kind = next(k for k in KINDS if match[k] is not None)
        new = KINDS[kind][1](match[0], key, back)
        if new is None:
            return match[0]
        found.append(kind)
        return new

    return PERSONAL.sub(replace, text), found


def replace_personal_data(documents: DataFrame, key: bytes) -> DataFrame:
    """``documents`` with pseudonyms in ``text``, and ``n_replaced`` and ``kinds`` (sorted, distinct).

    ``key`` is secret and at most 64 bytes; the same key gives the same pseudonyms in every run. Text that only looks like personal data
    (an impossible date, an address above 255) stays. A null text stays null with nothing replaced. Columns named ``n_replaced`` or ``kinds`` are replaced.
    """
    own = [c for c in documents.columns if c not in ("n_replaced", "kinds")]
    place = own.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [pseudonymise(t, key) if t is not None else (None, []) for t in batch.column(place).to_pylist()]
            columns = list(batch.columns)
            columns[place] = pa.array([t for t, _ in out], pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array([len(k) for _, k in out], pa.int64()),
                                              pa.array([sorted(set(k)) for _, k in out], pa.list_(pa.string()))], [*own, "n_replaced", "kinds"])

    schema = T.StructType([*documents.select(*own).schema, T.StructField("n_replaced", T.LongType()), T.StructField("kinds", T.ArrayType(T.StringType()))])
    return documents.select(*own).mapInArrow(run, schema)
