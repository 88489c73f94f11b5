"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A keyed Feistel network permutes the values of a format among themselves: the
same value always gets the same pseudonym, so that documents stay linked, and two
values never share one. Values are replaced only if they pass their format's
check, and pseudonyms pass it too.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.common import id_and_text, id_type, slices

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
_EDGE = r"(?<![\w.+-])", r"(?![\w-]|\.\d)"
_SHAPES = {
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}",
    "day": r"\d{4}-\d\d-\d\d|\d{1,2}[/.]\d{1,2}[/.]\d{4}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "card": r"\d(?:[ -]?\d){12,18}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]?\d{3,4}",
}
#: What may stand before and after each kind. A card's check digit lets it also stand next to a dash.
_EDGES = dict.fromkeys(_SHAPES, _EDGE) | {"card": (r"(?<![\w.+])", r"(?!\w|\.\d)")}
PATTERNS = {
    "email": re.compile(r"(?<![\w.+%-])[A-Za-z0-9][\w.+%-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.)+[A-Za-z]{2,24}\b", re.A),
    "number": re.compile(_EDGE[0] + f"(?:{'|'.join(f'(?P<{k}>{x}){_EDGES[k][1]}' for k, x in _SHAPES.items())})", re.A),
}
#: Each kind's shape with what may stand before it, and what may follow it, inside a longer run.
_INNER = {k: (re.compile(f"{_EDGES[k][0]}(?:{x})", re.A), re.compile(_EDGES[k][1], re.A)) for k, x in _SHAPES.items()}
#: Digits that only look like a phone number: thousands in groups of three, and ranges or lists of years.
_ORDINARY = re.compile(r"[1-9]\d{0,2}(?:( \d{3})+|(\.\d{3})+)|(?:[1-9]\d*[ .-])?(?:1[5-9]|20)\d\d[ .-](?:1[5-9]|20)\d\d", re.A)
_SEPARATOR = re.compile(r"[ ./-]+")
_CARD_GROUPS = re.compile(r"\d{3,}(?:[ -]\d{3,})*", re.A)
_STARTS = re.compile(r"[\d@]", re.A)


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of 0 to ``size`` - 1: a Feistel network over a grid of at least ``size`` cells.

    A result outside the range is permuted again until it falls inside.
    """
    left_size = int(size ** 0.5) + 1
    right_size = -(-size // left_size)
    while True:
        left, right = divmod(value, right_size)
        for i in range(0, ROUNDS, 2):
            left = (left + _mixed(key, tweak, i, right)) % left_size
            right = (right + _mixed(key, tweak, i + 1, left)) % right_size
        value = left * right_size + right
        if value < size:
            return value


def _mixed(key: bytes, tweak: str, step: int, half: int) -> int:
    return int.from_bytes(blake2b(f"{tweak}:{step}:{half}".encode(), key=key, digest_size=16).digest(), "big")


def permute_characters(value: str, key: bytes, tweak: str, valid: Callable[[str], bool] = lambda s: True) -> str:
    """Permute digits among digits and letters among letters of the same case; other characters stay.

    Repeats until ``valid`` holds, which a valid ``value`` guarantees.
    """
    bases = [(48, 10) if c.isdigit() else (65, 26) if c.isupper() else (97, 26) if c.islower() else (ord(c), 1) for c in value]
    size = 1
    for _, base in bases:
        size *= base
    shape = f"{tweak}:{''.join(chr(first) for first, _ in bases)}"
    while True:
        number = 0
        for c, (first, base) in zip(value, bases):
            number = number * base + ord(c) - first
        number, out = permute(number, size, key, shape), []
        for first, base in reversed(bases):
            number, digit = divmod(number, base)
            out.append(chr(first + digit))
        value = "".join(reversed(out))
        if valid(value):
            return value


def _luhn(digits: str) -> int:
    """The sum that is a multiple of ten for valid card numbers."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))


def _iban_rest(iban: str) -> int:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


def _refill(shape: str, characters: str) -> str:
    """Put ``characters`` in the places that letters and digits have in ``shape``."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in shape)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if _luhn(digits) % 10 or len(set(digits)) == 1:
        return None
    body = permute_characters(digits[:-1], key, "card", lambda s: len(set(s)) > 1)
    return _refill(text, body + str(-_luhn(body + "0") % 10))


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or _iban_rest(plain) != 1:
        return None
    body = permute_characters(plain[4:], key, "iban")
    return _refill(text, f"{plain[:2]}{98 - _iban_rest(plain[:2] + '00' + body):02d}{body}")


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in text.split(".")):
        return None
    number = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip")
    return ".".join(str(b) for b in number.to_bytes(4, "big"))


def _valid_ssn(s: str) -> bool:
    return s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000"


def _ssn(text: str, key: bytes) -> str | None:
    return permute_characters(text, key, "ssn", _valid_ssn) if _valid_ssn(text) else None


def _phone(text: str, key: bytes) -> str | None:
    """Keep a country code; permute the rest, whose first digit is no zero unless it was one.

    Ordinary numbers stay (see ``_ORDINARY``), and no pseudonym looks like one.
    """
    if _ORDINARY.fullmatch(text):
        return None
    code = re.match(r"\+\d{1,3}(?=[ .(-])[ .-]?", text)
    head, rest = (code[0], text[code.end():]) if code else ("", text)
    digits = re.sub(r"\D", "", rest)
    if not 7 <= len(digits) <= 12:
        return None
    zero = digits[0] == "0"
    return head + _refill(rest, permute_characters(digits, key, "phone", lambda s: (s[0] == "0") == zero and not _ORDINARY.fullmatch(head + _refill(rest, s))))


def _day(text: str, key: bytes) -> str | None:
    """Day-first order where a date with slashes or dots allows it, else month-first; the order is kept."""
    a, b, c = (int(x) for x in re.split(r"\D", text))
    year, month, day = (a, b, c) if text[4:5] == "-" else (c, b, a) if b <= 12 else (c, a, b)
    try:
        number = date(year, month, day).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= number <= LAST_DAY:
        return None
    if text[4:5] == "-":
        return date.fromordinal(FIRST_DAY + permute(number - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "day")).isoformat()
    mark, month_first = re.search(r"\D", text)[0], b > 12
    # Month-first dates are told by a day above 12, and so must their pseudonyms be.
    while True:
        number = FIRST_DAY + permute(number - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "day")
        found = date.fromordinal(number)
        if not month_first or found.day > 12:
            break
    first, second = (found.month, found.day) if month_first else (found.day, found.month)
    return f"{first:02d}{mark}{second:02d}{mark}{found.year}"


def _email(text: str, key: bytes) -> str:
    """Local part and domain are permuted apart, so that equal domains stay equal; the top-level domain stays."""
    local, _, domain = text.rpartition("@")
    name, _, top = domain.rpartition(".")
    return f"{permute_characters(local, key, 'local')}@{permute_characters(name, key, 'domain')}.{top}"


_MAKERS = {"email": _email, "card": _card, "iban": _iban, "ip": _ip, "ssn": _ssn, "phone": _phone, "day": _day}


@lru_cache(maxsize=100_000)
def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """The pseudonym of a value, or None if it fails the check of its kind."""
    return _MAKERS[kind](text, key)


def _inside(text: str, first: int, stop: int, limit: int, key: bytes) -> tuple[str, int, int, str] | None:
    """The first valid value that starts in a run of characters which isn't valid as a whole: kind, start, stop, pseudonym.

    Every kind is tried from every separator on, with the longest end first. Two
    things that only look like values stay: cards with groups of one or two
    digits, as columns of small numbers have, and phone numbers cut from a
    longer number in equal groups, such as a card number with a wrong digit.
    """
    for start in (first, *(m.end() for m in _SEPARATOR.finditer(text, first, stop))):
        for kind, (shape, after) in _INNER.items():
            longest = shape.match(text, start, limit)
            if not longest:
                continue
            ends = [m.start() for m in _SEPARATOR.finditer(text, start, longest.end())]
            for end in (longest.end(), *reversed(ends)):
                if not after.match(text, end) or not shape.fullmatch(text, start, end):
                    continue
                value = text[start:end]
                if kind == "card" and not _CARD_GROUPS.fullmatch(value):
                    continue
                if kind == "phone" and len(set(map(len, re.findall(r"\d+", value)))) == 1 and (
                        start > first or re.match(r"[ -]\d", text[end:end + 2])):
                    continue
                new = pseudonym(kind, value, key)
                if new is not None:
                    return kind, start, end, new
    return None


def _numbers(text: str, start: int, limit: int, key: bytes) -> Iterator[tuple[str, int, int, str]]:
    """Kind, start, stop and pseudonym of the valid numbers and dates between two places of ``text``."""
    while m := PATTERNS["number"].search(text, start, limit):
        new = pseudonym(m.lastgroup, m[0], key)
        found = (m.lastgroup, m.start(), m.end(), new) if new is not None else _inside(text, m.start(), m.end(), limit, key)
        if found:
            yield found
        start = found[2] if found else m.end()


def replace_personal(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and each one's kind, start and stop in the new text (stop exclusive)."""
    if not _STARTS.search(text):
        return text, []
    found, at = [], 0
    for m in PATTERNS["email"].finditer(text) if "@" in text else ():
        found += [*_numbers(text, at, m.start(), key), ("email", m.start(), m.end(), pseudonym("email", m[0], key))]
        at = m.end()
    found += _numbers(text, at, len(text), key)
    out, spans, at, length = [], [], 0, 0
    for kind, start, stop, new in found:
        gap = text[at:start]
        spans.append((kind, length + len(gap), length + len(gap) + len(new)))
        out += [gap, new]
        at, length = stop, length + len(gap) + len(new)
    return "".join([*out, text[at:]]), spans


def pseudonymise(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``doc_id``, ``text`` with pseudonyms, ``n_replaced`` and ``spans`` (kind, start, stop in the new text).

    Null texts become empty. Values that fail their check, such as a card number
    with a wrong check digit, stay, and so do numbers in groups of three digits and
    ranges of years. Each row is treated by itself. No rows give no rows.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            done = [replace_personal(t, key) for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([t for t, _ in done], pa.string()), pa.array([len(s) for _, s in done], pa.int64()),
                 pa.array([[dict(zip(("kind", "start", "stop"), x)) for x in s] for _, s in done], span)],
                ["doc_id", "text", "n_replaced", "spans"])

    schema = f"doc_id {id_type(docs, id_col)}, text string, n_replaced long, spans array<struct<kind:string,start:long,stop:long>>"
    return id_and_text(docs, id_col, text_col).mapInArrow(run, schema)
