"""Replace personal data by pseudonyms of the same format.

A value is checked (card and account numbers by their check digits, dates by the calendar, addresses by their parts), read as a number
within its format, and moved to another number of that format by a keyed Feistel permutation. The same value gets the
same pseudonym in every document, different values never share one, and only the key can undo it.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from hashlib import blake2b
from math import isqrt, prod

import pyarrow as pa
from pyspark.sql import DataFrame

from ridelake.llm.tables import slices, text_rows

ROUNDS = 10
# Characters that are permuted as one number; longer values take several such blocks.
BLOCK = 64
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()
# A slashed date is read month first where that is a date.
DATE_FORMS = ["%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y", "%d.%m.%Y"]
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
HEX = ["0123456789abcdef", "0123456789ABCDEF"]

# After the country code: 3-3-4 digits, pairs at the end, two or three groups, or none. Pairs and groups need separators.
ABROAD = (r"\+\d{1,3}(?:[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}"
          r"|[ .-]?(?:\(0\)[ .-]?)?(?:\(\d{1,5}\)|\d{1,3})(?:[ .-]\d{2,3})?(?:[ .-]\d\d){2,4}"
          r"|[ .-]?(?:\(0\)[ .-]?)?(?:\(\d{1,5}\)|\d{2,5})[ .-]\d{3,4}[ .-]\d{3,4}"
          r"|[ .-]?(?:\(0\)[ .-]?)?(?:\(\d{1,5}\)|\d{2,5})[ .-]\d{5,8}|[ .-]?\d{7,12})")
# Within a country: 3-3-4 digits, or a 0 in front. Four more digits after the latter make it a card number.
AT_HOME = (r"(?:1[ .-])?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
           r"|(?:\(0\d{1,4}\)|0\d{1,4})(?:[ .-]\d{3,4}[ .-]\d{3,4}|[ /-]\d{5,8}|(?:[ .-]\d\d){3,4})(?![ -]?\d{4})")
NUMBERS = re.compile(
    r"(?<![\w.+-])(?:"
    rf"(?P<phone>{ABROAD}|{AT_HOME})"
    r"|(?P<date>\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})"
    r"|(?P<ssn>\d{3}-\d\d-\d{4})"
    r"|(?P<address>\d{1,3}(?:\.\d{1,3}){3})"
    r"|(?P<card>\d(?:[ -]?\d){12,18})"
    r")(?![\w-]|\.\d)"
)
# Usual forms of card numbers, which are told from other digits beside them.
CARD_GROUPS = re.compile(r"(?<!\d)(?:\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5}|\d{13,19})(?!\d)")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Secrets, and bank account numbers (IBAN) in one piece or in groups of four.
CODES = re.compile(
    r"(?<![0-9A-Za-z])(?:(?P<secret>[0-9a-f]{32,}|[0-9A-F]{32,})"
    r"|(?P<iban>[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?)))(?![0-9A-Za-z])"
)
# Characters of an account number (IBAN) by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29, "BY": 28,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18,
    "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22,
    "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18,
    "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24, "SC": 31,
    "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29,
    "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}
# US social security numbers have 1 to 899 but 666 in front, then 1 to 99, then 1 to 9999.
SSN_SIZES = (898, 99, 9999)


def permute(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """Move value within range(size); back undoes it.

    The value is split into two halves that are shifted in turn by a keyed hash of the other one. The halves span a few
    numbers more than size; from there the walk goes on until it is in the range again.
    """
    left_size = isqrt(size - 1) + 1 if size > 1 else 1
    right_size = -(-size // left_size)
    rounds = range(ROUNDS)[::-1] if back else range(ROUNDS)
    while True:
        left, right = divmod(value, right_size)
        for i in rounds:
            fixed = left if i % 2 else right
            seed = f"{kind}:{size}:{i}:{fixed}".encode()
            shift = int.from_bytes(blake2b(seed, key=key).digest() + blake2b(seed, key=key, person=b"more").digest(), "big")
            shift = -shift if back else shift
            if i % 2:
                right = (right + shift) % right_size
            else:
                left = (left + shift) % left_size
        value = left * right_size + right
        if value < size:
            return value


def check_digit(digits: str) -> str:
    """The digit that makes a card number valid when it follows these."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def day_of(text: str, form: str) -> int | None:
    """The day's number, or None if it isn't a date of this form between the first and the last day."""
    try:
        day = datetime.datetime.strptime(text, form).toordinal()
    except ValueError:
        return None
    return day if FIRST_DAY <= day <= LAST_DAY else None


def card_span(text: str) -> tuple[int, int] | None:
    """Where a valid card number stands among digits: one in a usual form, or else the longest from the first digit on."""
    usual = [m.span() for i in range(len(text)) if (m := CARD_GROUPS.match(text, i))]
    for start, end in [*usual, *((0, m.end()) for m in reversed(list(re.finditer(r"\d+", text))))]:
        digits = re.sub(r"\D", "", text[start:end])
        if len(digits) >= 13 and check_digit(digits[:-1]) == digits[-1]:
            return start, end
    return None


def bank_check(country: str, account: str) -> str:
    """The two check digits of an account number (IBAN)."""
    digits = "".join(str(int(c, 36)) for c in account.replace(" ", "") + country + "00")
    return f"{98 - int(digits) % 97:02}"


def iban_span(text: str) -> tuple[int, int] | None:
    """Where a valid account number stands at the start of the text; words in capitals may follow it."""
    size, places = IBAN_LENGTHS.get(text[:2]), [i for i, c in enumerate(text) if c != " "]
    if not size or len(places) < size:
        return None
    end = places[size - 1] + 1
    return (0, end) if text[end:end + 1] in ("", " ") and bank_check(text[:2], text[4:end]) == text[2:4] else None


def mail_names(text: str) -> Iterator[tuple[int, int]]:
    """Where the names of mail addresses stand: what leads up to an @ with a host, from its first letter or digit on."""
    for host in HOST.finditer(text):
        start = end = host.start()
        while start and text[start - 1] in MAIL_NAME:
            start -= 1
        while start < end and text[start] in "._%+-":
            start += 1
        if start < end:
            yield start, end


def _spelled(text: str, alphabets: list[str], key: bytes, kind: str, back: bool) -> str:
    """Permute the characters that belong to an alphabet, each within its own; others stay.

    Blocks of a long text are permuted one after another from the front, and then from the end, each by a key that hangs
    on the blocks changed before it. So every character hangs on the whole text, and the time grows with its length only.
    """
    if len(text) <= BLOCK:
        return _spelled_block(text, alphabets, key, kind, back)
    blocks = [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)]
    for way in ((-1, 1) if back else (1, -1)):
        blocks, changed, seen = blocks[::way], [], b""
        for block in blocks:
            done = _spelled_block(block, alphabets, key, f"{kind}:{way}:{seen.hex()}", back)
            changed.append(done)
            # Both ways round, the key hangs on the blocks as they are after this pass over them.
            seen = blake2b(seen + (block if back else done).encode(), digest_size=16).digest()
        blocks = changed[::way]
    return "".join(blocks)


def _spelled_block(text: str, alphabets: list[str], key: bytes, kind: str, back: bool) -> str:
    own = [next((a for a in alphabets if c in a), None) for c in text]
    sizes = [len(a) for a in own if a]
    value = 0
    for c, a in zip(text, own):
        if a:
            value = value * len(a) + a.index(c)
    value, out = permute(value, prod(sizes), key, kind, back), []
    for c, a in zip(reversed(text), reversed(own)):
        if a:
            value, digit = divmod(value, len(a))
            c = a[digit]
        out.append(c)
    return "".join(reversed(out))


def pseudonym(kind: str, text: str, key: bytes, back: bool = False) -> str | None:
    """The value's pseudonym (or, with back, the value of a pseudonym); None if it isn't valid for its kind."""
    move = lambda value, size: permute(value, size, key, kind, back)
    if kind == "card":
        span = card_span(text)
        if span is None:
            return None
        start, end = span
        digits = re.sub(r"\D", "", text[start:end])
        value = int(digits[:-1])
        while True:
            value = move(value, 10 ** (len(digits) - 1))
            found = str(value).zfill(len(digits) - 1)
            rest = iter(found + check_digit(found))
            changed = text[:start] + re.sub(r"\d", lambda _: next(rest), text[start:end]) + text[end:]
            # The pseudonym has to be found at the same place, so that it can be undone.
            if card_span(changed) == span:
                return changed
    if kind == "iban":
        span = iban_span(text)
        if span is None:
            return None
        account, rest = text[4:span[1]], text[span[1]:]
        account = _spelled(account, ALPHABETS, key, kind, back)
        return text[:2] + bank_check(text[:2], account) + account + rest
    if kind == "ssn":
        area, group, serial = map(int, text.split("-"))
        if area in (0, 666) or area > 899 or not group or not serial:
            return None
        value = ((area - 1 - (area > 666)) * SSN_SIZES[1] + group - 1) * SSN_SIZES[2] + serial - 1
        value, serial = divmod(move(value, prod(SSN_SIZES)), SSN_SIZES[2])
        area, group = divmod(value, SSN_SIZES[1])
        return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"
    if kind == "date":
        form = next((f for f in DATE_FORMS if day_of(text, f)), None)
        if form is None:
            return None
        day = day_of(text, form) - FIRST_DAY
        while True:
            day = move(day, LAST_DAY - FIRST_DAY + 1)
            moved = datetime.date.fromordinal(FIRST_DAY + day).strftime(form)
            # A date with the day first must not turn into one that reads month first, so that it can be undone.
            if form != DATE_FORMS[2] or not day_of(moved, DATE_FORMS[1]):
                return moved
    if kind == "address":
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255 or any(len(p) > 1 and p[0] == "0" for p in text.split(".")):
            return None
        return ".".join(map(str, move(int.from_bytes(bytes(parts), "big"), 2**32).to_bytes(4, "big")))
    if kind == "phone":
        # The country code stays, or else the first digit, which tells the forms within a country apart.
        country = re.match(r"\+\d{1,3}?(?=[ .(-]|\d{10}$)(?:[ .-]?\(0\))?", text)
        start = country.end() if country else re.search(r"\d", text).end()
        return text[:start] + _spelled(text[start:], ALPHABETS[:1], key, kind, back)
    if kind == "secret":
        return _spelled(text, HEX[:1] if text == text.lower() else HEX[1:], key, kind, back)
    return _spelled(text, ALPHABETS, key, kind, back)


# Values that end where their check digits say so.
SPANS = {"card": card_span, "iban": iban_span}


def _mails(text: str) -> Iterator[tuple[str, str, int, int]]:
    for start, end in mail_names(text) if "@" in text else ():
        yield "mail", text[start:end], start, end


def _matches(pattern: re.Pattern, text: str) -> Iterator[tuple[str, str, int, int]]:
    """Kind, text, start and end of what may be values. What follows a card or account number may begin another one."""
    at = 0
    while match := pattern.search(text, at):
        kind, start = match.lastgroup, match.start()
        span = SPANS[kind](match[0]) if kind in SPANS else None
        at = start + span[1] if span else match.end()
        yield kind, match[0], start, at
        if kind == "iban" and not span:
            at = start + 4


def replacer(key: bytes, back: bool = False) -> Callable[[str], tuple[str, list[str]]]:
    """A function that replaces the personal data of a text and names the kinds replaced, one for each value."""
    found_before = lru_cache(100_000)(lambda kind, text: pseudonym(kind, text, key, back))
    # Long values aren't kept.
    known = lambda kind, text: found_before(kind, text) if len(text) <= 4 * BLOCK else pseudonym(kind, text, key, back)

    def replace(text: str) -> tuple[str, list[str]]:
        kinds: list[str] = []

        def split(text: str, find: Callable) -> list[str]:
            """Text and pseudonyms by turns, with text at both ends."""
            parts, at = [], 0
            for kind, value, start, end in find(text):
                found = known(kind, value)
                if found is not None:
                    kinds.append(kind)
                    parts += text[at:start], found[:len(found) - len(value) + end - start]
                    at = end
            return [*parts, text[at:]]

        # A pseudonym is not looked through again, or it could not be undone.
        parts = [text]
        for find in (_mails, partial(_matches, CODES), partial(_matches, NUMBERS)):
            parts = [p for i, part in enumerate(parts) for p in ([part] if i % 2 else split(part, find))]
        return "".join(parts), kinds

    return replace


def pseudonymised(docs: DataFrame, key: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, text, kinds) per document: the text with pseudonyms, and the sorted kinds of the values replaced.

    Kinds: address, card, date, iban, mail (the part before the @), phone, secret, ssn. Null texts come back empty.
    """

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replace = replacer(key)
        for batch in slices(batches):
            found = [replace(t) for t in batch.column("text").to_pylist()]
            columns = [batch.column("doc_id"), pa.array([t for t, _ in found], pa.string()), pa.array([sorted(k) for _, k in found], pa.list_(pa.string()))]
            yield pa.record_batch(columns, ["doc_id", "text", "kinds"])

    rows = text_rows(docs, id_column, text_column).select("doc_id", "text")
    return rows.mapInArrow(change, "doc_id bigint, text string, kinds array<string>")
