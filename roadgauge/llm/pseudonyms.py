"""Format-preserving pseudonymisation of personal data (PII).

A keyed permutation replaces each value that passes validation with another valid value of the same
format. The mapping is consistent across documents and collision-free, and needs no shuffle or
lookup table. Anyone with the key can reverse it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date, timedelta
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roadgauge.llm.batches import slice_batches
from roadgauge.llm.feistel import FeistelCipher

_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers of a US Social Security number.
_SSN_PART_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10000),
)


def _compute_luhn_digit(payload: str) -> str:
    digit_values = [int(char) for char in reversed(payload) if char.isdigit()]
    return str(
        -(
            sum(sum(divmod(2 * n, 10)) for n in digit_values[::2])
            + sum(digit_values[1::2])
        )
        % 10
    )


def _pseudonymise_card(value: str, cipher: FeistelCipher) -> str | None:
    """Preserve the first digit (card network), encrypt the rest and recompute the check digit."""
    if _compute_luhn_digit(value[:-1]) != value[-1]:
        return None
    payload = value[0] + cipher.text(value[1:-1], digits)
    return payload + _compute_luhn_digit(payload)


def _compute_iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(char, 36)) for char in f"{account}{country}00" if char != " "
    )
    return f"{98 - int(number) % 97:02d}"


def _pseudonymise_iban(value: str, cipher: FeistelCipher) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if _compute_iban_check_digits(country, account) != check_digits:
        return None
    account = cipher.text(account, digits, ascii_uppercase)
    return country + _compute_iban_check_digits(country, account) + account


def _pseudonymise_ssn(value: str, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if not all(part in domain for part, domain in zip(parts, _SSN_PART_RANGES)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(*cipher.choices(parts, _SSN_PART_RANGES))


def _pseudonymise_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    parts = value.split(".")
    octets = [int(part) for part in parts]
    domains = [_OCTET_RANGES[len(part)] for part in parts]
    if not all(octet in domain for octet, domain in zip(octets, domains)):
        return None
    return ".".join(map(str, cipher.choices(octets, domains)))


def _pseudonymise_phone(value: str, cipher: FeistelCipher) -> str:
    """Preserve a delimited country code, so the number maps the same way with or without it."""
    country_code = re.match(r"(?:\+\d{1,3}(?!\d))?", value)[0]
    return country_code + cipher.text(value[len(country_code) :], digits)


def _pseudonymise_date(value: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymise a year-first or day-first date; unambiguously month-first dates remain so."""
    first, separator, middle, _, last = re.split(r"(\D)", value)
    format_codes = ("%Y", "%m", "%d")
    parts = (first, middle, last)
    if len(last) == 4 and int(middle) > 12:
        format_codes = ("%m", "%d", "%Y")
        parts = (last, first, middle)
    elif len(last) == 4:
        format_codes = ("%d", "%m", "%Y")
        parts = (last, middle, first)
    try:
        date_value = date(*map(int, parts))
    except ValueError:
        return None
    if not _FIRST_DAY <= date_value <= _LAST_DAY:
        return None
    n_days = (_LAST_DAY - _FIRST_DAY).days + 1
    is_ambiguous = date_value.day <= 12
    while True:
        date_value = _FIRST_DAY + timedelta(
            cipher.number((date_value - _FIRST_DAY).days, n_days)
        )
        if (date_value.day <= 12) == is_ambiguous:
            return date_value.strftime(separator.join(format_codes))


def _pseudonymise_email(value: str, cipher: FeistelCipher) -> str:
    """Encrypt an address case-insensitively, preserving its casing and top-level domain."""
    name, dot, tld = value.rpartition(".")
    encrypted = cipher.text(name.lower(), digits, ascii_lowercase)
    return (
        "".join(b.upper() if a.isupper() else b for a, b in zip(name, encrypted))
        + dot
        + tld
    )


def _pseudonymise_access_key(value: str, cipher: FeistelCipher) -> str:
    return value[:4] + cipher.text(value[4:], digits + ascii_uppercase)


def _pseudonymise_token(value: str, cipher: FeistelCipher) -> str:
    prefix = re.match(r"[a-z]+[_-]", value)[0]
    return prefix + cipher.text(
        value[len(prefix) :], digits, ascii_lowercase, ascii_uppercase
    )


def _pseudonymise_hex_secret(value: str, cipher: FeistelCipher) -> str | None:
    if value.isdigit() or value.isalpha():
        return None
    return cipher.text(value, digits, "abcdef", "ABCDEF")


# Regex and validate-and-replace function per kind. Earlier entries take priority at equal offsets.
FORMATS = {
    "email": (
        r"[A-Za-z0-9][\w.%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    "access_key": (r"A[KS]IA[0-9A-Z]{16}", _pseudonymise_access_key),
    "token": (r"(?:gh[opsu]_|sk-|xox[abp]-)[A-Za-z0-9_-]{20,255}", _pseudonymise_token),
    "hex_secret": (r"[0-9a-fA-F]{32,128}", _pseudonymise_hex_secret),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymise_iban,
    ),
    "card": (
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
    "ipv4": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymise_ipv4),
    "date": (
        r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4}",
        _pseudonymise_date,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}",
        _pseudonymise_phone,
    ),
}
# Every supported value contains a match for this pattern, so texts without one can be skipped.
_PREFILTER_PATTERN = r"[0-9@_]|A[KS]IA|(?:sk|xox.)-"
_BOUNDARY_TEMPLATE = r"(?<![A-Za-z0-9])(?:{})(?:(?![A-Za-z0-9])|(?=T\d\d:))"
_FORMAT_PATTERNS = {
    kind: re.compile(_BOUNDARY_TEMPLATE.format(regex), re.A)
    for kind, (regex, _) in FORMATS.items()
}
_ANY_FORMAT_PATTERN = re.compile(
    _BOUNDARY_TEMPLATE.format("|".join(regex for regex, _ in FORMATS.values())), re.A
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


def pseudonymise(docs: DataFrame, key: bytes, undo: bool = False) -> DataFrame:
    """Return ``doc_id``, the pseudonymised ``text`` and the replaced ``spans`` for each document.

    Each span has a ``kind`` from ``FORMATS`` and character offsets ``start`` (inclusive) and
    ``end`` (exclusive). Lengths are preserved. Matches that fail validation, such as a card number
    with a bad check digit or 31 February, are unchanged. ``undo`` restores the original values.

    Null texts stay null and have no spans. Texts are scanned in full, and rows are processed
    independently, regardless of id. Other columns are ignored. Empty input produces empty output.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    ).mapInArrow(
        partial(_pseudonymise_batches, key, undo),
        "doc_id long, text string, spans array<struct<kind: string, start: long, end: long>>",
    )


def pseudonymise_text(
    text: str, key: bytes, undo: bool = False
) -> tuple[str, list[tuple]]:
    """Return the pseudonymised text and a (kind, start, end) span for each replacement."""
    parts, spans, last_end, search_pos = [], [], 0, 0
    while candidate := _ANY_FORMAT_PATTERN.search(text, search_pos):
        start = candidate.start()
        search_pos = candidate.start() + 1
        for kind, (_, replace) in FORMATS.items():
            match = _FORMAT_PATTERNS[kind].match(text, start)
            if match and (
                pseudonym := replace(match[0], FeistelCipher(key, kind, undo))
            ):
                parts += text[last_end:start], pseudonym
                last_end = search_pos = match.end()
                spans.append((kind, start, search_pos))
                break
    return "".join([*parts, text[last_end:]]), spans


def _pseudonymise_batches(
    key: bytes, undo: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        candidate_mask = pc.match_substring_regex(
            batch["text"], _PREFILTER_PATTERN
        ).to_pylist()
        results = [
            pseudonymise_text(text, key, undo) if is_candidate else (text, [])
            for text, is_candidate in zip(batch["text"].to_pylist(), candidate_mask)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array([text for text, _ in results], pa.string()),
                "spans": pa.array(
                    [spans for _, spans in results], pa.list_(_SPAN_TYPE)
                ),
            }
        )
