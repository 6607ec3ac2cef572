"""Test that pseudonymisation is format-preserving, consistent and reversible.

All personal data and keys are synthetic.
"""

import re
from datetime import date, datetime, timedelta

import pytest

from roadgauge.llm import jobs
from roadgauge.llm.feistel import FeistelCipher
from roadgauge.llm.pseudonyms import pseudonymise, pseudonymise_text
from tests.builders import row_multiset

KEY = b"made-up key"
# Synthetic test values; none belongs to a real person.
SENSITIVE_VALUES = [
    ("email", "Ann.Other+7@mail3.example.com"),
    ("access_key", "AKIA" + "MADEUP0123456789"),
    ("token", "ghp_" + "madeUp42" * 4),
    ("hex_secret", "0123456789abcdef" * 2),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("card", "4111111111111111"),
    ("card", "3782-822463-10005"),
    ("ipv4", "192.0.2.55"),
    ("date", "1984-02-29"),
    ("date", "31.12.1999"),
    ("date", "12/31/1999"),
    ("ssn", "123-45-6789"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "+44 20 7946 0958"),
]


def pseudonym(value: str, key: bytes = KEY) -> str:
    return pseudonymise_text(value, key)[0]


def has_invalid_check_digit(value: str) -> bool:
    if not value.isdigit():
        return False
    luhn_digits = "".join(
        str(int(digit) * (1 + n % 2)) for n, digit in enumerate(reversed(value))
    )
    return sum(map(int, luhn_digits)) % 10 > 0


@pytest.mark.parametrize("size", [1, 2, 10, 257, 1000])
def test_feistel_cipher_is_an_invertible_permutation(size):
    permuted = [FeistelCipher(KEY, "test").number(value, size) for value in range(size)]
    assert sorted(permuted) == list(range(size))
    restored = [
        FeistelCipher(KEY, "test", inverse=True).number(value, size)
        for value in permuted
    ]
    assert restored == list(range(size))


@pytest.mark.parametrize(("kind", "value"), SENSITIVE_VALUES)
def test_pseudonym_preserves_format_and_is_reversible(kind, value):
    text = f"É: «{value}», or {value}."
    replaced, spans = pseudonymise_text(text, KEY)
    first, second = (replaced[start:end] for _, start, end in spans)
    assert spans[0] == (kind, 4, 4 + len(value))
    assert (
        first == second and len({first, value, pseudonym(value, b"another key")}) == 3
    )
    assert re.sub(r"[^\W_]", "x", first) == re.sub(r"[^\W_]", "x", value)
    assert pseudonymise_text(replaced, KEY, undo=True) == (text, spans)


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "GB83 WEST 1234 5698 7654 32",
        "300.1.2.3 and 1.2.3.4.5",
        "2023-02-31 and 1066-10-14",
        "666-45-6789",
        "order x4111111111111111, version 4.0.",
        "a" * 100_000 + "@",
        "1" * 100_000,
    ],
    ids=range(8),
)
def test_invalid_pii_candidates_are_unchanged(text):
    assert pseudonymise_text(text, KEY) == (text, [])


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonym("4111 1111 1111 1111").replace(" ", "") == pseudonym(
        "4111111111111111"
    )
    assert pseudonym("ANN@EXAMPLE.COM") == pseudonym("ann@example.com").upper()
    assert pseudonym("+1 (202) 555-0143")[-8:] == pseudonym("202-555-0143")[-8:]
    day_first = datetime.strptime(pseudonym("29.02.1984"), "%d.%m.%Y")
    assert pseudonym("1984-02-29T08:00") == f"{day_first:%Y-%m-%d}T08:00"


def test_distinct_values_get_distinct_pseudonyms():
    days = [str(date(2000, 1, 1) + timedelta(n)) for n in range(2000)]
    assert len({date.fromisoformat(pseudonym(day)) for day in days}) == len(days)


def test_edge_case_corpus_round_trips(spark, corpus_dir):
    docs_df = jobs.read_table(spark, corpus_dir)
    restored_df = pseudonymise(pseudonymise(docs_df, KEY), KEY, undo=True)
    assert row_multiset(restored_df["doc_id", "text"]) == row_multiset(
        docs_df["doc_id", "text"]
    )


def test_replaces_all_pii_in_sample_and_preserves_other_documents(spark, samples):
    input_dir = str(samples / "sf0.01")
    originals = dict(jobs.read_table(spark, input_dir)["doc_id", "text"].collect())
    pii_pattern = (
        r"\S+@\S+|\d{16}|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+|AKIA\w+|[0-9a-fA-F]{40}"
    )
    spark.conf.set(jobs.PSEUDONYM_KEY_SETTING, KEY.decode())
    try:
        rows = jobs.pseudonymised_documents(spark, input_dir).collect()
    finally:
        spark.conf.unset(jobs.PSEUDONYM_KEY_SETTING)
    for row in rows:
        values = [
            v
            for v in re.findall(pii_pattern, originals[row.doc_id])
            if not has_invalid_check_digit(v)
        ]
        assert row.n_replaced == len(values) and not any(
            value in row.text for value in values
        )
        assert row.text == (
            pseudonym(originals[row.doc_id]) if values else originals[row.doc_id]
        )
    assert sum(row.n_replaced for row in rows) > 50
