"""Surrogate keys match known values and a pure-Python reference implementation."""

from datetime import date
from random import Random

from roadgauge.functions.keys import hash_text, with_date_key, with_tuple_key
from roadgauge.loads.staging import build_count_row_keys
from roadgauge.plans.counts import valid_counts
from roadgauge.plans.dimensions import date_dimension, year_range
from roadgauge.sources.tables import literal_table
from tests.builders import count, make_counts_df

UINT32_MODULUS = 2**32


def to_int32(value: int) -> int:
    return (value + UINT32_MODULUS // 2) % UINT32_MODULUS - UINT32_MODULUS // 2


def string_hash(text: str) -> int:
    encoded = text.encode("utf-16-be")
    code_units = [
        int.from_bytes(encoded[i : i + 2], "big") for i in range(0, len(encoded), 2)
    ]
    return to_int32(
        sum(
            unit * pow(31, power, UINT32_MODULUS)
            for power, unit in enumerate(reversed(code_units))
        )
    )


def murmur3(blocks) -> int:
    def rotate_left(value, bits):
        return (value << bits | value >> 32 - bits) % UINT32_MODULUS

    state = 0xCAFEBABE
    for block in blocks:
        mixed = (
            rotate_left(block * 0xCC9E2D51 % UINT32_MODULUS, 15)
            * 0x1B873593
            % UINT32_MODULUS
        )
        state = (rotate_left(state ^ mixed, 13) * 5 + 0xE6546B64) % UINT32_MODULUS
    state ^= len(blocks)
    state = (state ^ state >> 16) * 0x85EBCA6B % UINT32_MODULUS
    state = (state ^ state >> 13) * 0xC2B2AE35 % UINT32_MODULUS
    return to_int32(state ^ state >> 16)


def text_keys(spark, texts) -> dict:
    df = literal_table(spark, [(text,) for text in texts], "text STRING")
    return dict(df.select("text", hash_text("text")).collect())


def test_text_keys_match_known_values(spark):
    expected = {
        "": 0,
        "Ea": 2236,
        "FB": 2236,
        "Snowing": -391238817,
        "a\U0001f600": 1866116,
    }
    assert text_keys(spark, expected) == expected


def test_text_keys_match_reference_for_long_and_non_bmp_strings(spark):
    rng = Random(0)
    alphabet = "aZ \t\0'\u00e9\u0301\ud7ff\uffff\U00010000\U0010ffff"
    texts = {"".join(rng.choices(alphabet, k=length)) for length in [*range(40), 5000]}
    assert text_keys(spark, texts) == {text: string_hash(text) for text in texts}


def test_date_keys_match_known_values(spark):
    expected = {
        date(1970, 1, 1): -1551141252,
        date(2000, 1, 1): 677235718,
        date(2006, 10, 31): 1581783096,
        date(2018, 12, 31): 835201006,
    }
    dates_df = literal_table(spark, [(day,) for day in expected], "day DATE")
    assert dict(with_date_key(dates_df, "day").collect()) == expected


def test_tuple_keys_match_reference_murmur3_including_all_bits_set(spark):
    rng = Random(0)
    all_ones_preimage = to_int32(-pow(0xCC9E2D51, -1, UINT32_MODULUS))
    edge_cases = [0, -1, 2**31 - 1, -(2**31), all_ones_preimage]
    values = edge_cases * 10 + [to_int32(rng.getrandbits(32)) for _ in range(50)]
    blocks_df = literal_table(
        spark, [rng.choices(values, k=3) for _ in range(300)], "a INT, b INT, c INT"
    )
    for a, b, c, key in with_tuple_key(blocks_df, "key", ["a", "b", "c"]).collect():
        assert key == murmur3([a, b, c])


def test_row_key_matches_known_value(spark):
    counts_df = make_counts_df(spark, count(500, "Z71000011", "2008-03-14", 8))
    row = build_count_row_keys(valid_counts(counts_df)).first()
    assert (row.hour_key, row.row_key) == (200803140800, 1918646057)


def test_date_dimension_has_one_unique_key_per_day(spark):
    def get_date_keys(start_year, end_year):
        return [
            row.id
            for row in date_dimension(year_range(spark, start_year, end_year)).collect()
        ]

    default_keys = get_date_keys(2000, 2018)
    assert len(default_keys) == len(set(default_keys)) == 6940
    assert len(get_date_keys(2000, 2000)) == 366
    assert get_date_keys(2003, 2000) == []
