"""Tests that winnowing detects every shared window and match extension recovers its exact span."""

from random import Random

import numpy as np
import pytest

from roadgauge.llm.contamination import Winnowing, drop_contaminated, find_contamination
from tests.builders import row_multiset
from tests.llm.corpus import make_df, words


@pytest.mark.parametrize("distinct_words", [2, 1 << 60])
def test_every_window_contains_a_fingerprint(distinct_words):
    hashes = np.random.default_rng(0).integers(
        distinct_words, size=3000, dtype=np.uint64
    )
    positions, _, ngram_size = Winnowing().select(hashes, 10)
    assert (
        np.diff([-1, *positions, len(hashes) - ngram_size + 1]).max()
        <= 10 - ngram_size + 1
    )
    assert len(positions) < 0.45 * len(hashes)


@pytest.mark.parametrize(
    "winnowing", [Winnowing(), Winnowing(gram_words=2, bitmap_bytes=8)]
)
def test_detects_overlaps_of_at_least_ten_words_at_any_offset(spark, winnowing):
    cases = [(size, start) for size in (6, 9, 10, 11, 25) for start in range(16)]
    rows = [
        (n, f"{words('x', n % 3)} {words('item', *case)}")
        for n, case in enumerate(cases)
    ]
    benchmark = make_df(spark, [(7, words("Item", 40).replace(" ", ", "))], "benchmark")
    for row in find_contamination(make_df(spark, rows), benchmark, winnowing).collect():
        size, offset = cases[row.doc_id][0], row.doc_id % 3
        expected = (
            (size, [(offset, offset + size)], ["7"]) if size >= 10 else (0, [], [])
        )
        assert (row.n_words, row.n_hit, row.spans, row["items"]) == (
            offset + size,
            *expected,
        )


def test_short_items_require_full_match_and_all_occurrences_are_reported(spark):
    items = [(1, "yes"), (2, words("s", 7)), (10, "la " * 10), (3, words("t", 6))]
    texts = [
        "yes, eyes: YES",
        words("s", 6),
        f"{words('s', 7)} {'la ' * 14}",
        words("t", 6),
        "la",
    ]
    result = find_contamination(
        make_df(spark, enumerate(texts)), make_df(spark, items, "benchmark")
    )
    assert sorted(result["doc_id", "spans", "items"].collect()) == [
        (0, [(0, 1), (2, 3)], ["1"]),
        (1, [], []),
        (2, [(0, 21)], ["10", "2"]),
        (3, [(0, 6)], ["3"]),
        (4, [], []),
    ]


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs = make_df(
        spark, [(1, "a leak"), (1, "clean"), (1, "clean"), (None, "leak"), (None, None)]
    )
    clean_docs = drop_contaminated(docs, make_df(spark, [(0, "leak")], "benchmark"))
    assert clean_docs.columns == docs.columns
    assert row_multiset(clean_docs["doc_id", "text"]) == {
        (1, "clean"): 2,
        (None, None): 1,
    }
    assert drop_contaminated(docs, make_df(spark, [], "benchmark")).count() == 5


def test_shared_prefix_matches_only_item_with_same_continuation(spark):
    prefix = words("stock", 9)
    items = make_df(
        spark, [(n, f"{prefix} answer{n} end") for n in range(300)], "benchmark"
    )
    docs = make_df(spark, [(n, f"so {prefix} answer{n + 299}") for n in range(300)])
    contaminated = find_contamination(docs, items).filter(
        "n_hit > 0 OR size(items) > 0"
    )
    assert contaminated["doc_id", "spans", "items"].collect() == [
        (0, [(1, 11)], ["299"])
    ]


def test_matches_brute_force_on_two_word_vocabulary(spark):
    rng = Random(0)
    items = [rng.choices("ab", k=rng.randint(7, 16)) for _ in range(12)]
    texts = [rng.choices("ab", k=rng.randint(0, 60)) for _ in range(200)]
    docs = make_df(spark, enumerate(map(" ".join, texts)))
    benchmark = make_df(spark, enumerate(map(" ".join, items)), "benchmark")
    result = sorted(find_contamination(docs, benchmark).collect())
    for row, text in zip(result, texts, strict=True):
        expected_positions, expected_items = set(), set()
        for item_id, item in enumerate(items):
            size = min(len(item), 10)
            windows = [
                item[start : start + size] for start in range(len(item) - size + 1)
            ]
            for start in (
                start
                for start in range(len(text))
                if text[start : start + size] in windows
            ):
                expected_positions.update(range(start, start + size))
                expected_items.add(str(item_id))
        assert {
            position for span in row.spans for position in range(*span)
        } == expected_positions
        assert (row.n_hit, row["items"]) == (
            len(expected_positions),
            sorted(expected_items),
        )
    clean_ids = [(row.doc_id,) for row in result if not row.n_hit]
    assert (
        sorted(drop_contaminated(docs, benchmark).select("doc_id").collect())
        == clean_ids
    )
