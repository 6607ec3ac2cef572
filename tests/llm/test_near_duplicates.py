"""Test near-duplicate grouping against a brute-force pairwise comparison of shingle sets."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from roadgauge.llm import jobs, tiles
from roadgauge.llm.minhash import MinHash
from roadgauge.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.builders import row_multiset
from tests.llm.corpus import make_df, read_rows, words


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def groups_by_brute_force(rows) -> Counter:
    shingle_sets = [shingles(row[1]) for row in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for index in merged:
                groups[index] = merged
    ids = [row[0] for row in rows]
    min_ids = [
        min({ids[index] for index in group} - {None}, default=None) for group in groups
    ]
    return Counter(
        (i, len(s), min_id, i == min_id)
        for i, s, min_id in zip(ids, shingle_sets, min_ids)
    )


def perturb_text(text: str, num_changes: int, rng: Random) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_changes):
        tokens[index] = f"typo{rng.random()}"
    return " ".join(tokens)


def test_groups_match_brute_force_on_edge_case_corpus(spark, corpus_dir):
    groups_df = jobs.near_duplicate_groups(spark, corpus_dir)
    assert row_multiset(groups_df) == groups_by_brute_force(read_rows(corpus_dir))


def test_large_buckets_do_not_miss_matches(spark, monkeypatch):
    """Cover unmatched bucket leaders, a long chain, and pairs at and just below the threshold."""
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 7)
    rng, passage = Random(0), words("passage", 150)
    texts = [f"{passage} {words(f'own{n}x', 40)}" for n in range(60)]
    texts += [perturb_text(text, 2, rng) for text in texts[-10:]]
    texts += [
        perturb_text(words("base", 200), rng.randint(2, 6), rng) for _ in range(120)
    ]
    texts += [words("chain", 100, start) for start in range(0, 300, 10)]
    texts += [words("on", 104), words("on", 79), words("off", 104), words("off", 78)]
    texts += [words("copy", 30)] * 100
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    groups_df = find_near_duplicates(make_df(spark, rows)).drop("survivor", "row_key")
    assert row_multiset(groups_df) == groups_by_brute_force(rows)


@pytest.fixture
def moved(monkeypatch) -> list[int]:
    """Record the input row count of each call to `tiles._per_tile`."""
    original_per_tile = tiles._per_tile
    row_counts = []

    def spy_per_tile(df, *args):
        row_counts.append(df.count())
        return original_per_tile(df, *args)

    monkeypatch.setattr(tiles, "_per_tile", spy_per_tile)
    return row_counts


def test_documents_that_only_share_a_passage_are_not_compared(
    spark, moved, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 20)
    texts = [f"{words('passage', 100)} {words(f'own{n}x', 40)}" for n in range(600)]
    groups_df = find_near_duplicates(
        make_df(spark, enumerate([*texts, f"{texts[-1]} more"]))
    )
    assert row_multiset(groups_df.filter("NOT kept")["doc_id", "component_id"]) == {
        (600, 599): 1
    }
    # Only small candidate groups, which skip the counting step, reach the second pass.
    assert max(moved[2:]) < len(texts) / 10


def test_links_large_sparse_group_without_materializing_all_pairs(spark, moved):
    # Every copy is a near-duplicate of the original, which comes last. Most pairs of copies
    # fall just below the similarity threshold.
    rng, original = Random(1), words("base", 150)
    rows = [*((n, perturb_text(original, 4, rng)) for n in range(799)), (799, original)]
    assert row_multiset(
        find_near_duplicates(make_df(spark, rows)).select("component_id")
    ) == {(0,): 800}
    assert max(moved) < 30 * len(rows)


def test_keeps_exactly_one_row_per_group(spark):
    text = words("a", 100)
    rows = [
        (5, text),
        (5, text),
        (5, f"{text} more"),
        (None, text),
        (6, text),
        (7, ""),
        (7, ""),
    ]
    docs_df = make_df(
        spark, [*rows, (8, None), (None, words("b", 9)), (None, words("b", 9))]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df.select("doc_id")) == {
        (5,): 1,
        (7,): 2,
        (8,): 1,
        (None,): 1,
    }


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_correct_for_hash_collisions(spark, bits):
    minhash = MinHash(minima=1024, bits=bits)
    shifts = [0, 100, 500, 1000]
    signatures_df = minhash.sign(
        make_df(spark, [(shift, words("w", 1004, shift)) for shift in shifts])
    )
    signatures = np.array([row.signature for row in sorted(signatures_df.collect())])
    expected = [(1000 - shift) / (1000 + shift) for shift in shifts]
    assert minhash.estimate(signatures[0], signatures) == pytest.approx(
        expected, abs=0.09
    )
    assert signatures[0].nbytes == 1024 * bits // 8
