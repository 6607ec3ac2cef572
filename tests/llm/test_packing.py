"""Test tokenization against the reference tokenizer and check sequence packing bounds."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, permutations
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadgauge.llm import jobs
from roadgauge.llm.bins import pack_best_fit_decreasing, improve_packing
from roadgauge.llm.packing import Packing
from roadgauge.llm.tokens import tokenize_into_pieces
from tests.llm.corpus import make_df, read_rows


def reference_token_ids(texts, name=jobs.TRAINING_TOKENIZER) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path(name))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]


def assert_contiguous(placements, capacity):
    sequences = defaultdict(list)
    for row in placements:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity


def test_packed_pieces_match_reference_on_edge_case_corpus(spark, corpus_dir):
    rows, expected = read_rows(corpus_dir), Counter()
    for (doc_id, *_), ids in zip(rows, reference_token_ids(row[1] for row in rows)):
        ends = sorted(range(len(ids), 0, -2048))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end])
            ] += 1
    placements = jobs.packed_sequences(spark, corpus_dir).collect()
    assert Counter(row[:5] for row in placements) == expected
    assert_contiguous(placements, 2048)
    assert (
        len({row.sequence_id for row in placements})
        <= sum(row.length for row in placements) / 2048 + 2
    )


@pytest.mark.parametrize("name", [jobs.TRAINING_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_tokenization_matches_reference(spark, name):
    rng = Random(0)
    fragments = [*"aZé1.,!?'  \n\n\t  😀", "'s", "'ll", "the", "<|endoftext|>", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    pieces_df = tokenize_into_pieces(
        make_df(spark, enumerate(texts)), jobs.resolve_tokenizer_path(name), 999
    )
    actual = [row.ids for row in sorted(pieces_df.collect())]
    assert actual == [ids.tobytes() for ids in reference_token_ids(texts, name)]


@pytest.mark.parametrize("max_tasks", [1, 100])
def test_multi_group_packing_preserves_all_documents(spark, monkeypatch, max_tasks):
    monkeypatch.setattr("roadgauge.llm.packing.MAX_TASKS", max_tasks)
    rng = Random(0)
    texts = [" a" * size for size in (30, 31, 32, 63, *rng.choices(range(40), k=200))]
    tokenizer_path = jobs.resolve_tokenizer_path(jobs.TRAINING_TOKENIZER)
    pieces_df = tokenize_into_pieces(
        make_df(spark, enumerate(texts)), tokenizer_path, 32
    )
    packing = Packing(pieces_df, capacity=32, group_pieces=100)
    placements = sorted(packing.placements().collect())
    assert [row.length for row in placements[:6]] == [31, 32, 1, 32, 32, 32]
    assert_contiguous(placements, 32)
    sequences = dict(packing.sequences()["sequence_id", "ids"].collect())
    restored = defaultdict(bytes)
    for row in placements:
        restored[row.doc_id] += sequences[row.sequence_id][4 * row.offset :][
            : 4 * row.length
        ]
    assert list(restored.values()) == [
        ids.tobytes() for ids in reference_token_ids(texts)
    ]
    with pytest.raises(ValueError, match="fits no sequence"):
        Packing(pieces_df, capacity=31)


def test_local_search_uses_fewer_bins_than_best_fit():
    sizes = np.array([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12)
    initial_bins = pack_best_fit_decreasing(sizes, 100)
    assert (
        len(set(initial_bins)),
        len(set(improve_packing(sizes, initial_bins, 100))),
    ) == (11, 9)


@pytest.mark.parametrize("seed", range(5))
def test_local_search_reaches_local_optimum(seed):
    sizes = np.random.default_rng(seed).integers(20, 60, 80)
    bins = improve_packing(sizes, pack_best_fit_decreasing(sizes, 100), 100)
    bin_contents = [list(sizes[bins == bin_id]) for bin_id in set(bins)]
    assert max(map(sum, bin_contents)) <= 100
    if len(bin_contents) == -(-sizes.sum() // 100):
        return
    for bin_a, bin_b in permutations(
        [items for items in bin_contents if sum(items) < 100], 2
    ):
        for outgoing in (
            subset for n in (0, 1, 2) for subset in combinations(bin_a, n)
        ):
            for delta in (incoming - sum(outgoing) for incoming in bin_b):
                a, b = sum(bin_a) + delta, sum(bin_b) - delta
                assert (
                    max(a, b) > 100
                    or a * a + b * b <= sum(bin_a) ** 2 + sum(bin_b) ** 2
                )
