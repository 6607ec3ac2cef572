"""Tests for lattice scores against brute-force segmentation and word scores against raw counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roadgauge.llm import jobs, likelihood
from roadgauge.llm.lattice import END_TOKEN, Lattice, Vocabulary
from roadgauge.llm.likelihood import fit_language_model, score_documents
from tests.llm.corpus import make_df, read_rows

WEIGHTS = {
    b" ": 2,
    b"a": 3,
    b"b": 2,
    b" a": 4,
    b"ab": 5,
    b"ba": 1,
    b"aba": 2,
    b" abab": 1,
}
PIECES = list({bytes([byte]): 1 for byte in range(256)} | WEIGHTS)


def segmentations(remaining: bytes):
    if not remaining:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *tail] for tail in segmentations(remaining[len(piece) :])
            )


def weighted_paths(word: bytes, probs):
    paths = segmentations(word if word == END_TOKEN else b" " + word)
    return [(path, probs[path].prod()) for path in paths]


def tokens(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


@pytest.mark.parametrize("block_bytes", [1, 5, 1000])
def test_forward_backward_sums_over_all_segmentations(monkeypatch, block_bytes):
    monkeypatch.setattr("roadgauge.llm.lattice.BLOCK_BYTES", block_bytes)
    vocabulary = Vocabulary(WEIGHTS)
    words = [b"a", b"ababab", END_TOKEN, "béba".encode(), b"bb"]
    word_counts = np.array([1, 2, 3, 4, 5])
    lattice = Lattice(vocabulary, pa.array(words))
    log_probs = np.log(vocabulary.prior)
    marginals = []
    piece_counts = np.zeros(len(PIECES))
    for word, count in zip(words, word_counts):
        paths = weighted_paths(word, vocabulary.prior)
        marginals.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            np.add.at(piece_counts, path, count * weight / marginals[-1])
    np.testing.assert_allclose(lattice.log_marginals(log_probs), np.log(marginals))
    np.testing.assert_allclose(
        lattice.expected_counts(log_probs, word_counts), piece_counts
    )


def test_long_word_marginal_factorizes_over_fragments():
    vocabulary = Vocabulary(WEIGHTS)
    words = pa.array([b"abab-" * repeats for repeats in (1, 2, 200_000)])
    single_score, double_score, long_score = Lattice(vocabulary, words).log_marginals(
        np.log(vocabulary.prior)
    )
    assert long_score == pytest.approx(
        single_score + 199_999 * (double_score - single_score), rel=1e-9
    )


@pytest.mark.parametrize("frequent_words", [0, 2, 100])
def test_document_score_equals_log_marginal_probability(
    spark, monkeypatch, frequent_words
):
    monkeypatch.setattr(likelihood, "MAX_FREQUENT_WORDS", frequent_words)
    model = fit_language_model(
        make_df(spark, [(0, "ab ab ab ab aba b")]), Vocabulary(WEIGHTS), 1
    )
    probs = np.exp(model.log_probs)
    texts = ["AB\tabab b b", None, "unseen"]
    scored = sorted(score_documents(make_df(spark, enumerate(texts)), model).collect())
    assert probs.sum() == pytest.approx(1)
    assert [row.n_known for row in scored] == [4, 1, 1]
    for row, text in zip(scored, texts):
        marginals = [
            sum(weight for _, weight in weighted_paths(word, probs))
            for word in tokens(text)
        ]
        assert row.score == pytest.approx(np.log10(marginals).sum())


def test_word_counts_and_base_scores_match_reference_on_edge_cases(
    spark, corpus_dir, monkeypatch
):
    monkeypatch.setattr(likelihood, "MAX_FREQUENT_WORDS", 1000)
    rows = [
        (
            doc_id,
            doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0,
            tokens(text),
        )
        for doc_id, text, *_ in read_rows(corpus_dir)
    ]
    counts = Counter(
        word for _, held_out, text in rows if not held_out for word in text
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            held_out,
            len(text),
            sum(word in counts for word in text),
            counts.total(),
        )
        + (
            round(
                math.fsum(
                    math.log10((counts[word] + 0.1) / smoothed_total) for word in text
                ),
                3,
            ),
        )
        for doc_id, held_out, text in rows
    ]
    scored = jobs.lattice_scores(spark, corpus_dir).collect()
    assert Counter((*row[:5], round(row.base_score, 3)) for row in scored) == Counter(
        expected
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_fitting_improves_held_out_scores_and_ranks_prose_above_reversed_text(
    spark, samples
):
    docs = jobs.read_table(spark, str(samples / "sf0.001"))
    train_docs = docs.filter("doc_id % 5 > 0")
    held_out_docs = docs.filter("doc_id % 5 = 0")
    vocabulary = Vocabulary.from_sentencepiece(
        jobs.resolve_tokenizer_path(jobs.SCORING_VOCABULARY)
    )

    def fit_and_score(eval_docs, num_passes):
        model = fit_language_model(train_docs, vocabulary, num_passes)
        return score_documents(eval_docs, model).selectExpr("sum(score)").first()[0]

    fitted_score = fit_and_score(held_out_docs, 2)
    assert fitted_score > 0.8 * fit_and_score(held_out_docs, 0)
    assert fitted_score > 0.8 * fit_and_score(
        held_out_docs.selectExpr("doc_id", "reverse(text) AS text"), 2
    )
