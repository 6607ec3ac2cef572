"""Tests for language identification: gradient checks and predictions on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from roadgauge.llm import jobs, languages
from roadgauge.llm.languages import (
    TrainingConfig,
    drop_unidentified,
    fit_language_identifier,
)
from roadgauge.llm.recurrent import (
    PAD,
    Network,
    compute_gradients,
    predict_position_probabilities,
    init_network,
)
from tests.builders import row_multiset
from tests.llm.corpus import make_df, read_rows


@pytest.fixture(scope="module")
def identifier(spark):
    """Fit an identifier on three synthetic languages, two of which differ only in letter order."""
    rows = [
        (0, "abc" * 99, "up"),
        (1, "cba" * 99, "down"),
        (2, "xyz" * 99, "last"),
        (3, "abc"),
    ]
    return fit_language_identifier(
        make_df(spark, rows), TrainingConfig(window_bytes=24, steps=400)
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*(weights.astype(float) for weights in init_network(3, 4, rng)))
    windows = rng.integers(3, size=(7, 5))
    labels = rng.integers(3, size=5)
    windows[4:, 0] = PAD

    def loss(weights):
        likelihoods = predict_position_probabilities(weights, windows)[
            labels, :, np.arange(5)
        ].T
        return -np.log(likelihoods[windows != PAD]).mean()

    for name, gradient in compute_gradients(network, windows, labels)._asdict().items():
        weights, step = getattr(network, name), rng.normal(0, 1e-6, gradient.shape)
        net_plus, net_minus = (
            network._replace(**{name: weights + delta}) for delta in (step, -step)
        )
        assert (loss(net_plus) - loss(net_minus)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_padding_does_not_change_predictions():
    rng = np.random.default_rng(0)
    network = init_network(3, 4, rng)
    text = rng.integers(256, size=(9, 1))
    padded_probs = predict_position_probabilities(
        network, np.vstack([text, np.full((20, 1), PAD)])
    )
    np.testing.assert_allclose(
        padded_probs[:, :9], predict_position_probabilities(network, text), rtol=1e-5
    )


def test_held_out_accuracy_meets_threshold(spark, samples):
    labels = {row[0]: row[2] for row in read_rows(samples / "sf0.01")}
    predictions = jobs.document_languages(spark, str(samples / "sf0.01")).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.97


def test_every_edge_case_row_gets_a_prediction(spark, corpus_dir):
    predictions = jobs.document_languages(spark, corpus_dir).collect()
    assert len(predictions) == len(read_rows(corpus_dir))
    undetermined = {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == {(doc_id, 0) for doc_id in (None, 9000, 9001, 9002, 9003)}
    assert all(0 <= row.score <= 1 for row in predictions)


def test_probabilities_reflect_language_proportions_in_long_text(identifier):
    texts = pa.array([b"abc" * 10_000 + b"cba" * 30_000, b"", b"xyz"])
    assert identifier.languages == ("down", "last", "up")
    expected = [[0.75, 0, 0.25], [0, 0, 0], [0, 1, 0]]
    np.testing.assert_allclose(identifier.probabilities(texts), expected, atol=0.03)


def test_drops_mixed_language_and_non_alphabetic_texts(spark, identifier):
    texts = ["abc" * 20, "abc" * 20, "abc" * 80 + "cba" * 80 + "xyz" * 80, "1 2", None]
    docs = make_df(spark, [(1, text) for text in texts])
    identified_docs = drop_unidentified(docs, identifier)
    assert identified_docs.columns == docs.columns and row_multiset(
        identified_docs.select("text")
    ) == {(texts[0],): 2}
    assert drop_unidentified(docs, fit_language_identifier(docs)).count() == 3


def test_training_sample_respects_limits_and_includes_rare_languages(spark):
    rows = [(n, f"text {n} " * 50, "common") for n in range(300)] + [
        (0, "selten", "rare")
    ] * 9
    config = TrainingConfig(max_rows=8, rows_per_language=20, excerpt_chars=30)
    sample = languages._sample_training_documents(make_df(spark, rows), config)
    assert row_multiset(sample.selectExpr("lang", "length(excerpt)")) == {
        ("common", 30): 7,
        ("rare", 6): 1,
    }
