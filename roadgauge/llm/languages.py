"""Language identification with a byte-level recurrent neural network.

The network is trained on a bounded sample of labelled documents. At inference it processes each
text in full, in consecutive windows, and predicts language probabilities for every byte. These are
averaged over all bytes to get the document's probabilities. Inference requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, row_number, when

from roadgauge.llm.batches import flatten_bytes
from roadgauge.llm.recurrent import (
    PAD,
    Network,
    predict_position_probabilities,
    init_network,
    train,
)

UNDETERMINED = "und"
MIN_SCORE = 0.5

_LETTER_PATTERN = r"\p{L}"
_WINDOWS_PER_BATCH = 768


@dataclass(frozen=True)
class TrainingConfig:
    """Network hyperparameters and training sample limits.

    The sample has at most ``max_rows`` documents in total and ``rows_per_language`` per language.
    Each contributes an excerpt of up to ``excerpt_chars`` characters from a pseudorandom offset.
    """

    max_rows: int = 20_000
    rows_per_language: int = 1000
    excerpt_chars: int = 1024
    units: int = 8
    window_bytes: int = 96
    batch_windows: int = 48
    steps: int = 200
    seed: int = 1


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language for each of its class labels."""

    languages: tuple[str, ...]
    network: Network
    window_bytes: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return per-language probabilities for each text, or all zeros for an empty text."""
        data, offsets = flatten_bytes(texts)
        lengths = np.diff(offsets)
        window_offsets = np.concatenate(
            [[0], np.cumsum(-(-lengths // self.window_bytes))]
        )
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, window_offsets[-1], _WINDOWS_PER_BATCH):
            window_ids = np.arange(
                batch_start, min(batch_start + _WINDOWS_PER_BATCH, window_offsets[-1])
            )
            text_ids = np.searchsorted(window_offsets, window_ids, "right") - 1
            starts = (
                offsets[text_ids]
                + (window_ids - window_offsets[text_ids]) * self.window_bytes
            )
            windows = _extract_windows(
                data, starts, offsets[text_ids + 1], self.window_bytes
            )
            byte_probs = predict_position_probabilities(self.network, windows)
            byte_probs *= windows != PAD
            np.add.at(prob_sums, text_ids, byte_probs.sum(axis=1).T)
        return np.minimum(prob_sums / np.maximum(lengths, 1)[:, None], 1)

    def predict(self, text: Column) -> Column:
        """Return a struct of the top language (``lang_pred``) and its probability (``score``)."""
        language_codes = np.array([UNDETERMINED, *self.languages])

        @arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            scores = np.zeros((len(texts), len(language_codes)))
            if self.languages:
                scores[:, 1:] = self.probabilities(texts)
            predictions = pa.array(language_codes[scores.argmax(axis=1)], pa.string())
            return pa.StructArray.from_arrays(
                [predictions, scores.max(axis=1)], ["lang_pred", "score"]
            )

        return predict_language(
            when(text.rlike(_LETTER_PATTERN), text).otherwise("").cast("binary")
        )


def fit_language_identifier(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Train on documents with a non-null ``lang`` and at least one letter in ``text``.

    Sampling is by text hash, so it deduplicates texts and is independent of ids, row order and
    partitioning. Training batches sample every language with equal probability.
    """
    sample = _sample_training_documents(docs, config).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("excerpt", "ascending")])
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(config.seed)
    network = init_network(len(languages), config.units, rng)
    if len(languages) > 1:
        excerpts = sample["excerpt"].combine_chunks()
        train(
            network,
            _generate_training_batches(excerpts, labels, config, rng),
            config.steps,
        )
    return LanguageIdentifier(tuple(languages), network, config.window_bytes)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each document, based only on its text.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
    training sample was empty. Texts are never truncated. Ties resolve to the first language in
    alphabetical order. Rows are classified independently, regardless of id. Other columns are
    ignored, and empty input produces empty output.
    """
    predictions = docs.select(
        "doc_id", identifier.predict(col("text")).alias("language")
    )
    return predictions.select("doc_id", "language.*")


def drop_unidentified(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep documents whose top language scores at least ``min_score``, preserving all columns.

    If the identifier has no languages, only texts without letters are dropped.
    """
    docs_with_letters = docs.filter(col("text").rlike(_LETTER_PATTERN))
    if not identifier.languages:
        return docs_with_letters
    return docs_with_letters.filter(
        identifier.predict(col("text"))["score"] >= min_score
    )


def _sample_training_documents(docs: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample the lowest-hash text from each of a fixed number of hash buckets per language."""
    labelled = docs.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    ).selectExpr(
        "string(lang) AS lang", "text", f"xxhash64(text, {config.seed}) AS draw"
    )
    buckets = labelled.groupBy("lang", pmod("draw", lit(config.rows_per_language)))
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = buckets.agg(F.min("draw").alias("draw")).withColumn("place", rank)
    sample_keys = (
        ranked.orderBy("place", "lang").limit(config.max_rows).select("lang", "draw")
    )
    start_sql = (
        f"pmod(draw, greatest(length(text) - {config.excerpt_chars}, 0) + 1) + 1"
    )
    excerpts = labelled.join(
        broadcast(sample_keys), ["lang", "draw"], "left_semi"
    ).selectExpr(
        "lang", f"substring(text, int({start_sql}), {config.excerpt_chars}) AS excerpt"
    )
    return excerpts.distinct()


def _generate_training_batches(
    excerpts: pa.Array,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, offsets = flatten_bytes(excerpts)
    lengths = np.diff(offsets)
    weights = lengths / np.bincount(labels, lengths)[labels]
    while True:
        rows = rng.choice(len(labels), config.batch_windows, p=weights / weights.sum())
        max_starts = np.maximum(lengths[rows] - config.window_bytes, 0)
        starts = offsets[rows] + rng.integers(max_starts + 1)
        yield _extract_windows(
            data, starts, offsets[rows + 1], config.window_bytes
        ), labels[rows]


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return a (position, window) array of ``size`` bytes from each start, padded past its end."""
    indices = starts + np.arange(size)[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), np.int16(PAD))
