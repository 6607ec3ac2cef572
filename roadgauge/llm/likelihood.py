"""Language-model scoring of documents by marginal likelihood over all subword segmentations.

Pieces come from an existing vocabulary. Their probabilities are initialised from its scores and
fitted to all training documents by expectation maximisation (EM). No piece crosses a word
boundary, so a document's marginal probability is the product of those of its word lattices.
Fitting therefore runs on the word count table, which stays distributed. Only a bounded number of
frequent words is broadcast, which also keeps them out of the join used for all other words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, size

from roadgauge.llm.batches import slice_batches
from roadgauge.llm.documents import TEXT_BYTES_SQL
from roadgauge.llm.lattice import END_TOKEN, Lattice, Vocabulary
from roadgauge.operators.joins import salted_join, shuffle_join
from roadgauge.sources.scratch import materialize

# Additive smoothing: the pseudocount per word, and the mean pseudocount per piece.
SMOOTHING = 0.1
# Limits on the broadcast lexicon: number of words, and bytes per word.
MAX_FREQUENT_WORDS = 400_000
MAX_FREQUENT_WORD_BYTES = 32
_MAX_COUNTER_WORDS = 500_000


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities and the materialized ``word``, ``count`` table they were fitted to."""

    vocabulary: Vocabulary
    log_probs: np.ndarray
    word_counts: DataFrame
    tokens: int
    distinct_tokens: int
    frequent_from: int


def fit_language_model(
    docs: DataFrame, vocabulary: Vocabulary, iterations: int = 3
) -> LanguageModel:
    """Count the tokens in ``docs`` and fit piece probabilities with ``iterations`` rounds of EM.

    Texts are lowercased (A-Z only), split on ASCII whitespace and terminated with an end token.
    Duplicate rows are all counted. With no iterations or no rows, the vocabulary's prior is kept.
    """
    partial_counts = docs.selectExpr(TEXT_BYTES_SQL).mapInArrow(
        _count_words, "word binary, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    by_bit_length = counts.groupBy(expr("length(bin(count)) AS digits"))
    histogram = sorted(
        by_bit_length.agg(count("*"), F.sum("count")).collect(), reverse=True
    )
    n_tokens = 0
    n_distinct = 0
    min_frequent_count = 1 << 62
    for bit_length, n_words, occurrences in histogram:
        n_tokens = n_tokens + occurrences
        n_distinct = n_distinct + n_words
        if n_distinct <= MAX_FREQUENT_WORDS:
            min_frequent_count = 1 << (bit_length - 1)

    log_probs = np.log(vocabulary.prior)
    for _ in range(iterations):
        e_step = partial(_compute_expected_counts, vocabulary, log_probs)
        piece_counts = counts.mapInArrow(e_step, "piece long, uses double").groupBy(
            "piece"
        )
        piece_counts = piece_counts.agg(F.sum("uses").alias("uses")).toArrow()
        weights = vocabulary.prior * SMOOTHING * len(vocabulary.prior)
        weights[piece_counts["piece"].to_numpy()] += piece_counts["uses"].to_numpy()
        log_probs = np.log(weights / weights.sum())
    return LanguageModel(
        vocabulary, log_probs, counts, n_tokens, n_distinct, min_frequent_count
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

    ``score`` is the log10 marginal probability of the document's tokens. ``base_score`` is their
    log10 probability under a smoothed word-level baseline model, and ``n_known`` counts the tokens
    seen in training.

    A null text is treated as empty and has only the end token. Texts and words are never
    truncated. Rows with null or duplicate ids are scored independently. Other columns are ignored,
    and empty input produces empty output.
    """
    is_frequent_sql = (
        f"count >= {model.frequent_from} AND length(word) <= {MAX_FREQUENT_WORD_BYTES}"
    )
    lexicon = _broadcast_lexicon(model.word_counts.filter(is_frequent_sql), model)
    scored = docs.selectExpr("bigint(doc_id) AS doc_id", TEXT_BYTES_SQL).mapInArrow(
        partial(_score_batches, model.vocabulary, model.log_probs, lexicon),
        "doc_id long, n_tokens long, score double, gain double, rare array<binary>",
    )
    scored = materialize(scored.selectExpr("*", "monotonically_increasing_id() AS row"))

    rare_words = scored.selectExpr("row", "explode(rare) AS word")
    known_rare_words = salted_join(
        rare_words, model.word_counts.filter(f"NOT ({is_frequent_sql})"), ["word"]
    )
    rare_stats = known_rare_words.groupBy("row").agg(
        count("*").alias("rare_known"),
        expr(f"sum(log10(1 + count / {SMOOTHING}D)) AS rare_gain"),
    )
    oov_log_prob = math.log10(
        SMOOTHING / (model.tokens + SMOOTHING * (model.distinct_tokens + 1))
    )
    doc_stats = scored.withColumn("rare", size("rare"))
    return shuffle_join(doc_stats, rare_stats, ["row"], "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_tokens - rare + coalesce(rare_known, 0) AS n_known",
        f"n_tokens * {oov_log_prob}D + gain + coalesce(rare_gain, 0) AS base_score",
        "score",
    )


def _tokenize(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END_TOKEN]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts before the shuffle, flushing the counter at its size limit."""
    counter: Counter[bytes] = Counter()
    for batch in slice_batches(batches):
        for text in batch["text"].to_pylist():
            counter.update(_tokenize(text))
        if len(counter) >= _MAX_COUNTER_WORDS:
            yield pa.record_batch(
                {"word": list(counter), "count": list(counter.values())}
            )
            counter.clear()
    if counter:
        yield pa.record_batch({"word": list(counter), "count": list(counter.values())})


def _compute_expected_counts(
    vocabulary: Vocabulary, log_probs: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    piece_counts = np.zeros(len(log_probs))
    for batch in slice_batches(batches, "word"):
        lattice = Lattice(vocabulary, batch["word"])
        piece_counts += lattice.expected_counts(log_probs, batch["count"].to_numpy())
    piece_ids = np.flatnonzero(piece_counts)
    yield pa.record_batch({"piece": piece_ids, "uses": piece_counts[piece_ids]})


def _score_words(
    vocabulary: Vocabulary, log_probs: np.ndarray, words: pa.Array
) -> np.ndarray:
    batches = slice_batches([pa.record_batch({"word": words})], "word")
    scores = [
        Lattice(vocabulary, batch["word"]).log_marginals(log_probs) for batch in batches
    ]
    return np.concatenate([np.empty(0), *scores]) / math.log(10)


def _broadcast_lexicon(counts: DataFrame, model: LanguageModel) -> Broadcast:
    """Broadcast an index of frequent words, their scores and their gains over an unseen word."""
    score_words = partial(_score_words, model.vocabulary, model.log_probs)

    def add_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("score", pa.array(score_words(batch["word"])))

    table = counts.mapInArrow(
        add_scores, "word binary, count long, score double"
    ).toArrow()
    word_to_id = {
        word: word_id for word_id, word in enumerate(table["word"].to_pylist())
    }
    gains = np.log10(1 + table["count"].to_numpy() / SMOOTHING)
    return counts.sparkSession.sparkContext.broadcast(
        (word_to_id, table["score"].to_numpy(), gains)
    )


def _score_batches(
    vocabulary: Vocabulary,
    log_probs: np.ndarray,
    lexicon: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score each document and list its words that are missing from the broadcast lexicon."""
    word_to_id, scores, gains = lexicon.value
    for batch in slice_batches(batches):
        tokenized_docs = [_tokenize(text) for text in batch["text"].to_pylist()]
        doc_lengths = [len(doc) for doc in tokenized_docs]
        tokens = list(chain.from_iterable(tokenized_docs))
        doc_indices = np.repeat(np.arange(len(tokenized_docs)), doc_lengths)
        word_ids = np.fromiter(
            map(word_to_id.get, tokens, repeat(-1)), np.int64, len(tokens)
        )
        frequent, rare = np.flatnonzero(word_ids >= 0), np.flatnonzero(word_ids < 0)
        rare_words = pa.array([tokens[i] for i in rare.tolist()], pa.binary())

        token_scores, token_gains = np.zeros((2, len(tokens)))
        token_scores[frequent], token_gains[frequent] = (
            scores[word_ids[frequent]],
            gains[word_ids[frequent]],
        )
        token_scores[rare] = _score_words(vocabulary, log_probs, rare_words)
        rare_offsets = np.searchsorted(
            doc_indices[rare], np.arange(len(tokenized_docs) + 1)
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": doc_lengths,
                "score": np.bincount(doc_indices, token_scores),
                "gain": np.bincount(doc_indices, token_gains),
                "rare": pa.ListArray.from_arrays(rare_offsets, rare_words),
            }
        )
