"""Detect benchmark contamination in training documents using winnowing.

In each window of consecutive n-grams, only the one with the smallest hash is kept as a fingerprint
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). The selection depends only on those n-grams,
so two texts that share a full window of words share a fingerprint inside it. Matching fingerprints
are then expanded to their surrounding windows and compared on the actual words, which makes the
result exact. A document is joined only to benchmark items that share a full window with it, so a
short phrase common to thousands of items and documents does not cause a join explosion.

A fixed-size bitmap of benchmark fingerprints filters out most corpus fingerprints before the
join. A larger benchmark only increases the filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadgauge.llm.batches import hash_ngrams, slice_batches, hash_words
from roadgauge.llm.documents import ROW_KEY_SQL, TEXT_BYTES_SQL, with_decisions
from roadgauge.operators.joins import salted_join, shuffle_join
from roadgauge.sources.scratch import materialize

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
# Small enough for a slice's hashes to fit in a CPU core's cache.
_SCAN_SLICE_BYTES = 1 << 17
_FINGERPRINTS_SCHEMA = (
    "prints array<struct<hash: long, window: int, start: long, context: array<binary>>>"
)
_FINGERPRINT_TYPE = pa.struct(
    {
        "hash": pa.int64(),
        "window": pa.int32(),
        "start": pa.int64(),
        "context": pa.list_(pa.binary()),
    }
)


@dataclass(frozen=True)
class Winnowing:
    """Selects fingerprints of ``gram_words`` words to detect all matches of ``window_words``."""

    window_words: int = 10
    gram_words: int = 6
    bitmap_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if not 0 < self.gram_words <= self.window_words:
            raise ValueError("a gram must fit into a window")

    def select(
        self, word_hashes: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Select an n-gram per run of ``window`` words; return their positions, hashes and size.

        A window shorter than ``window_words`` is not winnowed and is hashed as a single n-gram.
        """
        ngram_size = self.gram_words if window == self.window_words else window
        ngram_hashes = hash_ngrams(word_hashes, ngram_size).view(np.int64)
        selected = np.zeros(len(ngram_hashes), bool)
        if len(word_hashes) >= window:
            min_offsets = sliding_window_view(
                ngram_hashes, window - ngram_size + 1
            ).argmin(axis=1)
            selected[min_offsets + np.arange(len(min_offsets))] = True
        positions = np.flatnonzero(selected)
        return positions, ngram_hashes[positions], ngram_size


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Return one row per document describing its overlap with the benchmark.

    The columns are ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``items`` and ``row_key``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is any ``window_words`` consecutive words of an item (``item_id``, ``text``), or the whole item
    if it is shorter. ``n_hit`` counts the words covered by a matching window, and ``spans`` lists
    them as word index ranges from ``start`` (inclusive) to ``end`` (exclusive). ``items`` holds the
    matching item ids as sorted strings.

    Null or empty text has no words, and text is never truncated. Items with the same id count as
    one item, and a null item id becomes the empty string. Documents with null or duplicate ids are
    evaluated independently. Other columns are ignored, and either table may be empty.
    """
    scanned, matches, item_passages = _find_shared_windows(docs, benchmark, winnowing)
    doc_items = salted_join(
        matches.select("row", "passage").distinct(), item_passages, ["passage"]
    )
    match_details = matches.selectExpr("row", "struct(start, end) AS run").unionByName(
        doc_items.select("row", "item"), allowMissingColumns=True
    )
    positions_sql = (
        "flatten(transform(collect_set(run), run -> sequence(run.start, run.end - 1)))"
    )
    hits = match_details.groupBy("row").agg(
        expr(f"sort_array(array_distinct({positions_sql})) AS hit"),
        expr("sort_array(collect_set(item)) AS items"),
    )
    starts_sql = "filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1)"
    ends_sql = "filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1)"
    spans_sql = f"zip_with({starts_sql}, {ends_sql}, (a, z) -> struct(a AS start, z + 1 AS end))"
    return shuffle_join(scanned.drop("prints"), hits, ["row"], "left").selectExpr(
        "doc_id",
        "n_words",
        "bigint(coalesce(array_size(hit), 0)) AS n_hit",
        f"coalesce({spans_sql}, array()) AS spans",
        "coalesce(items, array()) AS items",
        "row_key",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Return the documents with no benchmark match, preserving all columns."""
    scanned, matches, _ = _find_shared_windows(docs, benchmark, winnowing)
    contaminated = shuffle_join(
        scanned.filter("size(prints) > 0"), matches.select("row").distinct(), ["row"]
    )
    decisions = materialize(
        contaminated.selectExpr("row_key", "true AS contaminated").distinct()
    )
    return (
        with_decisions(docs, decisions)
        .filter("contaminated IS NULL")
        .select("document.*")
    )


def _find_shared_windows(
    docs: DataFrame, benchmark: DataFrame, winnowing: Winnowing
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize and return documents keyed by ``row``, matching windows, and item passages."""
    items = benchmark.selectExpr(
        "coalesce(string(item_id), '') AS item", TEXT_BYTES_SQL
    ).mapInArrow(
        partial(_fingerprint_items, winnowing), f"item string, {_FINGERPRINTS_SCHEMA}"
    )
    item_fingerprints = materialize(items.selectExpr("item", "inline(prints)"))
    windows = [
        row.window for row in item_fingerprints.select("window").distinct().collect()
    ]
    scanned = docs.selectExpr(
        "bigint(doc_id) AS doc_id", ROW_KEY_SQL, TEXT_BYTES_SQL
    ).mapInArrow(
        partial(
            _fingerprint_documents,
            winnowing,
            windows,
            _broadcast_hash_bitmap(item_fingerprints, winnowing),
        ),
        f"doc_id long, row_key binary, n_words long, {_FINGERPRINTS_SCHEMA}",
    )
    scanned = materialize(
        scanned.selectExpr("*", "monotonically_increasing_id() AS row")
    )

    doc_fingerprints = scanned.selectExpr("row", "inline(prints)")
    candidates = salted_join(
        doc_fingerprints, item_fingerprints.select("hash").distinct(), ["hash"]
    )
    item_passages = materialize(
        _expand_to_windows(item_fingerprints, "item")
        .select("passage", "item")
        .distinct()
    )
    matches = salted_join(
        _expand_to_windows(candidates, "row"),
        item_passages.select("passage").distinct(),
        ["passage"],
    )
    return scanned, materialize(matches), item_passages


def _expand_to_windows(fingerprints: DataFrame, id_column: str) -> DataFrame:
    """Return the ``start``, ``end`` and ``passage`` text of every window around a fingerprint."""
    shifted = fingerprints.selectExpr(
        "*", "explode(sequence(0, size(context) - window)) AS shift"
    )
    words_sql = "CAST(slice(context, shift + 1, window) AS array<string>)"
    return shifted.selectExpr(
        id_column,
        "start + shift AS start",
        "start + shift + window AS end",
        f"binary(array_join({words_sql}, ' ')) AS passage",
    )


def _attach_context(
    words: list[bytes],
    window: int,
    positions: np.ndarray,
    hashes: np.ndarray,
    ngram_size: int,
) -> list[tuple]:
    """Return each fingerprint with the words its windows can cover and their start position."""
    starts = np.maximum(positions + ngram_size - window, 0)
    return [
        (ngram_hash, window, start, words[start : position + window])
        for ngram_hash, start, position in zip(
            hashes.tolist(), starts.tolist(), positions.tolist()
        )
    ]


def _broadcast_hash_bitmap(fingerprints: DataFrame, winnowing: Winnowing) -> Broadcast:
    """Broadcast a bitmap of the fingerprint hashes, collecting at most one row per 64 bits."""
    bitmap = np.zeros(winnowing.bitmap_bytes // 8, np.int64)
    slots = fingerprints.groupBy(
        expr(f"pmod(shiftright(hash, 6), {len(bitmap)}) AS slot")
    )
    slot_bits = slots.agg(
        expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits")
    ).toArrow()
    bitmap[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()
    return fingerprints.sparkSession.sparkContext.broadcast(bitmap)


def _fingerprint_items(
    winnowing: Winnowing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        fingerprints = []
        for text in batch["text"].to_pylist():
            words = text.translate(_NORMALIZATION_TABLE).split()
            window = min(max(len(words), 1), winnowing.window_words)
            selected = winnowing.select(hash_words(words), window)
            fingerprints.append(_attach_context(words, window, *selected))
        fingerprints = pa.array(fingerprints, pa.list_(_FINGERPRINT_TYPE))
        yield pa.record_batch({"item": batch["item"], "prints": fingerprints})


def _fingerprint_documents(
    winnowing: Winnowing,
    windows: Sequence[int],
    bitmap: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Winnow each slice as one text. Windows that span documents only add redundant n-grams."""
    bits = bitmap.value
    for batch in slice_batches(batches, size=_SCAN_SLICE_BYTES):
        doc_words = [
            text.translate(_NORMALIZATION_TABLE).split()
            for text in batch["text"].to_pylist()
        ]
        doc_lengths = np.array([len(words) for words in doc_words])
        doc_ends = np.cumsum(doc_lengths)
        word_hashes = np.concatenate([hash_words(words) for words in doc_words])
        fingerprints = [[] for _ in doc_words]
        for window in windows:
            positions, hashes, ngram_size = winnowing.select(word_hashes, window)
            candidates = np.flatnonzero(
                bits[(hashes >> 6) % len(bits)] >> (hashes & 63) & 1
            )
            positions = positions[candidates]
            hashes = hashes[candidates]
            rows = np.searchsorted(doc_ends, positions, "right")
            in_bounds = (positions + ngram_size <= doc_ends[rows]) & (
                doc_lengths[rows] >= window
            )
            for row in np.unique(rows[in_bounds]):
                in_doc = in_bounds & (rows == row)
                offsets = positions[in_doc] - (doc_ends[row] - doc_lengths[row])
                fingerprints[row] += _attach_context(
                    doc_words[row], window, offsets, hashes[in_doc], ngram_size
                )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "n_words": doc_lengths,
                "prints": pa.array(fingerprints, pa.list_(_FINGERPRINT_TYPE)),
            }
        )
