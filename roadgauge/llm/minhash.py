"""b-bit MinHash signatures of word shingles (Li and König, "b-Bit Minwise Hashing", 2010)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from roadgauge.llm.batches import combine_hashes, hash_ngrams, slice_batches, hash_words
from roadgauge.llm.documents import ROW_KEY_SQL, TEXT_BYTES_SQL

_SHINGLES_PER_CHUNK = 512
# A pair is only pruned if its estimate is this many standard deviations below the threshold.
_SAFETY_MARGIN = 5.5


@dataclass(frozen=True)
class MinHash:
    """MinHash signatures and LSH banding for a Jaccard similarity threshold.

    With the defaults, the probability that a pair shares none of the 51 bands is about 1e-6 at
    75% similarity and 2e-9 at 80%. A packed signature takes 64 bytes.
    """

    shingle_words: int = 5
    percent: int = 75
    minima: int = 256
    band_rows: int = 5
    bits: int = 2
    seed: int = 1

    def __post_init__(self) -> None:
        if self.minima % 64:
            raise ValueError("the number of minima must be a multiple of 64")

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes, padding short texts to one shingle."""
        words = text.lower().split()
        if words:
            words += [b""] * (self.shingle_words - len(words))
        hashes = np.sort(hash_ngrams(hash_words(words), self.shingle_words))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        n_shared = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * n_shared >= self.percent * (len(left) + len(right) - n_shared)

    def sign(self, docs: DataFrame) -> DataFrame:
        """Compute each document's shingle count, set digest, band keys and packed ``signature``."""
        return docs.selectExpr(
            "bigint(doc_id) AS doc_id", ROW_KEY_SQL, TEXT_BYTES_SQL
        ).mapInArrow(
            self._sign_batches,
            "doc_id long, row_key binary, n_shingles long, set_key binary,"
            " bands array<long>, signature array<long>",
        )

    def sizes_allow(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Check whether sets of these sizes could meet the threshold if one contained the other."""
        return 100 * np.minimum(size, other_sizes) >= self.percent * np.maximum(
            size, other_sizes
        )

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity to each of ``others``, correcting for b-bit collisions."""
        bit_planes = (
            (signature ^ others)
            .view(np.uint64)
            .reshape(-1, self.bits, self.minima // 64)
        )
        mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=1)).sum(
            axis=1
        )
        return 1 - mismatches / (self.minima * (1 - self._chance))

    def least_estimate(self) -> float:
        """Return the lowest plausible similarity estimate for a pair at the threshold."""
        match_prob = self._chance + (1 - self._chance) * self.percent / 100
        std_dev = math.sqrt(match_prob * (1 - match_prob) / self.minima) / (
            1 - self._chance
        )
        return self.percent / 100 - _SAFETY_MARGIN * std_dev

    @property
    def _chance(self) -> float:
        return 0.5**self.bits

    def _sign_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(
            1 << 32, size=self.minima, dtype=np.uint32
        ) | np.uint32(1)
        for batch in slice_batches(batches):
            shingle_sets = [self.shingles(text) for text in batch["text"].to_pylist()]
            min_hashes = np.full(
                (len(shingle_sets), self.minima), 0xFFFFFFFF, np.uint32
            )
            for doc_min_hashes, shingles in zip(min_hashes, shingle_sets):
                for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
                    chunk = shingles[start : start + _SHINGLES_PER_CHUNK].astype(
                        np.uint32
                    )
                    np.minimum(
                        doc_min_hashes,
                        (multipliers[:, None] * chunk).min(axis=1),
                        out=doc_min_hashes,
                    )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_key": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "bands": _to_long_arrays(self._band_keys(min_hashes)),
                    "signature": _to_long_arrays(self._pack(min_hashes)),
                }
            )

    def _band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        n_banded = self.minima - self.minima % self.band_rows
        rows = [
            min_hashes[:, row : n_banded : self.band_rows]
            for row in range(self.band_rows)
        ]
        return combine_hashes(rows)

    def _pack(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into bit planes, least significant first."""
        # A product's low bits do not depend on its factors' high bits, so a collision would affect
        # every hash function at once. XOR-folding the upper half makes collisions independent.
        folded = min_hashes ^ (min_hashes >> np.uint32(16))
        bit_planes = [
            (folded >> np.uint32(bit)) & np.uint32(1) for bit in range(self.bits)
        ]
        return np.packbits(np.hstack(bit_planes).astype(np.uint8), axis=1).view(
            np.uint64
        )


def _to_long_arrays(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, rows.ravel().view(np.int64))
