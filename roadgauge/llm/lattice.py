"""Segmentation lattices for splitting words into the pieces of a subword vocabulary.

Under a unigram model a word's probability is the sum, over its segmentations, of the product of
the pieces' probabilities (Kudo, "Subword Regularization", 2018).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from roadgauge.llm.batches import flatten_bytes

# End-of-document token. It is whitespace, so it cannot occur inside a word.
END_TOKEN = b"\n"
# Approximate input bytes per block, which limits the lattice edges held in memory.
BLOCK_BYTES = 1 << 17


class Vocabulary:
    """A byte-level trie of subword pieces, with the ``prior`` probability of each.

    A leading space marks a word-initial piece. Missing single-byte pieces are added with the
    minimum weight, so every word has a segmentation. ``joins`` records, for each byte pair,
    whether the two bytes are adjacent in any piece.
    """

    def __init__(self, weights: Mapping[bytes, float]):
        min_weight = min(weights.values(), default=1.0)
        weights = {bytes([byte]): min_weight for byte in range(256)} | dict(weights)
        self.prior = np.array(list(weights.values())) / sum(weights.values())
        states: dict[int, int] = {}
        final_states = []
        for piece in weights:
            state = 0
            for byte in piece:
                state = states.setdefault(state << 8 | byte, len(states) + 1)
            final_states.append(state)
        self.transitions = np.array(list(states))
        self.piece_of_state = np.full(len(states) + 1, -1)
        self.piece_of_state[final_states] = np.arange(len(final_states))
        self.joins = np.zeros((256, 256), bool)
        for pair in {pair for piece in weights for pair in pairwise(piece)}:
            self.joins[pair] = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """Load the pieces of a SentencePiece model, weighted by their scores.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces,
        so they are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        pieces = [model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        return cls(dict(zip(pieces, np.exp(scores))))


class Lattice:
    """The segmentation lattice for a batch of words.

    If two adjacent bytes are never adjacent in a piece, every segmentation splits between them.
    These boundaries divide words into independent *fragments*, whose probabilities multiply. Very
    long words, such as a page of Chinese or an encoded image, can thus be processed in blocks.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        prefixed = pc.binary_join_element_wise(b" ", words, b"")
        self._data, self._offsets = flatten_bytes(
            pc.if_else(pc.equal(words, END_TOKEN), words, prefixed)
        )
        self._vocabulary = vocabulary

    def log_marginals(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's marginal probability over all segmentations."""
        totals = np.zeros(len(self._offsets) - 1)
        for word_indices, block in self._blocks():
            np.add.at(totals, word_indices, block.log_marginals(log_probs))
        return totals

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting words by ``word_counts``."""
        piece_counts = np.zeros(len(log_probs))
        for word_indices, block in self._blocks():
            piece_counts += block.expected_counts(log_probs, word_counts[word_indices])
        return piece_counts

    def _blocks(self) -> Iterator[tuple[np.ndarray, _LatticeBlock]]:
        """Yield blocks of complete fragments, with the word index of each fragment."""
        data = self._data
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._vocabulary.joins[data[:-1], data[1:]]
        is_boundary[self._offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        block_bounds = np.searchsorted(
            boundaries, [*range(0, len(data), BLOCK_BYTES), len(data)]
        )
        for first, last in pairwise(np.unique(block_bounds)):
            offsets = boundaries[first : last + 1]
            word_indices = np.searchsorted(self._offsets, offsets[:-1], "right") - 1
            yield word_indices, _LatticeBlock(
                self._vocabulary, data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )


class _LatticeBlock:
    """The lattice for a block of fragments, arranged for vectorised forward-backward passes.

    Each fragment has a node before every byte and one after the last. Each edge is a piece match.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        fragment_of_byte = np.repeat(np.arange(len(lengths)), lengths)
        starts, ends, pieces = _find_piece_matches(
            vocabulary, data, offsets[1:][fragment_of_byte]
        )

        depth = ends - offsets[fragment_of_byte[starts]]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        self._steps = np.cumsum(np.bincount(depth))
        self._fragments = fragment_of_byte[starts[order]]
        self._sources = starts[order] + self._fragments
        self._targets = ends[order] + self._fragments
        self._pieces = pieces[order]
        self._firsts = offsets[:-1] + np.arange(len(lengths))
        self._lasts = self._firsts + lengths
        self._nodes = len(data) + len(lengths)

    def log_marginals(self, log_probs: np.ndarray) -> np.ndarray:
        return self._forward(log_probs[self._pieces])[self._lasts]

    def expected_counts(
        self, log_probs: np.ndarray, fragment_counts: np.ndarray
    ) -> np.ndarray:
        weights = log_probs[self._pieces]
        log_alpha = self._forward(weights)
        log_beta = self._sweep(
            weights, self._lasts, self._targets, self._sources, self._steps[::-1]
        )
        log_joint = log_alpha[self._sources] + weights + log_beta[self._targets]
        posteriors = np.exp(log_joint - log_alpha[self._lasts][self._fragments])
        return np.bincount(
            self._pieces, posteriors * fragment_counts[self._fragments], len(log_probs)
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            weights, self._firsts, self._sources, self._targets, self._steps
        )

    def _sweep(
        self,
        weights: np.ndarray,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        step_offsets: np.ndarray,
    ) -> np.ndarray:
        """Return each node's log-sum-exp of path weights from the origin of its fragment."""
        totals = np.full(self._nodes, -np.inf)
        totals[origins] = 0.0
        for bounds in pairwise(step_offsets):
            edges = slice(*sorted(bounds))
            np.logaddexp.at(
                totals, targets[edges], totals[sources[edges]] + weights[edges]
            )
        return totals


def _find_piece_matches(
    vocabulary: Vocabulary, data: np.ndarray, fragment_ends: np.ndarray
) -> list[np.ndarray]:
    """Return each match's start, end and piece id, walking the trie from all offsets at once."""
    transitions = pd.Index(vocabulary.transitions)
    starts = np.arange(len(data))
    states = np.zeros(len(data), np.int64)
    matches = []
    for length in count(1):
        states = transitions.get_indexer(states << 8 | data[starts + length - 1]) + 1
        pieces = vocabulary.piece_of_state[states]
        matched = np.flatnonzero(pieces >= 0)
        matches.append((starts[matched], starts[matched] + length, pieces[matched]))
        active = np.flatnonzero(
            (states > 0) & (starts + length < fragment_ends[starts])
        )
        starts, states = starts[active], states[active]
        if not len(starts):
            return [np.concatenate(column) for column in zip(*matches)]
