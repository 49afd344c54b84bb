"""A linear-chain conditional random field over words (Lafferty, McCallum and Pereira, 2001)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from probelake.llm.arrays import (
    HASH_MULTIPLIER,
    byte_lengths,
    sizes_to_offsets,
    concat_ranges,
)

FEATURE_BITS = 18

# N-grams and affixes are computed over UTF-8 bytes, so no per-script character tables are needed.
_NGRAM_SIZES = (1, 2, 3)
_AFFIX_SIZES = (1, 2, 3, 4, 6)

# Cap on a word's log-odds against a label, which prevents underflow in the forward-backward sums.
_MAX_LOG_ODDS = 30.0


@dataclass
class Features:
    """Hashed features for a batch of words: n-grams per byte, and all other features per word."""

    lengths: np.ndarray
    of_bytes: np.ndarray
    of_words: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of feature weights for each word and label."""
        byte_scores = sum(
            weights.take(feature_ids, axis=0) for feature_ids in self.of_bytes
        )
        word_scores = sum(
            weights.take(feature_ids, axis=0) for feature_ids in self.of_words
        )
        return word_scores + np.add.reduceat(
            byte_scores, sizes_to_offsets(self.lengths)[:-1]
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each feature and label, sum `values` over the words that have the feature."""
        feature_ids = np.concatenate([self.of_bytes.ravel(), self.of_words.ravel()])
        word_ids = np.arange(len(self.lengths))
        feature_word_ids = [word_ids.repeat(self.lengths)] * len(self.of_bytes) + [
            word_ids
        ] * len(self.of_words)
        feature_values = values.T.take(np.concatenate(feature_word_ids), axis=1)
        return np.stack(
            [
                np.bincount(feature_ids, row, 1 << FEATURE_BITS)
                for row in feature_values
            ],
            axis=1,
        )


@dataclass
class LinearChainCRF:
    """A CRF model: a lexicon of words and their usual labels, plus feature and transition weights."""

    lexicon: pa.Array
    lexicon_labels: pa.Array
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> Features:
        """Extract n-gram, affix and lexicon features. All words must be non-empty."""
        lengths = byte_lengths(words).astype(np.int64)
        offsets = sizes_to_offsets(lengths)
        buffer = "".join(words.to_numpy(zero_copy_only=False)).encode() + bytes(8)
        # Read a sliding 8-byte window at each offset as a uint64, zeroing bytes past the word's end.
        windows = np.ndarray(offsets[-1], "<u8", buffer, strides=1)
        remaining_bytes = np.repeat(offsets[1:], lengths) - np.arange(offsets[-1])
        windows = windows & _low_bytes_mask(np.arange(8)).take(
            remaining_bytes, mode="clip"
        )

        ngrams = [windows & _low_bytes_mask(size) for size in _NGRAM_SIZES]
        prefixes = [
            windows[offsets[:-1]] & _low_bytes_mask(size) for size in _AFFIX_SIZES
        ]
        suffixes = [
            windows[offsets[1:] - np.minimum(lengths, size)] for size in _AFFIX_SIZES
        ]
        lexicon_labels = self.lexicon_labels.take(
            pc.index_in(words, self.lexicon)
        ).fill_null(-1)
        templates = [
            *ngrams,
            *prefixes,
            *suffixes,
            (lexicon_labels.to_numpy() + 1).astype(np.uint64),
        ]
        feature_ids = [
            (
                (values | np.uint64(template_id << 56)) * HASH_MULTIPLIER
                >> 64 - FEATURE_BITS
            ).view(np.int64)
            for template_id, values in enumerate(templates)
        ]
        return Features(
            lengths,
            np.stack(feature_ids[: len(ngrams)]),
            np.stack(feature_ids[len(ngrams) :]),
        )

    def label(
        self, words: pa.Array, word_ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return per-position label probabilities for sequences encoded as indices into `words`."""
        potentials = _potentials(self.features(words).scores(self.weights))
        return Lattice(
            potentials.take(word_ids, axis=0), self.transitions, lengths
        ).marginals()

    def gradient(
        self, words: pa.Array, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-likelihood gradients with respect to the weights and the transitions."""
        features = self.features(words)
        potentials = _potentials(features.scores(self.weights))
        lattice = Lattice(potentials, self.transitions, lengths)
        one_hot = np.eye(len(self.transitions), dtype=np.float32)[labels]
        next_positions = concat_ranges(sizes_to_offsets(lengths)[:-1] + 1, lengths - 1)
        observed = one_hot[next_positions - 1].T @ one_hot[next_positions]
        return (
            features.sums(one_hot - lattice.marginals()),
            observed - lattice.expected_transitions(),
        )


class Lattice:
    """Forward-backward sums for a batch of sequences with concatenated potentials.

    Potentials are reordered by time step, longest sequence first, so that one matrix product
    advances all sequences that are still active.
    """

    def __init__(
        self, potentials: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
    ):
        self._running = batch_sizes = len(lengths) - np.bincount(lengths).cumsum()[:-1]
        self._steps = step_offsets = sizes_to_offsets(batch_sizes)
        starts = sizes_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
        self._positions = starts[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
        self._positions += np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        self._moves = exp_transitions = np.exp(transitions - transitions.max()).astype(
            potentials.dtype
        )
        self._ones = ones = np.ones_like(exp_transitions)
        self._evidence = emissions = potentials.take(self._positions, axis=0)
        self._forward, self._backward = forward, backward = (
            emissions.copy(),
            np.ones_like(emissions),
        )

        # For each step after the first: the previous step's start, and this step's start and stop.
        spans = step_offsets[:-2], step_offsets[1:-1], step_offsets[2:]
        for prev_start, start, stop in zip(*(bounds.data for bounds in spans)):
            alpha = (
                forward[prev_start : prev_start + stop - start].dot(exp_transitions)
                * emissions[start:stop]
            )
            np.divide(alpha, alpha.dot(ones), out=forward[start:stop])
        for prev_start, start, stop in zip(
            *(reversed(bounds.data) for bounds in spans)
        ):
            beta = (emissions[start:stop] * backward[start:stop]).dot(exp_transitions.T)
            np.divide(
                beta,
                beta.dot(ones),
                out=backward[prev_start : prev_start + stop - start],
            )

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position, in input order."""
        marginals = np.empty_like(self._forward)
        marginals[self._positions] = self._forward * self._backward
        marginals /= marginals.dot(self._ones)
        return marginals

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        next_positions = slice(self._running[:1].sum(), None)
        left = self._forward.take(
            concat_ranges(self._steps[:-2], self._running[1:]), axis=0
        )
        right = self._evidence[next_positions] * self._backward[next_positions]
        right /= (left.dot(self._moves) * right).dot(self._ones)
        return left.T.dot(right) * self._moves


def _low_bytes_mask(num_bytes: int | np.ndarray) -> np.ndarray:
    return ((np.int64(1) << 8 * num_bytes) - 1).astype(np.uint64)


def _potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), -_MAX_LOG_ODDS)
    )
