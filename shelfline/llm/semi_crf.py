"""Semi-Markov conditional random field (Sarawagi and Cohen, 2004), vectorised across sequences.

A labelling splits a sequence into segments. Label 0 marks single-token background segments, and the
other labels mark entities of bounded length. Candidates are scored with segment-level features, and
dynamic programming over segment end positions selects boundaries and labels jointly.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from shelfline.llm.arrays import expand_ranges

FEATURE_BITS = 16
_LOG_ZERO = np.float32(-1e9)


@dataclass(frozen=True)
class Lattice:
    """Candidate segments for concatenated sequences, each preceded by one boundary token.

    ``edges`` and ``sizes`` hold each sequence's boundary index and token count. A candidate has a
    ``last`` token index, a ``length`` of at most ``max_length``, and a row of hashed ``features``.
    """

    edges: np.ndarray
    sizes: np.ndarray
    last: np.ndarray
    length: np.ndarray
    features: np.ndarray
    max_length: int

    @property
    def tokens(self) -> int:
        return self.edges[-1] + self.sizes[-1] + 1

    def steps(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each position's token indices and the possible ends of the previous segment."""
        steps = []
        for position in range(1, self.sizes.max() + 1):
            tokens = self.edges[self.sizes >= position] + position
            steps.append(
                (
                    tokens,
                    tokens[:, None] - np.arange(1, min(position, self.max_length) + 1),
                )
            )
        return steps


@dataclass(frozen=True)
class SemiMarkovCrf:
    """A CRF with ``weights`` per feature and entity label, and label-to-label ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(
        cls,
        batches: Sequence[tuple[Lattice, np.ndarray]],
        num_labels: int,
        epochs: int = 4,
    ) -> "SemiMarkovCrf":
        """Maximise conditional likelihood with AdaGrad.

        Each batch pairs a lattice with the gold label of every candidate (0 for non-entities).
        """
        shapes = (1 << FEATURE_BITS, num_labels - 1), (num_labels, num_labels)
        model = cls(*(np.zeros(shape, np.float32) for shape in shapes))
        accumulators = [np.ones(shape) for shape in shapes]
        training_batches = [
            (lattice, model.true_counts(lattice, gold_labels))
            for lattice, gold_labels in batches
        ]
        for lattice, true_counts in epochs * training_batches:
            grads = model.gradient(lattice, *true_counts)
            for param, accumulator, grad in zip(
                vars(model).values(), accumulators, grads, strict=True
            ):
                accumulator += grad**2
                param += 0.5 * grad / np.sqrt(accumulator)
        return model

    def decode(self, lattice: Lattice) -> Iterator[tuple[int, int, int]]:
        """Yield the first token, last token and label of each entity on the Viterbi path."""
        scores = self.scores(lattice)
        end_scores, entry_scores = self._forward(lattice, scores, np.max)
        boundaries = lattice.edges
        tokens = lattice.edges + lattice.sizes
        labels = np.zeros_like(tokens)
        while (is_active := tokens > boundaries).any():
            boundaries = boundaries[is_active]
            tokens = tokens[is_active]
            next_labels = labels[is_active]
            labels = (end_scores[tokens] + self.transitions.T[next_labels]).argmax(
                axis=1
            )
            prev_ends = np.maximum(
                tokens[:, None] - np.arange(1, lattice.max_length + 1), 0
            )
            lengths = (
                entry_scores[prev_ends, labels[:, None]] + scores[tokens, :, labels]
            ).argmax(1) + 1
            entities = np.column_stack([tokens - lengths + 1, tokens, labels])[
                labels > 0
            ]
            yield from map(tuple, entities.tolist())
            tokens = tokens - lengths

    def scores(self, lattice: Lattice) -> np.ndarray:
        """Return segment scores indexed by last token, length minus one, and label."""
        scores = np.full(
            (lattice.tokens, lattice.max_length, len(self.transitions)), _LOG_ZERO
        )
        scores[:, 0, 0] = 0
        scores[lattice.last, lattice.length - 1, 1:] = sum(
            self.weights.take(column, axis=0) for column in lattice.features.T
        )
        return scores

    def true_counts(
        self, lattice: Lattice, gold_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count each (candidate, label) pair and each transition in the gold labelling."""
        labels = np.zeros(lattice.tokens + 1, int)
        last = lattice.last[gold_labels > 0]
        labels[last] = gold_labels[gold_labels > 0]
        _, non_final_tokens = expand_ranges(
            last - lattice.length[gold_labels > 0] + 1, last
        )
        path = np.delete(labels, non_final_tokens)
        transitions = np.zeros_like(self.transitions)
        np.add.at(transitions, (path[:-1], path[1:]), 1)
        return gold_labels[:, None] == np.arange(1, len(transitions)), transitions

    def gradient(
        self, lattice: Lattice, true_segments: np.ndarray, true_transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return log-likelihood gradients (true - expected counts) for weights and transitions."""
        marginals, transitions = self.expected_counts(lattice, self.scores(lattice))
        residuals = true_segments - marginals[lattice.last, lattice.length - 1, 1:]
        features = lattice.features.ravel()
        num_templates = lattice.features.shape[1]
        weight_grads = [
            np.bincount(features, residual.repeat(num_templates), len(self.weights))
            for residual in residuals.T
        ]
        return np.column_stack(weight_grads), true_transitions - transitions

    def expected_counts(
        self, lattice: Lattice, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute segment marginals and expected transition counts with forward-backward."""
        end_scores, entry_scores = self._forward(lattice, scores, _log_sum_exp)
        marginals = np.zeros_like(scores)
        transitions = np.zeros_like(self.transitions)
        next_label_probs = np.zeros_like(entry_scores)
        next_label_probs[lattice.edges + lattice.sizes, 0] = 1
        for tokens, prev_ends in reversed(lattice.steps()):
            transition_probs = (
                _softmax(end_scores[tokens, :, None] + self.transitions)
                * next_label_probs[tokens, None]
            )
            segment_probs = _softmax(
                entry_scores[prev_ends] + scores[tokens, : prev_ends.shape[1]]
            )
            segment_probs *= transition_probs.sum(axis=2)[:, None]
            transitions += transition_probs.sum(axis=0)
            marginals[tokens, : prev_ends.shape[1]] = segment_probs
            next_label_probs[prev_ends] += segment_probs
        transitions[0] += next_label_probs[lattice.edges].sum(axis=0)
        return marginals, transitions

    def _forward(
        self, lattice: Lattice, scores: np.ndarray, reduce_fn: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, combining path scores with ``reduce_fn``.

        Returns, per token and label, the scores for ending a segment there and entering one next.
        """
        end_scores, entry_scores = np.zeros(
            (2, len(scores), len(self.transitions)), np.float32
        )
        entry_scores[lattice.edges] = self.transitions[0]
        for tokens, prev_ends in lattice.steps():
            end_scores[tokens] = reduce_fn(
                entry_scores[prev_ends] + scores[tokens, : prev_ends.shape[1]], axis=1
            )
            entry_scores[tokens] = reduce_fn(
                end_scores[tokens, :, None] + self.transitions, axis=1
            )
        return end_scores, entry_scores


def _log_sum_exp(scores: np.ndarray, axis: int) -> np.ndarray:
    max_score = scores.max(axis=axis, keepdims=True)
    return np.log(np.exp(scores - max_score).sum(axis=axis)) + max_score.squeeze(axis)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
