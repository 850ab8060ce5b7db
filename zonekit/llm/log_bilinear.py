"""A task-local log-bilinear language model trained with noise-contrastive estimation (NCE).

The model follows Mnih and Teh, "A Fast and Simple Algorithm for Training Neural Probabilistic
Language Models" (2012). The embeddings of the preceding units are multiplied by position-specific
matrices and summed into a predicted vector. A unit's probability is proportional to its prior times
the exponential of the dot product of that vector and the unit's output embedding. The prior is also
the noise distribution.

A large vocabulary is factored into classes, as in Baltescu and Blunsom, "Pragmatic Neural Language
Modelling in Machine Translation" (2015), recursively if there are many classes. This forms a
hierarchical softmax: the model predicts a class at each level, and then a unit. Each level is
trained against its own noise samples and normalised exactly, at a cost logarithmic in the
vocabulary size.
"""

import math
from collections.abc import Iterator
from copy import copy
from itertools import pairwise
from typing import Self

import numpy as np

from zonekit.llm.arrays import offsets, positions, row_indices

_STEP_TOKENS = 2_048
# Tokens in a group share noise samples, so they can be scored with one matrix multiplication.
_GROUP_TOKENS = 64
_SCORES_PER_BATCH = 1 << 17
# Average number of candidate targets per token at each level.
_BRANCHING_FACTOR = 48
_MAX_FLAT_TARGETS = 128
_TOKENS_PER_BATCH = 1 << 14
_NO_TARGET = -1
# Adagrad's initial sum of squared gradients. Keeps the update small for a unit seen only once.
_ADAGRAD_INITIAL_ACCUMULATOR = 1.0


class _HierarchyLevel:
    """One softmax level. Its classes are contiguous ranges of targets, starting at ``first``."""

    def __init__(self, first: int, prior: np.ndarray):
        sizes = _class_sizes(prior)
        self.first = first
        self.end = first + len(prior)
        self.bounds = offsets(sizes)
        self.class_of = row_indices(sizes).astype(np.min_scalar_type(len(sizes)))
        self.class_prior = np.add.reduceat(prior, self.bounds[:-1])
        self.shares = (prior / self.class_prior[self.class_of]).astype(np.float32)
        self._prior_before = np.append(0, prior.cumsum())

    def noise(
        self, classes: np.ndarray, n_samples: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample ``n_samples`` noise targets from each given class, weighted by their prior."""
        starts = self.bounds[:-1][classes, None]
        ends = self.bounds[1:][classes, None]
        cdf_offsets = (
            rng.random((len(classes), n_samples)) * self.class_prior[classes, None]
        )
        sampled = np.searchsorted(
            self._prior_before, self._prior_before[starts] + cdf_offsets, "right"
        )
        return self.first + np.minimum(sampled, ends) - 1


class LogBilinear:
    """Log-bilinear model. All parameters are rows of ``weights``, so replicas are easy to average.

    A *target* is anything with an output embedding: a unit, or a class of targets from the level
    below. Units should ideally be ordered by descending frequency.
    """

    def __init__(self, prior: np.ndarray, context: int, weights: np.ndarray):
        self.prior = prior
        self.context = context
        self.weights = weights
        self.levels = _build_levels(prior)

    @classmethod
    def untrained(
        cls, prior: np.ndarray, context: int, dimensions: int, seed: int
    ) -> Self:
        """Create an untrained model that predicts the prior for every unit."""
        shape = (
            len(prior) + 1 + _build_levels(prior)[-1].end + context * dimensions,
            dimensions,
        )
        weights = np.random.default_rng(seed).standard_normal(shape, np.float32)
        weights *= dimensions**-0.5
        model = cls(prior, context, weights)
        model._parts(model.weights)[1][:] = 0
        return model

    def astype(self, dtype: type) -> Self:
        """Return a copy of the model with its own weights, cast to ``dtype``."""
        clone = copy(self)
        clone.weights = self.weights.astype(dtype)
        return clone

    def contexts(self, units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's preceding units, nearest first, padded with a start-of-text unit."""
        contexts = np.empty((len(units), self.context), np.uint32)
        starts = offsets(lengths)[:-1][lengths > 0]
        prev_column = units
        for column in contexts.T:
            column[1:] = prev_column[:-1]
            column[starts] = len(self.prior)
            prev_column = column
        return contexts

    def log_lifts(self, contexts: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Return the natural log of the ratio of each unit's normalised probability to its prior."""
        order = np.argsort(self.levels[0].class_of[units], kind="stable")
        lifts = np.zeros(len(units))
        for batch in _batch_slices(0, len(units), _TOKENS_PER_BATCH):
            token_idx = order[batch]
            targets = units[token_idx]
            predicted = self._predict(contexts.take(token_idx, axis=0))[1]
            for level in self.levels:
                lifts[token_idx] += self._choice_lifts(level, predicted, targets)
                targets = level.class_of[targets]
        return lifts

    def gradient(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise: np.ndarray,
        classes: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the sparse gradient of the NCE log-likelihood.

        Returns the affected row indices of ``weights`` and their gradients. Tokens are split into
        equal-sized groups, one per row of ``noise``; tokens without a target are padding.
        ``classes`` holds additional true targets shared by each group, and the noise samples are
        divided equally among the levels.
        """
        inputs, outputs, matrices = self._parts(self.weights)
        shared_targets = noise if classes is None else np.hstack([classes, noise])
        depth = shared_targets.shape[1] - noise.shape[1]
        context_vectors, predicted = self._predict(contexts)
        padding_idx = np.flatnonzero(targets == _NO_TARGET)
        predicted[padding_idx] = 0
        grouped = predicted.reshape(len(noise), -1, predicted.shape[1])
        true_vectors = outputs.take(targets, axis=0)
        shared_vectors = outputs.take(shared_targets, axis=0)
        n_samples = noise.shape[1] // (depth + 1)
        true_scores = np.einsum("ij,ij->i", predicted, true_vectors)
        grad_true = 1 + _nce_noise_gradient(true_scores, n_samples)[:, None]
        grad_shared = _nce_noise_gradient(
            grouped @ shared_vectors.transpose(0, 2, 1), n_samples
        )
        grad_shared[:, :, :depth] += 1
        grad_predicted = (grad_shared @ shared_vectors).reshape(predicted.shape)
        grad_predicted += np.multiply(grad_true, true_vectors, out=true_vectors)
        grad_predicted[:, -1] = grad_predicted[padding_idx] = 0

        used_rows = np.concatenate(
            [contexts.ravel(), len(inputs) + np.append(targets, shared_targets)]
        )
        rows, inverse = _unique_with_inverse(used_rows)
        rows = np.append(rows, len(inputs) + len(outputs) + np.arange(len(matrices)))
        context_idx, true_idx, shared_idx = np.split(
            inverse, np.cumsum([contexts.size, len(targets)])
        )
        grads = np.zeros((len(rows), inputs.shape[1]), inputs.dtype)
        _scatter_add_rows(
            grads, context_idx, grad_predicted.reshape(grouped.shape) @ matrices.T
        )
        _scatter_add_rows(grads, true_idx, grad_true * predicted)
        _scatter_add_rows(grads, shared_idx, grad_shared.transpose(0, 2, 1) @ grouped)
        grads[-len(matrices) :] = context_vectors.T @ grad_predicted
        return rows, grads

    def _choice_lifts(
        self, level: _HierarchyLevel, predicted: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute one level's contribution to the log lifts. Expects tokens sorted by class."""
        outputs = self._parts(self.weights)[1][level.first :]
        classes = level.class_of[targets]
        lifts = np.einsum("ij,ij->i", predicted, outputs.take(targets, axis=0))
        boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(targets)]):
            class_id = int(classes[start])
            members = slice(level.bounds[class_id], level.bounds[class_id + 1])
            vectors = outputs[members]
            prior = level.shares[members]
            for batch in _batch_slices(
                start, end, -(-_SCORES_PER_BATCH // len(vectors))
            ):
                lifts[batch] -= _log_mean_exp(vectors @ predicted[batch].T, prior)
        return lifts

    def _parts(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the input embeddings, output embeddings and stacked position matrices."""
        start = len(self.prior) + 1
        end = len(weights) - self.context * weights.shape[1]
        return weights[:start], weights[start:end], weights[end:]

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs, _, matrices = self._parts(self.weights)
        context_vectors = inputs.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = context_vectors @ np.asfortranarray(matrices)
        # Fix the last component at 1 so the last column of the output embeddings acts as the bias.
        predicted[:, -1] = 1
        return context_vectors, predicted


class Trainer:
    """Trains its own copy of a model with row-wise Adagrad.

    Updates are sparse: a step only touches the rows it uses. Tokens in a group belong to the same
    class, so they share every prediction but the last, and each token is processed once regardless
    of the number of levels.
    """

    def __init__(
        self,
        model: LogBilinear,
        learning_rate: float,
        noise_samples: int,
        seed: list[int],
    ):
        self.model = model.astype(np.float32)
        self._rate = np.float32(learning_rate)
        self._noise_samples = noise_samples
        self._squares = np.full(
            len(model.weights), _ADAGRAD_INITIAL_ACCUMULATOR, np.float32
        )
        self._random = np.random.default_rng(seed)

    def learn(self, units: np.ndarray, lengths: np.ndarray) -> None:
        """Run one training pass over the tokens of the given texts, in random order."""
        contexts = self.model.contexts(units, lengths)
        order, starts, ends = self._groups(units)
        noise, classes = self._choices(units[order[starts]])
        for batch in _batch_slices(0, len(starts), _STEP_TOKENS // _GROUP_TOKENS):
            indices = starts[batch, None] + np.arange(_GROUP_TOKENS)
            last_idx = ends[batch, None] - 1
            token_idx = order[np.minimum(indices, last_idx).ravel()]
            targets = units[token_idx].astype(np.int64)
            targets[(indices > last_idx).ravel()] = _NO_TARGET
            batch_contexts = contexts.take(token_idx, axis=0)
            self._climb(
                *self.model.gradient(
                    batch_contexts, targets, noise[batch], classes[batch]
                )
            )

    def _groups(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token indices shuffled within classes, and each group's start and class end."""
        order = self._random.permutation(len(units))
        classes = self.model.levels[0].class_of[units]
        order = order[np.argsort(classes[order], kind="stable")]
        counts = np.bincount(classes)
        bounds = offsets(counts)
        n_groups = -(-counts // _GROUP_TOKENS)
        group_order = self._random.permutation(n_groups.sum())
        group_classes = row_indices(n_groups)[group_order]
        return (
            order,
            bounds[group_classes] + positions(n_groups)[group_order] * _GROUP_TOKENS,
            bounds[group_classes + 1],
        )

    def _choices(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit's noise samples for all levels, and its ancestor classes."""
        noise, level_targets = [], []
        for level in self.model.levels:
            level_targets.append(level.first + targets.astype(np.int64))
            targets = level.class_of[targets]
            noise.append(level.noise(targets, self._noise_samples, self._random))
        return np.hstack(noise), np.stack(level_targets, axis=1)[:, 1:]

    def _climb(self, rows: np.ndarray, grads: np.ndarray) -> None:
        sum_squares = (
            self._squares[rows] + np.einsum("ij,ij->i", grads, grads) / grads.shape[1]
        )
        self._squares[rows] = sum_squares
        grads *= (self._rate / np.sqrt(sum_squares))[:, None]
        grads += self.model.weights.take(rows, axis=0)
        self.model.weights[rows] = grads


def _build_levels(prior: np.ndarray) -> list[_HierarchyLevel]:
    """Build the hierarchy bottom-up, from the unit level to a root level with a single class."""
    levels = [_HierarchyLevel(0, prior)]
    while len(levels[-1].class_prior) > 1:
        levels.append(_HierarchyLevel(levels[-1].end, levels[-1].class_prior))
    return levels


def _class_sizes(prior: np.ndarray) -> np.ndarray:
    """Size contiguous classes by equal sqrt(prior) mass, which minimizes the scores per token."""
    if len(prior) <= _MAX_FLAT_TARGETS:
        return np.array([len(prior)])
    sqrt_prior = np.sqrt(prior)
    classes = (sqrt_prior.cumsum() - sqrt_prior) // (
        _BRANCHING_FACTOR / sqrt_prior.sum()
    )
    # The last unit may represent all rare words, making it too frequent for the largest class.
    classes[-1] += 1
    return np.unique(classes, return_counts=True)[1]


def _batch_slices(start: int, end: int, size: int) -> Iterator[slice]:
    return (
        slice(offset, min(offset + size, end)) for offset in range(start, end, size)
    )


def _log_mean_exp(scores: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Compute the prior-weighted log-mean-exp of each column. Overwrites ``scores``."""
    max_scores = scores.max(axis=0)
    scores -= max_scores
    return np.log(prior @ np.exp(scores, out=scores)) + max_scores


def _nce_noise_gradient(scores: np.ndarray, noise_samples: int) -> np.ndarray:
    """Return the negated probability that a target is data, not noise. Overwrites ``scores``."""
    scores -= math.log(noise_samples)
    scores *= 0.5
    np.tanh(scores, out=scores)
    scores += 1
    scores *= -0.5
    return scores


def _unique_with_inverse(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``np.unique(return_inverse=True)``, but sorts packed keys to avoid a slower argsort."""
    keys = np.sort(rows.astype(np.int64) << 32 | np.arange(len(rows)))
    sorted_rows = keys >> 32
    inverse = np.empty(len(rows), np.intp)
    is_first = np.append(True, sorted_rows[1:] != sorted_rows[:-1])
    inverse[keys & 0xFFFFFFFF] = is_first.cumsum() - 1
    return sorted_rows[is_first], inverse


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    if table.shape[1] % 2 == 0:
        # View the arrays as complex numbers to add two elements at a time.
        complex_dtype = np.result_type(table, np.complex64)
        table = table.view(complex_dtype)
        values = values.view(complex_dtype)
    flat_idx = rows.reshape(-1, 1) * table.shape[1] + np.arange(table.shape[1])
    np.add.at(table.reshape(-1), flat_idx.ravel(), values.ravel())
