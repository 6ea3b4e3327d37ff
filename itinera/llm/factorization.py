"""A second-order factorization machine (Rendle, 2010) over a fixed number of hash slots, with single-process training.

Each slot has a linear weight and a short latent vector, and each pair of slots in an example contributes the dot
product of their vectors. No slot is pruned. Instead, updates are scaled per slot: weights by the slot's log odds (Wang
and Manning, 2012), and vectors by its frequency, since a pair is much rarer than either of its members.

Gradient descent from a random initialisation misses slots that matter only through interactions, so the vectors are
initialised from the leading eigenvectors of the residual-weighted co-occurrence matrix (Blondel et al., 2015).
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from copy import deepcopy
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

HASH_SLOTS = 2**20

# Per-slot log odds are smoothed with this many base-rate examples. The minimum scale keeps neutral slots trainable.
PRIOR_EXAMPLES = 10
MIN_SCALE = 0.2

WEIGHT_RATE = 1.0
FACTOR_RATE = 0.1
WEIGHT_PENALTY = 0.3
POWER_STEPS = 20
STRENGTHS = [4.0**power for power in range(-10, 3)]

# Slots in more than this fraction of examples co-occur with everything and would dominate the other interactions.
COMMON_SHARE = 0.1

# Every VALIDATE_EVERY-th batch is held out. Training stops after PATIENCE epochs without a MIN_GAIN drop in their loss.
VALIDATE_EVERY, MIN_GAIN, PATIENCE = 5, 0.002, 3


class Features(NamedTuple):
    """A sparse feature matrix with one row per example, storing its non-zero entries in row-major order."""

    lengths: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.lengths))
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            entries, (self.lengths.cumsum() - self.lengths)[non_empty], dtype=float
        )
        return sums

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        return np.repeat(row_values.astype(self.values.dtype), self.lengths)

    def pair_sums(self, factor: np.ndarray) -> np.ndarray:
        """Sum each row's pairwise interactions in linear time, as (square of the sum - sum of squares) / 2."""
        terms = factor.take(self.slots) * self.values
        return (self.row_sums(terms) ** 2 - self.row_sums(terms**2)) / 2

    def pair_slopes(self, factor: np.ndarray) -> np.ndarray:
        """Return, for each entry, the gradient of its row's `pair_sums` with respect to its slot's factor value."""
        terms = factor.take(self.slots) * self.values
        return self.values * (self.spread(self.row_sums(terms)) - terms)


class Batch(NamedTuple):
    x: Features
    labels: np.ndarray


@dataclass
class Machine:
    """A factorization machine with a global bias, plus one weight and one column of `factors` per slot."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def of_bias(cls, bias: float) -> "Machine":
        return cls(
            bias,
            np.zeros(HASH_SLOTS, np.float32),
            np.zeros((0, HASH_SLOTS), np.float32),
        )

    def logits(self, x: Features) -> np.ndarray:
        return (
            self.bias
            + x.row_sums(self.weights.take(x.slots) * x.values)
            + sum(map(x.pair_sums, self.factors))
        )

    def scores(self, x: Features) -> np.ndarray:
        return (1 + np.tanh(self.logits(x) / 2)) / 2

    def slopes(self, batch: Batch) -> tuple[float, list[np.ndarray]]:
        """Return the gradients of the summed log loss for the bias and, per entry, for the weights and each factor."""
        errors = self.scores(batch.x) - batch.labels
        entry_errors = batch.x.spread(errors)
        return errors.sum(), [
            entry_errors * batch.x.values,
            *(entry_errors * batch.x.pair_slopes(f) for f in self.factors),
        ]


def fit_factorization_machine(
    batches: Sequence[Batch], max_factors: int, seed: int
) -> Machine:
    """Select the number of epochs and factors (up to `max_factors`) on a validation split, then refit on all data."""
    holdout = batches[::VALIDATE_EVERY]
    tuning_trainer = _Trainer(
        [batch for n, batch in enumerate(batches) if n % VALIDATE_EVERY] or holdout,
        seed,
    )
    linear_epochs = tuning_trainer.descend_until_settled(holdout)
    for _ in range(max_factors):
        if not tuning_trainer.start_factor(holdout):
            break
    initial_factors = tuning_trainer.machine.factors.copy()
    joint_epochs = tuning_trainer.descend_until_settled(holdout)

    final_trainer = _Trainer(batches, seed)
    final_trainer.descend(linear_epochs)
    final_trainer.machine.factors = initial_factors
    final_trainer.descend(joint_epochs)
    return final_trainer.machine


class _Trainer:
    def __init__(self, batches: Sequence[Batch], seed: int):
        self._batches = batches
        self._random = np.random.default_rng(seed)
        slot_counts, positive_counts, sum_squares = np.zeros(
            (3, HASH_SLOTS), np.float32
        )
        for x, labels in batches:
            np.add.at(slot_counts, x.slots, np.ones_like(x.values))
            np.add.at(positive_counts, x.slots, x.spread(labels))
            np.add.at(sum_squares, x.slots, x.values**2)
        n_examples = sum(len(batch.labels) for batch in batches)
        base_rate = float(sum(batch.labels.sum() for batch in batches) + 0.5) / (
            n_examples + 1
        )
        slot_rates = (positive_counts + PRIOR_EXAMPLES * base_rate) / (
            slot_counts + PRIOR_EXAMPLES
        )
        self.machine = Machine.of_bias(math.log(base_rate / (1 - base_rate)))
        self._weight_scales = np.maximum(
            np.abs(np.log(slot_rates / (1 - slot_rates)) - self.machine.bias), MIN_SCALE
        )
        self._weight_scales *= slot_counts > 1
        # Expected co-occurrence count of two independent slots that each have this frequency.
        cooccurrences = slot_counts**2 / n_examples
        self._factor_scales = (
            cooccurrences
            / (cooccurrences + 4)
            / np.sqrt(np.maximum(sum_squares, 1e-9) / n_examples)
        )
        self._factor_scales /= 1 + slot_counts / (COMMON_SHARE * n_examples)
        self._histories = defaultdict(lambda: np.ones(HASH_SLOTS, np.float32))
        self._bias_history = 1.0

    def descend(self, epochs: int) -> None:
        """Run AdaGrad on the log loss, with per-slot scaling and an L1 penalty on the weights."""
        model = self.machine
        grad_sums = np.zeros(HASH_SLOTS, np.float32)
        param_groups = [(model.weights, self._weight_scales, WEIGHT_RATE)]
        param_groups += [
            (factor, self._factor_scales, FACTOR_RATE) for factor in model.factors
        ]
        for _ in range(epochs):
            for batch in (
                self._batches[n] for n in self._random.permutation(len(self._batches))
            ):
                bias_grad, grads_by_group = model.slopes(batch)
                self._bias_history += bias_grad**2
                model.bias -= bias_grad / math.sqrt(self._bias_history)
                for group, ((params, scales, rate), entry_grads) in enumerate(
                    zip(param_groups, grads_by_group)
                ):
                    np.add.at(grad_sums, batch.x.slots, entry_grads)
                    slots = np.flatnonzero(grad_sums != 0)
                    accumulator = self._histories[group]
                    scale = scales[slots]
                    grads, grad_sums[slots] = grad_sums[slots] * scale, 0
                    accumulator[slots] = sum_squares = accumulator[slots] + grads**2
                    params[slots] -= rate * scale * grads / np.sqrt(sum_squares)
            l1_thresholds = (
                WEIGHT_PENALTY
                * WEIGHT_RATE
                * self._weight_scales
                / np.sqrt(self._histories[0])
            )
            model.weights -= model.weights.clip(-l1_thresholds, l1_thresholds)

    def descend_until_settled(self, holdout: Sequence[Batch]) -> int:
        """Train with early stopping on `holdout`, restore the best model, and return its epoch count."""
        best_model = deepcopy(self.machine)
        best_loss = self._loss_to_beat(holdout)
        best_epoch = 0
        epoch = 0
        # Also stop once even zero loss would not count as an improvement, since no later epoch could be selected.
        while epoch < best_epoch + PATIENCE and _is_improvement(0, best_loss):
            self.descend(1)
            epoch += 1
            if _is_improvement(
                loss := _loss(self._logits(holdout), holdout), best_loss
            ):
                best_model = deepcopy(self.machine)
                best_loss = loss
                best_epoch = epoch
        self.machine = best_model
        return best_epoch

    def start_factor(self, holdout: Sequence[Batch]) -> bool:
        """Add the steepest-descent factor, tune its strength on `holdout`, and return whether it improves the loss."""
        residuals = [labels - self.machine.scores(x) for x, labels in self._batches]

        def matvec(vector: np.ndarray) -> np.ndarray:
            product = np.zeros(HASH_SLOTS, np.float32)
            factor = vector * self._factor_scales
            for (x, _), residual in zip(self._batches, residuals):
                np.add.at(product, x.slots, x.spread(residual) * x.pair_slopes(factor))
            return product * self._factor_scales

        vector = self._random.standard_normal(HASH_SLOTS, np.float32)
        for _ in range(POWER_STEPS):
            previous, vector = vector, matvec(vector)
            vector /= np.linalg.norm(vector) or 1
        # Eigenvalues come in pairs of opposite sign; summing two consecutive iterates cancels the negative component.
        factor = (
            (previous + vector)
            * self._factor_scales
            / (np.linalg.norm(previous + vector) or 1)
        )
        logits = self._logits(holdout)
        interactions = np.concatenate([x.pair_sums(factor) for x, _ in holdout])
        strength = min(
            STRENGTHS,
            key=lambda strength: _loss(logits + strength * interactions, holdout),
        )
        improved = _is_improvement(
            _loss(logits + strength * interactions, holdout),
            self._loss_to_beat(holdout),
        )
        factor *= math.sqrt(strength if improved else STRENGTHS[0])
        self.machine.factors = np.vstack([self.machine.factors, factor])
        return improved

    def _loss_to_beat(self, holdout: Sequence[Batch]) -> float:
        """Return the baseline loss achievable just by scaling up the logits.

        Interactions must beat this baseline, because their spurious effects grow with text length.
        """
        logits = self._logits(holdout)
        return min(_loss(logits * 2**exponent, holdout) for exponent in range(4))

    def _logits(self, batches: Sequence[Batch]) -> np.ndarray:
        return np.concatenate([self.machine.logits(batch.x) for batch in batches])


def _is_improvement(loss: float, baseline_loss: float) -> bool:
    return loss < baseline_loss - MIN_GAIN


def _loss(logits: np.ndarray, batches: Sequence[Batch]) -> float:
    return float(
        np.mean(
            np.logaddexp(0, logits)
            - logits * np.concatenate([batch.labels for batch in batches])
        )
    )
