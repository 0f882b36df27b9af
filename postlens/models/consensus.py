"""Minimise half the squared L2 norm of the weights plus ``c`` times the total loss, in few distributed rounds.

This is consensus ADMM (Boyd et al., 2011) with dual coordinate ascent as the local solver (Zhang, Lee and Shin, 2012).
In each round, every block fits its own examples with a quadratic penalty (``rho``) on the distance between its local
weights and the consensus. The local weights are then averaged into the next consensus, and a Lagrange multiplier on
each weight is updated until the blocks agree.

Two things reduce the number of rounds. A term that occurs in only one block has no consensus constraint, so that block
solves for it locally. And each weight's ``rho`` scales with the curvature of the block's loss along that weight, so
common and rare terms converge at similar rates.

Each example has a dual variable in [0, 1]: the magnitude of the loss derivative at its margin. Models that differ only
in their held-out fold are trained together, as columns of the same arrays.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import inf
from typing import NamedTuple, Protocol

import numpy as np

from postlens.errors import TrainingError
from postlens.models.blocks import INTERCEPT, Block, PackedDataset
from postlens.models.linear import LinearModel
from postlens.models.rounds import (
    LearnerResult,
    BlockContext,
    BlockUpdate,
    build_trained_model,
)
from postlens.models.sparse import times
from postlens.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

NO_FOLD = -1
# Over-relaxation factor applied to local updates. Must be below 2.
_OVER_RELAXATION = 1.7
# The ADMM penalty as a fraction of the curvature. Correlated terms cause the curvature to be overestimated.
_ADMM_PENALTY_SCALE = 0.5
# Lower bound on the intercept's curvature per example, which keeps its step size finite.
_MIN_INTERCEPT_CURVATURE = 0.01


class Loss(Protocol):
    """A margin-based loss in terms of its dual variables. ``costs`` is ``c``, or 0 for a held-out example."""

    sweeps: int

    def start(self, block: Block, c: float) -> tuple[np.ndarray, float]:
        """Return the initial dual variables and intercept."""

    def curvatures(self, duals: np.ndarray, costs: np.ndarray) -> np.ndarray:
        """Return the curvature of each example's weighted loss."""

    def improved(
        self, duals: np.ndarray, margins: np.ndarray, lipschitz: np.ndarray
    ) -> np.ndarray:
        """Return the duals after one ascent step. ``lipschitz`` bounds a margin's increase per unit of its dual."""

    def gaps(self, duals: np.ndarray, margins: np.ndarray) -> np.ndarray:
        """Return each example's contribution to the duality gap, which is 0 if its dual is optimal for its margin."""


class RoundMetrics(NamedTuple):
    """Metrics for the consensus at the start of a round, with one entry per model.

    ``movement`` approximates the sum of squared score changes caused by the blocks' local updates, and ``size`` the
    sum of squared scores.
    """

    gap: np.ndarray
    movement: np.ndarray
    size: np.ndarray
    n_held: np.ndarray
    n_held_correct: np.ndarray

    @classmethod
    def of(cls, metrics: np.ndarray) -> RoundMetrics:
        """Unpack a flat array of metrics summed over all blocks."""
        return cls(*metrics.reshape(len(cls._fields), -1))


@dataclass(frozen=True)
class ConsensusLearner:
    """Consensus ADMM learner that trains one model per fold in ``held_out``. The intercept is not regularised.

    Training has converged when the relative change in scores over a round is at most ``tolerance`` and the examples'
    contribution to the duality gap is at most ``max_gap``. The loss weight starts at ``first_c`` and doubles each
    round up to ``c``. This warm-up keeps a weakly regularised model from diverging in the early rounds.
    """

    loss: Loss
    c: float
    tolerance: float
    max_rounds: int
    max_gap: float = inf
    first_c: float = inf
    held_out: tuple[int, ...] = (NO_FOLD,)

    @property
    def n_figures(self) -> int:
        """The length of a block's metrics array."""
        return len(RoundMetrics._fields) * len(self.held_out)

    def _c_in(self, round_index: int) -> float:
        return min(self.c, self.first_c * 2.0 ** min(round_index, 64))

    def has_converged(self, n_rounds: int, metrics: np.ndarray) -> bool:
        """Return whether the models, in aggregate, had converged before the last of ``n_rounds``."""
        gap, squared_change, squared_norm, *_ = map(np.sum, RoundMetrics.of(metrics))
        within_tolerance = (
            squared_change <= self.tolerance**2 * squared_norm and gap <= self.max_gap
        )
        return bool(
            within_tolerance and n_rounds > 1 and self._c_in(n_rounds - 2) == self.c
        )

    def is_done(self, n_rounds: int, metrics: np.ndarray) -> bool:
        """Return whether the models have converged, diverged or reached ``max_rounds``."""
        return (
            n_rounds >= self.max_rounds
            or self.has_converged(n_rounds, metrics)
            or not np.isfinite(metrics).all()
        )

    def weights(self, state: tuple) -> np.ndarray:
        """Return the consensus weights of the first model."""
        return state[1][:, 0]

    def step(
        self, block: Block, round_index: int, context: BlockContext | None
    ) -> BlockUpdate:
        """Run the local ADMM update, emitting the consensus numerator and ``rho`` for each shared weight."""
        c = self._c_in(round_index)
        shared = slice(block.n_shared)
        is_held_out = block.folds[:, None] == self.held_out
        costs = np.float32(c) * ~is_held_out
        duals, shared_weights, multipliers = (
            self._recall(block, context) if context else self._start(block, c)
        )

        implied_weights = _column_sums(block, costs * duals)
        consensus = np.concatenate([shared_weights, implied_weights[block.n_shared :]])
        margins = np.concatenate(
            [times(batch.by_example, consensus) for batch in block.batches]
        )
        is_correct = (margins > 0) | ((margins == 0) & (block.signs < 0)[:, None])
        gap = (costs * self.loss.gaps(duals, margins)).sum(axis=0, dtype=np.float64)

        rho = _admm_penalties(block, self.loss.curvatures(duals, costs), c)
        inv_rho = np.ones_like(consensus)
        inv_rho[shared] = 1 / rho
        delta = np.zeros_like(consensus)
        delta[shared] = (implied_weights[shared] - multipliers) * inv_rho[shared]
        self._sweep(block, duals, margins, costs, inv_rho, delta)

        numerators = (
            rho * (shared_weights + _OVER_RELAXATION * delta[shared]) + multipliers
        )
        squared_norms = (
            block.squares @ np.square(weights, dtype=np.float64)
            for weights in (delta, consensus)
        )
        metrics = np.concatenate(
            [
                gap,
                *squared_norms,
                is_held_out.sum(axis=0),
                (is_held_out & is_correct).sum(axis=0),
            ]
        )
        return BlockUpdate(
            (duals, consensus[:, :1], self.held_out),
            np.stack([numerators, rho], axis=1),
            metrics,
        )

    def reply(
        self, coordinates: np.ndarray, partial: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        """Return the next consensus, an L2-regularised weighted average, and the block's next Lagrange multipliers."""
        shared_weights = sums[:, 0] / (sums[:, 1] + (coordinates != INTERCEPT)[:, None])
        return np.stack(
            [shared_weights, partial[:, 0] - partial[:, 1] * shared_weights], axis=1
        )

    def _start(
        self, block: Block, c: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        duals, intercept = self.loss.start(block, c)
        shared_weights = np.zeros((block.n_shared, len(self.held_out)), np.float32)
        shared_weights[0] = intercept
        return (
            np.repeat(duals[:, None].astype(np.float32), len(self.held_out), axis=1),
            shared_weights,
            np.zeros_like(shared_weights),
        )

    def _recall(
        self, block: Block, context: BlockContext
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Restore the duals, consensus and multipliers, averaging over models when warm-starting from other folds."""
        duals, _, held_out = context.state
        shared_weights, multipliers = context.reply.swapaxes(0, 1)
        if held_out == self.held_out:
            return duals.copy(), shared_weights, multipliers
        duals = duals.mean(
            axis=1, keepdims=True, where=block.folds[:, None] != held_out
        )
        return (
            duals,
            shared_weights.mean(axis=1, keepdims=True),
            multipliers.mean(axis=1, keepdims=True),
        )

    def _sweep(
        self,
        block: Block,
        duals: np.ndarray,
        margins: np.ndarray,
        costs: np.ndarray,
        inv_rho: np.ndarray,
        delta: np.ndarray,
    ) -> None:
        """Run mini-batch dual ascent, updating ``duals`` and ``delta`` (local weights minus consensus) in place.

        Each weight's update is scaled by ``inv_rho``. Examples in a batch that share a term could all move its weight
        in the same direction, so the term's contribution to the Lipschitz bound is multiplied by the number of those
        examples (Fercoq and Richtarik, 2015).
        """
        scaled_inv_rho = np.empty_like(inv_rho)
        lipschitz_bounds = []
        for batch in block.batches:
            scaled_inv_rho[batch.columns] = (
                inv_rho.take(batch.columns, axis=0) * batch.crowding[:, None]
            )
            lipschitz_bounds.append(
                costs[batch.first : batch.end]
                * times(batch.by_example, scaled_inv_rho, squared=True)
            )
        for _ in range(self.loss.sweeps):
            for batch, lipschitz in zip(block.batches, lipschitz_bounds, strict=True):
                rows = slice(batch.first, batch.end)
                new_duals = self.loss.improved(
                    duals[rows],
                    margins[rows] + times(batch.by_example, delta),
                    lipschitz,
                )
                weight_updates = times(
                    batch.by_column, costs[rows] * (new_duals - duals[rows])
                )
                _scatter_add_rows(
                    delta,
                    batch.columns,
                    weight_updates * inv_rho.take(batch.columns, axis=0),
                )
                duals[rows] = new_duals


def get_converged_model(
    data: PackedDataset, learner: ConsensusLearner, result: LearnerResult
) -> LinearModel:
    """Return the first model of ``learner``, or raise ``TrainingError`` if training did not converge."""
    if not learner.has_converged(result.n_rounds, result.figures):
        raise TrainingError(
            f"the model did not converge within {result.n_rounds} iterations"
        )
    return build_trained_model(data, learner, result)


def _scatter_add_rows(
    totals: np.ndarray, rows: np.ndarray, updates: np.ndarray
) -> None:
    totals[rows] = totals.take(rows, axis=0) + updates


def _column_sums(
    block: Block, example_weights: np.ndarray, squared: bool = False
) -> np.ndarray:
    sums = np.zeros((len(block.coordinates), example_weights.shape[1]), np.float32)
    for batch in block.batches:
        _scatter_add_rows(
            sums,
            batch.columns,
            times(batch.by_column, example_weights[batch.first : batch.end], squared),
        )
    return sums


def _admm_penalties(block: Block, curvatures: np.ndarray, c: float) -> np.ndarray:
    """Return ``rho`` for each shared weight. The regulariser's curvature is split across the blocks."""
    base_curvature = block.portions[: block.n_shared, None].copy()
    base_curvature[0] = _MIN_INTERCEPT_CURVATURE * min(c, 1) * len(block.signs)
    return _ADMM_PENALTY_SCALE * (
        base_curvature + _column_sums(block, curvatures, squared=True)[: block.n_shared]
    )
