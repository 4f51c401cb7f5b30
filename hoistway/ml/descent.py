"""Batched L-BFGS that solves many convex problems with one shared data pass per iteration."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

log = logging.getLogger(__name__)

# To limit memory use, the history is stored as float32 and is shorter for larger problems.
_MAX_HISTORY_SIZE = 30
_MIN_HISTORY_SIZE = 3
_HISTORY_BYTES = 512 << 20

_SUFFICIENT_DECREASE = 1e-4
_ROUNDING_TOLERANCE = 1e-7
_PATIENCE = 20

# Takes one point per problem and a mask of active problems; returns losses and gradients.
Objective = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def minimize_batched(
    objective: Objective, x0: np.ndarray, max_iterations: int, tolerance: float
) -> np.ndarray:
    """Minimise one problem per row of `x0` using L-BFGS (Liu and Nocedal, 1989).

    Problems should be preconditioned to a curvature near 1, so that half the squared gradient norm
    estimates the optimality gap. A problem stops when that gap is within the relative `tolerance`,
    or when improvement stays within rounding error for `_PATIENCE` iterations. Each iteration
    evaluates the objective exactly once: a failed step is rejected and the step size is halved.
    """
    active = np.ones(len(x0), dtype=bool)
    point, step_size = x0, np.ones(len(x0))
    loss, gradient = objective(point, active)
    history_capacity = _HISTORY_BYTES // max(x0.nbytes, 1)
    history = deque(
        maxlen=max(_MIN_HISTORY_SIZE, min(_MAX_HISTORY_SIZE, history_capacity))
    )
    recent_losses = deque([np.inf] * _PATIENCE, maxlen=_PATIENCE)
    for iteration in range(max_iterations):
        active &= _dot(gradient, gradient) / 2 > tolerance * np.maximum(loss, 1)
        active &= recent_losses[0] - loss > _ROUNDING_TOLERANCE * loss
        recent_losses.append(loss)
        log.debug(
            "Iteration %d: %d of %d fits running", iteration, active.sum(), len(active)
        )
        if not active.any():
            break
        step = _search_direction(gradient, history) * (step_size * active)[:, None]
        new_loss, new_gradient = objective(point + step, active)
        gradient_delta = (new_gradient - gradient) * active[:, None]
        history.append(
            tuple(map(np.float32, (step, gradient_delta, _dot(step, gradient_delta))))
        )
        armijo_bound = loss + _SUFFICIENT_DECREASE * _dot(gradient, step)
        accepted = active & (new_loss <= armijo_bound + _ROUNDING_TOLERANCE * loss)
        point = np.where(accepted[:, None], point + step, point)
        gradient = np.where(accepted[:, None], new_gradient, gradient)
        loss = np.where(accepted, new_loss, loss)
        step_size = np.where(accepted, 1.0, step_size / 2)
    else:
        log.info("Some fits used all %d iterations", max_iterations)
    return point


def _search_direction(gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    """Compute the quasi-Newton search direction with the L-BFGS two-loop recursion."""
    direction = -gradient.astype(np.float32)
    alphas = []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(_safe_divide(_dot(step, direction), curvature))
        direction -= alphas[-1] * gradient_delta
    if history:
        _, gradient_delta, curvature = history[-1]
        gamma = _safe_divide(curvature, _dot(gradient_delta, gradient_delta))
        direction *= np.where(gamma > 0, gamma, 1)
    for step, gradient_delta, curvature in history:
        direction += (
            alphas.pop() - _safe_divide(_dot(gradient_delta, direction), curvature)
        ) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("pi,pi->p", left, right)


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return np.divide(dividend, divisor, out=np.zeros_like(dividend), where=divisor > 0)[
        :, None
    ]
