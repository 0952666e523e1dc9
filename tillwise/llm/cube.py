"""The cube method of balanced sampling (Deville and Tillé, 2004), for one block of documents.

Inclusion probabilities follow a random walk along directions that preserve the expected document
and token counts. Each step has the maximum feasible length, so it fixes at least one probability at
0 or 1. The sign of the step is sampled so that every probability is unchanged in expectation.
"""

from itertools import product

import numpy as np

_ROUNDING_TOLERANCE = 1e-9


def find_fractional_indices(probs: np.ndarray) -> np.ndarray:
    """Return the indices of the probabilities that are strictly between 0 and 1."""
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_in_triples(
    probs: np.ndarray, sizes: np.ndarray, max_undecided: int, rng
) -> None:
    """Run the flight phase in place, vectorized over triples of documents.

    Stops when at most ``max_undecided`` (which must be at least 2) documents remain undecided.
    """
    while len(undecided := find_fractional_indices(probs)) > max_undecided:
        triples = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
        directions = np.cross(np.ones(3), sizes[triples])
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _random_walk_step(probs[triples], directions, rng)


def run_flight_largest_first(probs: np.ndarray, sizes: np.ndarray, rng) -> None:
    """Run the flight phase in place until at most two documents remain undecided.

    Each step balances the largest undecided document against the others. This leaves small
    documents for the landing phase, which keeps its rounding error small.
    """
    while len(undecided := find_fractional_indices(probs)) > 2:
        undecided = undecided[np.argsort(sizes[undecided], kind="stable")]
        others, largest = undecided[:-1], undecided[-1]
        direction = np.zeros(len(undecided))
        if sizes[others[0]] == sizes[others[-1]]:
            direction[:2] = (1, -1)
        else:
            weights = probs[others] * (1 - probs[others])
            weights /= weights.sum()
            mean = weights @ sizes[others]
            deviations = sizes[others] - mean
            direction[:-1] = -weights * (
                1 + deviations * (sizes[largest] - mean) / (weights @ deviations**2)
            )
            direction[-1] = 1
        probs[undecided] = _random_walk_step(
            probs[None, undecided], direction[None], rng
        )[0]


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> None:
    """Round the remaining probabilities in place, minimizing token then document count error."""
    undecided = find_fractional_indices(probs)

    def imbalance(outcome: tuple) -> tuple[float, float]:
        delta = np.array(outcome) - probs[undecided]
        return round(abs(delta @ sizes[undecided]), 6), abs(delta.sum())

    probs[undecided] = min(product((0.0, 1.0), repeat=len(undecided)), key=imbalance)


def _random_walk_step(probs: np.ndarray, directions: np.ndarray, rng) -> np.ndarray:
    """Move each row forwards or backwards along its direction, up to a face of the unit cube."""
    is_increasing = directions > 0
    with np.errstate(divide="ignore"):
        forward_step = (
            np.where(is_increasing, 1 - probs, probs) / abs(directions)
        ).min(axis=1)
        backward_step = (
            np.where(is_increasing, probs, 1 - probs) / abs(directions)
        ).min(axis=1)
    is_forward = rng.random(len(probs)) * (forward_step + backward_step) < backward_step
    updated = (
        probs + np.where(is_forward, forward_step, -backward_step)[:, None] * directions
    )
    return np.where(
        updated < _ROUNDING_TOLERANCE,
        0,
        np.where(updated > 1 - _ROUNDING_TOLERANCE, 1, updated),
    )
