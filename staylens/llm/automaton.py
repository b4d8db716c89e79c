"""A weighted automaton with failure arcs and vectorised traversal."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

ROOT_STATE = 0

_LABELS_PER_LANE = 128


def make_arc_keys(states: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Encode each (state, label) pair as one integer key, well distributed for a hash table."""
    return (states.astype(np.int64) << 32 | labels) * 0x2545F4914F6CDD1D


@dataclass(frozen=True)
class BackoffAutomaton:
    """An automaton whose arc ``i`` has key ``arcs[i]``, weight ``weights[i]`` and target
    state ``targets[i]``.

    A state with no arc for the next label adds its ``failure_weights`` entry and backs off to
    its ``failures`` entry. ``ROOT_STATE`` must have an arc for every label. The current state
    must depend on at most the last ``memory`` labels.
    """

    arcs: pd.Index
    weights: np.ndarray
    targets: np.ndarray
    failures: np.ndarray
    failure_weights: np.ndarray
    memory: int

    def step(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance each state in place by its label and return the transition weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_ids = self.arcs.get_indexer(
                make_arc_keys(states[pending], labels[pending])
            )
            has_arc = arc_ids >= 0
            matched = pending[has_arc]
            arc_ids = arc_ids[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self.weights[arc_ids]
            states[matched] = self.targets[arc_ids]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failures[states[pending]]
        return weights

    def traverse(self, labels: np.ndarray) -> np.ndarray:
        """Return the weight of each label when read left to right from ``ROOT_STATE``.

        The labels are split into lanes that advance in lockstep. Each lane recovers its initial
        state by replaying the preceding ``memory`` labels, so one long text is processed as fast
        as many short ones.
        """
        starts = np.arange(0, len(labels), max(_LABELS_PER_LANE, self.memory))
        states = np.full(len(starts), ROOT_STATE)
        weights = np.empty(len(labels))
        for lookback in range(self.memory, 0, -1):
            self.step(states[1:], labels[starts[1:] - lookback])
        for offset in range(min(max(_LABELS_PER_LANE, self.memory), len(labels))):
            positions = starts[starts + offset < len(labels)] + offset
            weights[positions] = self.step(states[: len(positions)], labels[positions])
        return weights
