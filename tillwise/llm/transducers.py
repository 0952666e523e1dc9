"""Weighted finite-state transducers over the probability semiring (Mohri, 1997).

Weights are multiplied along a path and summed across paths. Every arc reads and writes one symbol.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from typing import NamedTuple

State = Symbol = Hashable


class Arc(NamedTuple):
    """A transition on an input symbol: its output symbol, next state and weight."""

    writes: Symbol
    state: State
    weight: float = 1.0


class Transducer:
    """A transducer whose tables are built by visiting every state reachable from ``start``.

    ``arcs(state, symbol)`` returns the outgoing transitions. ``final(state)`` returns the final
    weight, which is 0 for non-accepting states.
    """

    def __init__(
        self,
        alphabet: Iterable[Symbol],
        start: State,
        arcs: Callable[[State, Symbol], Iterable[Arc]],
        final: Callable[[State], float] = lambda state: 1.0,
    ):
        self.alphabet, self.start = tuple(alphabet), start
        self.arcs: dict[State, dict[Symbol, tuple[Arc, ...]]] = {}
        self.final: dict[State, float] = {}
        stack = [start]
        while stack:
            state = stack.pop()
            if state not in self.final:
                self.final[state] = final(state)
                self.arcs[state] = {
                    symbol: tuple(arcs(state, symbol)) for symbol in self.alphabet
                }
                stack += [
                    arc.state
                    for outgoing in self.arcs[state].values()
                    for arc in outgoing
                ]

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def compose_arcs(states: tuple, symbol: Symbol) -> Iterable[Arc]:
            for first in self.arcs[states[0]][symbol]:
                for second in other.arcs[states[1]][first.writes]:
                    yield Arc(
                        second.writes,
                        (first.state, second.state),
                        first.weight * second.weight,
                    )

        def get_final_weight(states: tuple) -> float:
            return self.final[states[0]] * other.final[states[1]]

        return Transducer(
            self.alphabet, (self.start, other.start), compose_arcs, get_final_weight
        )

    def weigh(self, lattice: Iterable[Iterable[tuple[Symbol, float]]]) -> float:
        """Sum the weights of all paths, given the (symbol, weight) candidates at each position."""
        state_weights = {self.start: 1.0}
        for candidates in lattice:
            prev_weights, state_weights = state_weights, defaultdict(float)
            for symbol, symbol_weight in candidates:
                for state, prev_weight in prev_weights.items():
                    for _, next_state, arc_weight in self.arcs[state][symbol]:
                        state_weights[next_state] += (
                            prev_weight * symbol_weight * arc_weight
                        )
        return sum(
            weight * self.final[state] for state, weight in state_weights.items()
        )
