"""A sorted list of terms as a minimal acyclic transducer: it reads a term and puts out its place in the list."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

NOWHERE = -1


@dataclass
class Transducer:
    """Arrows in order of ``state << 8 | byte``; the steps on a term's way and at its end add up to its ordinal."""

    arrows: np.ndarray
    targets: np.ndarray
    steps: np.ndarray   # accepted terms that come before those behind this arrow, among those of its state
    ends: np.ndarray    # whether a term may end in a state
    start: int

    @classmethod
    def build(cls, terms: Sequence[bytes]) -> Transducer:
        """``terms``: distinct, not empty, sorted by bytes.

        Only the way of the latest term is open.  When the next one leaves it,
        the states behind the fork are complete: each is replaced by an equal
        one registered before, or registered itself.
        """
        register: dict[tuple, int] = {}
        accepted: list[int] = []  # terms that a registered state accepts
        way: list[tuple[list[tuple[int, int]], bool]] = [([], False)]  # arrows (byte, target) and end of every open state

        def close(depth: int) -> None:
            while len(way) > depth + 1:
                arrows, end = way.pop()
                known = (end, *arrows)
                state = register.get(known)
                if state is None:
                    state = register[known] = len(accepted)
                    accepted.append(end + sum(accepted[target] for _, target in arrows))
                way[-1][0].append((latest[len(way) - 1], state))

        latest = b""
        for term in terms:
            same = 0
            for a, b in zip(latest, term):
                if a != b:
                    break
                same += 1
            close(same)
            latest = term
            way += [([], False) for _ in term[same:]]
            way[-1] = (way[-1][0], True)
        close(0)
        register[way[0][1], *way[0][0]] = start = len(accepted)
        arrows, targets, steps = [], [], []
        for (end, *out), state in register.items():  # in order of their numbers
            before = int(end)
            for byte, target in out:
                arrows.append(state << 8 | byte)
                targets.append(target)
                steps.append(before)
                before += accepted[target]
        return cls(np.array(arrows, np.int64), np.array(targets, np.int64), np.array(steps, np.int64),
                   np.array([end for end, *_ in register], bool), start)

    def ordinals(self, terms: Sequence[bytes]) -> np.ndarray:
        """The place of every term, or -1; all terms take a step at a time."""
        out = np.full(len(terms), NOWHERE, np.int64)
        if not len(self.arrows):
            return out
        lengths = np.fromiter(map(len, terms), np.int64, len(terms))
        starts = np.cumsum(lengths) - lengths
        letters = np.frombuffer(b"".join(terms), np.uint8)
        alive = np.flatnonzero(lengths > 0)
        state, total = np.full(len(alive), self.start), np.zeros(len(alive), np.int64)
        depth = 0
        while len(alive):
            wanted = state << 8 | letters[starts[alive] + depth]
            at = np.minimum(np.searchsorted(self.arrows, wanted), len(self.arrows) - 1)
            there = self.arrows[at] == wanted
            alive, at, total = alive[there], at[there], total[there]
            state, total = self.targets[at], total + self.steps[at]
            depth += 1
            done = lengths[alive] == depth
            ended = done & self.ends[state]
            out[alive[ended]] = total[ended]
            alive, state, total = alive[~done], state[~done], total[~done]
        return out
