"""Vocabularies as minimal acyclic transducers.

A transducer holds sorted keys, sharing their common beginnings and endings,
and gives each key its ordinal, its place in the sorted order of bytes.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass
class Transducer:
    """Arcs by ``state * 256 + byte``, sorted, with the state they lead to and the keys they pass over."""

    arcs: np.ndarray
    targets: np.ndarray
    passed: np.ndarray
    ends: np.ndarray  # whether a key ends in a state
    root: int

    def walk(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read the byte strings ``data[starts:ends]`` from the given states.

        Returns the states reached, -1 where there is no arc, and the keys passed over.
        """
        states, passed = states.astype(np.int64), np.zeros(len(starts), np.int64)
        live, at = np.flatnonzero((starts < ends) & (states >= 0)), starts.astype(np.int64)
        while len(live) and len(self.arcs):
            wanted = states[live] * 256 + data[at[live]]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            found = self.arcs[arc] == wanted
            states[live] = np.where(found, self.targets[arc], -1)
            passed[live] += np.where(found, self.passed[arc], 0)
            at[live] += 1
            live = live[found & (at[live] < ends[live])]
        return states, passed

    def ordinals(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, states: np.ndarray) -> np.ndarray:
        """The number of keys passed over on the way to each string's end, or -1 where no key ends."""
        states, passed = self.walk(data, starts, ends, states)
        return np.where((states >= 0) & np.append(self.ends, False)[states], passed, -1)


def build(keys: Iterable[bytes]) -> Transducer:
    """A transducer of different keys in ascending order.

    Only the states of the latest key can still change.  Once the next key
    leaves one, it is replaced by an equal state built before, if there is one.
    """
    known: dict[tuple, int] = {}
    states: list[tuple] = []
    held: list[int] = []  # keys that can be completed from each state
    path: list[list] = [[False, []]]  # states of the latest key: whether a key ends, and arcs to finished states
    before = b""

    def finish(state: list) -> int:
        form = state[0], tuple(state[1])
        number = known.get(form)
        if number is None:
            number = known[form] = len(states)
            states.append(form)
            held.append(form[0] + sum(held[target] for _, target in form[1]))
        return number

    def shorten(length: int) -> None:
        while len(path) > length + 1:
            number = finish(path.pop())
            path[-1][1].append((before[len(path) - 1], number))

    for key in keys:
        same = next((i for i, (a, b) in enumerate(zip(before, key, strict=False)) if a != b), min(len(before), len(key)))
        shorten(same)
        path.extend([False, []] for _ in key[same:])
        path[-1][0], before = True, key
    shorten(0)
    root = finish(path[0])

    arcs, targets, passed = [], [], []
    for number, (ends, out) in enumerate(states):
        skipped = int(ends)
        for byte, target in out:
            arcs.append(number * 256 + byte)
            targets.append(target)
            passed.append(skipped)
            skipped += held[target]
    return Transducer(np.array(arcs, np.int64), np.array(targets, np.int32), np.array(passed, np.int32), np.array([form[0] for form in states]), root)
