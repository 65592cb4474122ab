"""A sorted vocabulary as a minimal acyclic transducer that maps each term to its place in the order.

Terms with the same endings share states, and each arc holds how many terms come before those behind it.
Adding these up along a term gives its ordinal, and following them backwards spells the term of an ordinal.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

#: One arc: the state it leaves, its byte, the state it enters, the terms it skips; byte 0 ends a term.
ARC = np.dtype([("state", np.int32), ("byte", np.uint8), ("to", np.int32), ("skip", np.int32)])


def build(terms: Iterable[bytes]) -> np.ndarray:
    """The arcs of the transducer of distinct terms in byte order, sorted by state and byte; the last state begins.

    Whenever a term leaves the path of the one before, the states behind the fork can no longer change. Each
    is then replaced by an equal earlier state, if there is one.
    """
    known: dict[tuple, int] = {}
    sizes: list[int] = []
    path: list[list[tuple[int, int]]] = [[]]
    before = b""

    def settle(depth: int) -> None:
        while len(path) > depth + 1:
            state = tuple(path.pop())
            if state not in known:
                known[state] = len(known)
                sizes.append(sum(1 if not byte else sizes[to] for byte, to in state))
            path[-1].append((before[len(path) - 1], known[state]))

    for term in terms:
        same = 0
        for a, b in zip(term, before):
            if a != b:
                break
            same += 1
        settle(same)
        path.extend([] for _ in term[same:])
        path[-1].append((0, 0))
        before = term
    settle(0)
    arcs = []
    for number, state in enumerate([*known, tuple(path[0])]):
        skip = 0
        for byte, to in state:
            arcs.append((number, byte, to, skip))
            skip += sizes[to] if byte else 1
    return np.array(arcs, ARC)


class Transducer:
    """Look up many terms at once by their bytes."""

    def __init__(self, arcs: np.ndarray):
        self.arcs = arcs
        self.key = arcs["state"].astype(np.int64) << 8 | arcs["byte"]
        self.begin = int(arcs["state"].max(initial=0))

    def _follow(self, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = state.astype(np.int64) << 8 | byte
        arc = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        return arc, self.key[arc] == key

    def ordinals(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The place, from 0, of each term `data[start:start + size]`; -1 for terms that are not held."""
        found = np.full(len(start), -1, np.int64)
        if not len(self.key):
            return found
        live, state, skipped, k = np.arange(len(start)), np.full(len(start), self.begin), np.zeros(len(start), np.int64), 0
        while len(live):
            over = size[live] == k
            arc, known = self._follow(state, np.where(over, 0, data[np.minimum(start[live] + k, len(data) - 1)]))
            skipped += self.arcs["skip"][arc]
            ends = over & known
            found[live[ends]] = skipped[ends]
            on = known & ~over
            live, state, skipped, k = live[on], self.arcs["to"][arc[on]], skipped[on], k + 1
        return found

    def spell(self, ordinal: int) -> bytes:
        """The term at a place."""
        term, state = bytearray(), self.begin
        while True:
            first, end = np.searchsorted(self.key, (state << 8, (state + 1) << 8))
            arc = self.arcs[first + np.searchsorted(self.arcs["skip"][first:end], ordinal, side="right") - 1]
            if not arc["byte"]:
                return bytes(term)
            term.append(arc["byte"])
            ordinal, state = ordinal - int(arc["skip"]), int(arc["to"])
