"""A double-array trie (Aoe, 1989), which stores a set of byte strings in three flat integer arrays."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np


class DoubleArrayTrie:
    """Maps non-empty byte strings to non-negative integers.

    State 0 is the root. Byte ``b`` transitions from state ``s`` to ``t = base[s] + b`` if ``check[t] == s``, and
    ``value[t]`` is the value of the key that ends there, or -1.
    """

    def __init__(self, mapping: Mapping[bytes, int]):
        occupied = bytearray(b"\1")
        bases = {}
        parents = {}
        values = {}
        stack, search_from = [(0, 0, sorted(mapping))], {}
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                values[state] = mapping[keys.pop(0)]
            children = {
                label: list(group)
                for label, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            # Resume from the last base used for this fan-out, since earlier bases are unlikely to fit.
            fan_out = len(children)
            bases[state] = search_from[fan_out] = _find_free_base(
                occupied, list(children), search_from.get(fan_out, 0)
            )
            for label, group in children.items():
                child = bases[state] + label
                occupied[child], parents[child] = 1, state
                stack.append((child, depth + 1, group))

        size = len(occupied) + 256
        self.base = _dense(bases, size, 0)
        self.check = _dense(parents, size, -1)
        self.value = _dense(values, size, -1)

    def prefixes(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Run a vectorized common-prefix search from every offset of ``data``, each up to its entry in ``limits``.

        For each key length, yields the start offsets of the matches, the length and the matched keys' values.
        """
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            next_states = self.base[states] + data[starts + length]
            has_transition = self.check[next_states] == states
            starts = starts[has_transition]
            states = next_states[has_transition]
            length = length + 1
            values = self.value[states]
            yield starts[values >= 0], length, values[values >= 0]
            has_more = starts + length < limits[starts]
            starts = starts[has_more]
            states = states[has_more]


def _find_free_base(occupied: bytearray, labels: list[int], base: int) -> int:
    """Return the first base at or after ``base`` with a free slot for every label. Extends ``occupied`` as needed."""
    while True:
        slot = occupied.find(0, base + labels[0])
        base = slot - labels[0] if slot >= 0 else len(occupied)
        occupied.extend(bytes(max(0, base + 256 - len(occupied))))
        if not any(occupied[base + label] for label in labels):
            return base
        base += 1


def _dense(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
