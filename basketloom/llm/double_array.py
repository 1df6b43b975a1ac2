"""A double-array trie over bytes (Aoe, 1989), with vectorised search from many start positions."""

from collections.abc import Mapping
from itertools import groupby

import numpy as np

_ALPHABET_SIZE = 256


class DoubleArrayTrie:
    """State ``s`` transitions to ``t = base[s] + byte`` if ``check[t] == s``. The root is state 0.

    ``value[t]`` is the id of the key that ends in state ``t``, or -1 if there is none.
    """

    def __init__(self, keys: Mapping[bytes, int]) -> None:
        base, check, value = {}, {}, {}
        # Reserve the first slots so that every base is positive.
        occupied = bytearray([1] * _ALPHABET_SIZE)
        first_free = _ALPHABET_SIZE
        stack = [(0, 0, sorted(keys))]
        while stack:
            state, depth, subtree_keys = stack.pop()
            if subtree_keys and len(subtree_keys[0]) == depth:
                value[state], subtree_keys = keys[subtree_keys[0]], subtree_keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(subtree_keys, lambda key: key[depth])
            }
            if not children:
                continue
            occupied.extend(
                bytes(max(0, occupied.rfind(1) + 2 * _ALPHABET_SIZE - len(occupied)))
            )
            first_free = occupied.find(0, first_free)
            base[state] = _first_fit(occupied, first_free, list(children))
            for byte, child_keys in children.items():
                child = base[state] + byte
                occupied[child], check[child] = 1, state
                stack.append((child, depth + 1, child_keys))
        self.base = _to_dense_array(base, len(occupied), 0)
        self.check = _to_dense_array(check, len(occupied), -1)
        self.value = _to_dense_array(value, len(occupied), -1)

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Find every key in ``data`` that begins at one of ``starts`` and ends within its limit.

        Returns an array with three rows: start, end and key id.
        """
        results = [np.zeros((3, 0), np.int32)]
        states, ends = np.zeros_like(starts), starts
        while len(starts):
            targets = self.base[states] + data[ends]
            active = self.check[targets] == states
            ends = ends + 1
            values = self.value[targets]
            is_match = active & (values >= 0)
            results.append(
                np.stack([starts[is_match], ends[is_match], values[is_match]])
            )
            active &= ends < limits
            starts = starts[active]
            ends = ends[active]
            limits = limits[active]
            states = targets[active]
        return np.concatenate(results, axis=1)


def _first_fit(occupied: bytearray, slot: int, labels: list[int]) -> int:
    """Return the smallest base mapping all labels to free slots, the first at or after ``slot``."""
    while any(occupied[slot - labels[0] + label] for label in labels):
        slot = occupied.find(0, slot + 1)
    return slot - labels[0]


def _to_dense_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
