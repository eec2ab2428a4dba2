"""Double-array trie (Aoe, 1989) for vectorized counting of a bounded set of phrases over a shard of text.

The transition from `state` on `label` goes to `base[state] + label`, and is valid if `check` at that index equals
`state`. Each transition is thus two flat array lookups, which NumPy runs for all text positions at once. A word is
encoded as the digits of its alphabet index, which keeps each state's labels in a narrow range so that the rows of the
transition table pack densely.
"""

from typing import NamedTuple

import numpy as np

from closecast.llm.words import counts_to_offsets, ranges

DIGITS_PER_SYMBOL = 2

# Each placement attempt appends about 1 in this many pending rows to the end of the array instead of trying a gap.
_MAX_PLACEMENT_ATTEMPTS = 24


class DoubleArray(NamedTuple):
    """A trie holding sorted word keys (`alphabet`), the `base` and `check` arrays, and each phrase's `accepting` state."""

    alphabet: np.ndarray
    base: np.ndarray
    check: np.ndarray
    accepting: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, lengths: np.ndarray) -> "DoubleArray":
        """Build a trie of one or more phrases from their concatenated word keys and their lengths in words."""
        alphabet, symbols = np.unique(keys, return_inverse=True)
        radix = _compute_radix(alphabet)
        labels = _to_digits(symbols, radix).T.ravel()
        starts = DIGITS_PER_SYMBOL * counts_to_offsets(lengths)[:-1]

        # Nodes are numbered in breadth-first order, so edges are sorted by parent and edge i leads to node i + 1.
        phrase_nodes = np.zeros(len(lengths), np.int64)
        edges = []
        num_nodes = 1
        for depth in range(DIGITS_PER_SYMBOL * lengths.max()):
            active = np.flatnonzero(DIGITS_PER_SYMBOL * lengths > depth)
            level_edges, inverse = np.unique(
                phrase_nodes[active] * radix + labels[starts[active] + depth],
                return_inverse=True,
            )
            phrase_nodes[active], num_nodes = num_nodes + inverse, num_nodes + len(
                level_edges
            )
            edges.append(level_edges)
        parents, edge_labels = np.divmod(np.concatenate(edges), radix)

        offsets = _assign_base_offsets(
            np.bincount(parents, minlength=num_nodes), edge_labels, radix
        )
        states = np.append(0, offsets[parents] + edge_labels).astype(np.int32)
        base, check = (
            np.full(states.max() + radix + 1, fill_value, np.int32)
            for fill_value in (0, -1)
        )
        base[states], check[states[1:]] = offsets, states[parents]
        return cls(alphabet, base, check, states[phrase_nodes])

    def count(
        self, keys: np.ndarray, codes: np.ndarray, can_continue: np.ndarray
    ) -> np.ndarray:
        """Count each phrase's occurrences in the word sequence `keys[codes]`, including overlapping matches.

        `can_continue` has one flag per word, plus one for the end, indicating whether a match may extend into it.
        """
        radix = _compute_radix(self.alphabet)
        symbols = self.alphabet.searchsorted(keys).clip(max=len(self.alphabet) - 1)
        digits = np.where(
            self.alphabet[symbols] == keys, _to_digits(symbols, radix), radix
        ).astype(np.int32)

        positions = np.arange(len(codes))
        states = np.zeros(len(codes), np.int32)
        visited = [np.empty(0, np.int32)]
        while len(positions):
            for labels in digits:
                next_states = self.base[states] + labels[codes[positions]]
                matched = np.flatnonzero(self.check[next_states] == states)
                positions = positions[matched]
                states = next_states[matched]
            visited.append(states)
            active = np.flatnonzero(can_continue[positions + 1])
            positions = positions[active] + 1
            states = states[active]
        return np.bincount(np.concatenate(visited), minlength=len(self.base))[
            self.accepting
        ]


def _compute_radix(alphabet: np.ndarray) -> int:
    return int(len(alphabet) ** (1 / DIGITS_PER_SYMBOL)) + 1


def _to_digits(symbols: np.ndarray, radix: int) -> np.ndarray:
    return symbols // radix ** np.arange(DIGITS_PER_SYMBOL)[:, None] % radix


def _assign_base_offsets(
    fan_out: np.ndarray, labels: np.ndarray, radix: int
) -> np.ndarray:
    """Assign a base offset to each node's row of sorted labels so that no two edges share a slot.

    Rows with the highest fan-out are placed first. In each attempt, the pending rows try random free slots at once,
    and those that collide are retried.
    """
    edge_offsets = counts_to_offsets(fan_out)
    offsets = np.zeros(len(fan_out), np.int64)
    is_occupied = np.ones(radix, bool)
    rng = np.random.default_rng(0)
    for exponent in reversed(range(radix.bit_length())):
        pending = np.flatnonzero(fan_out >> exponent == 1)
        while len(pending):
            free_slots = np.flatnonzero(~is_occupied)
            num_probes = min(
                len(pending) - len(pending) // _MAX_PLACEMENT_ATTEMPTS - 1,
                len(free_slots),
            )
            min_labels = labels[edge_offsets[pending]]
            max_labels = labels[edge_offsets[pending + 1] - 1]
            tail_offsets = (
                len(is_occupied)
                + radix
                + counts_to_offsets((max_labels - min_labels + 1)[num_probes:])
            )
            offsets[pending] = (
                np.append(
                    rng.choice(free_slots, num_probes, replace=False), tail_offsets[:-1]
                )
                - min_labels
            )

            is_occupied = np.append(
                is_occupied, np.zeros(tail_offsets[-1] - len(is_occupied), bool)
            )
            row_ids = np.repeat(np.arange(len(pending)), fan_out[pending])
            slots = (
                offsets[pending][row_ids]
                + labels[ranges(edge_offsets[pending], fan_out[pending])]
            )
            slot_owners = np.empty(len(is_occupied), np.int32)
            slot_owners[slots] = row_ids
            has_collision = (
                np.bincount(
                    row_ids, is_occupied[slots] | (slot_owners[slots] != row_ids)
                )
                > 0
            )
            is_occupied[slots[~has_collision[row_ids]]] = True
            pending = pending[has_collision]
    return offsets
