"""A class hierarchy with one leaf per token, for a vocabulary of any size.

Leaves are numbered by descending count. The first two levels, class and member, select a *slot*. A frequent token has
its own slot; rarer tokens share one with tokens of similar count and are distinguished at deeper levels. The prior is
therefore uniform over the leaves of a slot, and a few hundred numbers describe the tree at any vocabulary size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import counts_to_offsets

WIDTH = 16

# Number of slots with a subtree of depth 0, 1, 2 and so on. The last tier is deepened until all leaves fit.
_TIER_SIZES = (96, 32, 32, 32, 16, 16, 16, 16)
# Rows of the priors table: one for the root, one per class, one for full nodes, and one per height for partial nodes.
_FULL_NODE = 1 + WIDTH


@dataclass(frozen=True)
class TreeLevel:
    """One branching decision for each of ``tokens``: its node, its row in the priors table and its outcome."""

    tokens: np.ndarray
    nodes: np.ndarray
    priors: np.ndarray
    outcomes: np.ndarray


@dataclass(frozen=True)
class Tree:
    """Slot ``i`` holds the leaves ``starts[i]:starts[i + 1]``, which are ``depths[i]`` levels below it."""

    starts: np.ndarray
    depths: np.ndarray

    @classmethod
    def of(cls, n_leaves: int) -> Tree:
        depths = np.repeat(np.arange(len(_TIER_SIZES)), _TIER_SIZES)
        while (starts := counts_to_offsets(WIDTH**depths))[-1] < n_leaves:
            depths[-_TIER_SIZES[-1] :] += 1
        n_slots = np.searchsorted(starts, n_leaves)
        return cls(np.append(starts[:n_slots], n_leaves), depths[:n_slots])

    def priors(self, slot_masses: np.ndarray) -> np.ndarray:
        """Return the table of distributions that ``TreeLevel.priors`` indexes, given each slot's probability mass."""
        by_class = np.pad(slot_masses, (0, WIDTH * WIDTH - len(slot_masses))).reshape(
            WIDTH, WIDTH
        )
        spans = WIDTH ** np.arange(self.depths[-1])[:, None]
        last_slot_size = self.starts[-1] - self.starts[-2]
        partial_nodes = np.clip(
            last_slot_size % (spans * WIDTH) - spans * np.arange(WIDTH), 0, spans
        )
        priors = np.vstack(
            [by_class.sum(axis=1), by_class, np.ones(WIDTH), partial_nodes]
        )
        return priors / np.maximum(priors.sum(axis=1, keepdims=True), 1e-30)

    def levels(self, leaves: np.ndarray) -> list[TreeLevel]:
        """Return the decisions on the paths to ``leaves``: class, member, and then the levels below the slots."""
        tokens = np.arange(len(leaves))
        slots = np.searchsorted(self.starts, leaves, "right") - 1
        (classes, members), root = np.divmod(slots, WIDTH), np.zeros_like(slots)
        levels = [
            TreeLevel(tokens, root, root, classes),
            TreeLevel(tokens, classes, classes + 1, members),
        ]

        depths = self.depths[slots]
        offset_in_slot = leaves - self.starts[slots]
        for height in range(self.depths[-1]):
            tokens = tokens[depths[tokens] > height]
            span = WIDTH**height
            offset_in_node = offset_in_slot[tokens] % (span * WIDTH)
            first_leaves = leaves[tokens] - offset_in_node
            priors = np.where(
                first_leaves + span * WIDTH <= self.starts[-1],
                _FULL_NODE,
                _FULL_NODE + 1 + height,
            )
            levels.append(
                TreeLevel(tokens, first_leaves + height, priors, offset_in_node // span)
            )
        return levels
