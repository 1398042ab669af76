"""MinHash LSH forest (Bawa, Condie and Ganesan, 2005): signature computation and prefix search over a sorted trie."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    merge_labels,
    mix64,
    split_by_size,
    ranges,
    offsets_to_row_indices,
    run_offsets,
)
from tillhouse.llm.words import split_words

_PAIR_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class LSHForest:
    """Find texts whose sets of lower-cased word shingles have a Jaccard similarity of at least ``threshold``.

    Each of the ``trees`` labels a text with ``depth`` one-byte MinHash values. A pair exactly at the threshold is
    found with probability at least ``recall``, and more similar pairs with higher probability. The false-negative
    budget is split evenly between the minimum prefix length and the signature agreement filter.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    depth: int = 8
    recall: float = 0.99999

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.miss_rate(1) > (1 - self.recall) / 2:
            raise ValueError(
                "No prefix length reaches this recall at this threshold; use more trees."
            )

    def miss_rate(self, prefix_len: int) -> float:
        """Return the probability that a pair at the threshold shares no prefix of this length in any tree."""
        return (1 - self.threshold**prefix_len) ** self.trees

    @cached_property
    def shortest_prefix(self) -> int:
        """The shortest prefix length that must be searched to reach the target recall."""
        return next(
            prefix_len
            for prefix_len in range(self.depth, 0, -1)
            if self.miss_rate(prefix_len) <= (1 - self.recall) / 2
        )

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching signature values for a pair to be a candidate for verification."""
        n, p = self.trees * self.depth, self.threshold
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return next(
            k
            for k, probability in enumerate(cdf)
            if probability > (1 - self.recall) / 2
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return split_words(pc.utf8_lower(texts), lower=False).shingles(
            self.shingle_words
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature per text, concatenating the labels of all trees. Each text must have a shingle."""
        values = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        permutations = mix64(
            np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)
        ).astype(np.uint32) | np.uint32(1)
        min_hashes = np.stack(
            [
                np.minimum.reduceat(values * multiplier, offsets[:-1])
                for multiplier in permutations
            ],
            axis=1,
        )
        return mix64(min_hashes.astype(np.uint64)).astype(np.uint8)

    def connect(
        self, subtrees: np.ndarray, labels: np.ndarray, signatures: np.ndarray
    ) -> np.ndarray:
        """Cluster the leaves of the subtrees rooted at the shortest prefix. Input must be sorted by subtree and label.

        Two leaves are merged if they share a prefix and at least ``least_agreement`` signature values. The prefix is
        shortened one value at a time, skipping pairs already merged at a longer prefix. Near-duplicates merge deep in
        the trie, so even thousands of them cost about one comparison each.
        """
        common_prefix_lens = np.logical_and.accumulate(
            labels[1:] == labels[:-1], axis=1
        ).sum(axis=1)
        common_prefix_lens[subtrees[1:] != subtrees[:-1]] = 0
        clusters = child_nodes = np.arange(len(labels))

        def merge_similar_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            needs_comparison = (clusters[left] != clusters[right]) & (
                child_nodes[left] != child_nodes[right]
            )
            left = left[needs_comparison]
            right = right[needs_comparison]
            is_match = (
                np.count_nonzero(signatures[left] == signatures[right], axis=1)
                >= self.least_agreement
            )
            return merge_labels(clusters, left[is_match], right[is_match])

        for prefix_len in range(self.depth, self.shortest_prefix - 1, -1):
            neighbours = np.flatnonzero(common_prefix_lens == prefix_len)
            clusters = merge_similar_pairs(neighbours, neighbours + 1)

            # Sort each node's largest cluster last, so every remaining pair starts at a leaf outside that cluster.
            nodes = np.concatenate([[0], np.cumsum(common_prefix_lens < prefix_len)])
            order = np.lexsort((clusters, np.bincount(clusters)[clusters], nodes))
            node_offsets = run_offsets(nodes)
            cluster_offsets = run_offsets(clusters[order])
            cluster_ends = cluster_offsets[1:][offsets_to_row_indices(cluster_offsets)]
            pair_counts = node_offsets[1:][nodes] - cluster_ends
            for batch in split_by_size(pair_counts, _PAIR_BATCH_SIZE):
                clusters = merge_similar_pairs(
                    np.repeat(order[batch], pair_counts[batch]),
                    order[ranges(cluster_ends[batch], pair_counts[batch])],
                )
            child_nodes = nodes
        return clusters
