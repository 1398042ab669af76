"""Collinear chaining and alignment of two word sequences, using techniques from genomic read mapping."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from math import inf
from typing import NamedTuple

import numpy as np

from tillhouse.llm.seeding import SearchConfig
from tillhouse.llm.words import LocatedWords

# Gaps with at most this many word pairs are faster to compare word by word than to sort.
_SMALL_GAP = 2**12


class Match(NamedTuple):
    """A match of ``size`` words, starting at ``x`` in one sequence and at ``y`` in the other."""

    x: int
    y: int
    size: int

    def gap_to(self, other: Match) -> int:
        return max(other.x - self.x, other.y - self.y) - self.size


class MaxFenwickTree:
    """A binary indexed tree for prefix maximum queries."""

    def __init__(self, places: int):
        self._tree = [(-inf, -1)] * (places + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        node = index + 1
        while node < len(self._tree):
            self._tree[node] = max(self._tree[node], entry)
            node += node & -node

    def among_first(self, places: int) -> tuple[float, int]:
        best = self._tree[0]
        while places:
            best = max(best, self._tree[places])
            places &= places - 1
        return best


def merge_anchors(
    xs: np.ndarray, ys: np.ndarray, seed_size: int, max_distance: int
) -> list[Match]:
    """Merge consecutive seeds within ``max_distance`` on the same diagonal into matches, sorted by ``x``."""
    order = np.lexsort((xs, xs - ys))
    xs, ys = xs[order], ys[order]
    breaks = np.flatnonzero((np.diff(xs) != np.diff(ys)) | (np.diff(xs) > max_distance))
    firsts = [0, *(breaks + 1).tolist()]
    lasts = [*breaks.tolist(), -1]
    return sorted(
        map(
            Match,
            xs[firsts].tolist(),
            ys[firsts].tolist(),
            (xs[lasts] - xs[firsts] + seed_size).tolist(),
        )
    )


def find_chains(
    matches: list[Match], gap_cost: float, overlap: int, max_gap: int
) -> Iterator[list[Match]]:
    """Yield disjoint collinear chains of matches, highest score first, in O(n log n).

    A chain's score is its word count minus ``gap_cost`` for each word skipped in either sequence. The gap cost splits
    into one term per match, so the best predecessor is a prefix maximum over ``y`` during a sweep over ``x``.
    Adjacent matches may share up to ``overlap`` words. Chains are split at gaps larger than ``max_gap``.
    """
    pending = sorted(
        range(len(matches)), key=lambda i: matches[i].x + matches[i].size, reverse=True
    )
    y_ends = sorted({y + size - overlap for _, y, size in matches})
    tree = MaxFenwickTree(len(y_ends))
    scores = []
    predecessors = []
    for x, y, size in matches:
        while pending and (ended := matches[pending[-1]]).x + ended.size - overlap <= x:
            adjusted_score = scores[pending[-1]] + gap_cost * (
                ended.x + ended.y + 2 * ended.size
            )
            tree.offer(
                bisect_left(y_ends, ended.y + ended.size - overlap),
                (adjusted_score, pending.pop()),
            )
        adjusted_score, predecessor = tree.among_first(bisect_right(y_ends, y))
        gain = adjusted_score - gap_cost * (x + y)
        scores.append(size + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)

    visited = {-1}
    for index in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while index not in visited and (
            not chain or matches[index].gap_to(chain[-1]) <= max_gap
        ):
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def find_matching_blocks(a: np.ndarray, b: np.ndarray) -> list[Match]:
    """Find matching blocks as difflib does: take the earliest longest run, then repeat in the gaps on both sides.

    Difflib rescans a gap for every run, which takes cubic time on repetitive texts. Here a single pass finds all the
    longest runs in a large gap, so each word is read once per distinct run length.
    """
    runs, gaps = [], [(0, 0, len(a), len(b))]
    while gaps:
        x, y, x_end, y_end = gaps.pop()
        a_gap, b_gap = a[x:x_end], b[y:y_end]
        if len(a_gap) * len(b_gap) <= _SMALL_GAP:
            matcher = SequenceMatcher(
                None, a_gap.tolist(), b_gap.tolist(), autojunk=False
            )
            runs += [
                Match(x + i, y + j, n) for i, j, n in matcher.get_matching_blocks() if n
            ]
        elif longest := [
            Match(x + i, y + j, n) for i, j, n in _find_longest_matches(a_gap, b_gap)
        ]:
            runs += longest
            for run in [*longest, Match(x_end, y_end, 0)]:
                if run.x > x and run.y > y:
                    gaps.append((x, y, run.x, run.y))
                x, y = run.x + run.size, run.y + run.size
    return sorted(runs)


def align(a: np.ndarray, b: np.ndarray, chain: list[Match]) -> list[Match]:
    """Return the runs of equal words along a chain: inside its matches, between them and out to both sequence ends."""
    runs, x, y = [], 0, 0
    for match in [*chain, Match(len(a), len(b), 0)]:
        overlap = max(x - match.x, y - match.y, 0)
        if overlap > match.size:
            continue
        next_x, next_y, size = (
            match.x + overlap,
            match.y + overlap,
            match.size - overlap,
        )
        if next_x > x and next_y > y:
            runs += [
                Match(x + i, y + j, n)
                for i, j, n in find_matching_blocks(a[x:next_x], b[y:next_y])
            ]
        x, y = next_x + size, next_y + size
        breaks = [-1, *np.flatnonzero(a[next_x:x] != b[next_y:y]).tolist(), size]
        runs += [
            Match(next_x + i + 1, next_y + i + 1, j - i - 1)
            for i, j in zip(breaks, breaks[1:])
            if j > i + 1
        ]
    return runs


def find_best_segments(
    runs: list[Match], edit_cost: float, max_edit: int
) -> Iterator[list[Match]]:
    """Split an alignment into its highest-scoring segments, each with at most ``max_edit`` consecutive word edits."""
    first = 0
    while first < len(runs):
        score = best_score = runs[first].size
        last = first
        for index in range(first + 1, len(runs)):
            edits = runs[index - 1].gap_to(runs[index])
            if edits > max_edit or score < edit_cost * edits:
                break
            score += runs[index].size - edit_cost * edits
            if score > best_score:
                best_score, last = score, index
        yield runs[first : last + 1]
        first = last + 1


def find_long_segments(
    runs: list[Match], edit_cost: float, max_edit: int, min_words: int
) -> Iterator[list[Match]]:
    """Yield the alignment segments that span at least ``min_words`` words and have a non-negative score.

    A best segment that is too short is extended to the best enclosing segment that is long enough, so edits near the
    ends of a passage do not hide it. Segments that then overlap are merged if the result also has a non-negative score.
    """
    if not runs:
        return
    xs = np.array([run.x for run in runs])
    sizes = np.array([run.size for run in runs])
    edits = np.array([0, *map(Match.gap_to, runs, runs[1:])])
    end_scores = np.cumsum(sizes - edit_cost * edits)
    group_ids = np.cumsum(edits > max_edit)
    start_scores = end_scores - sizes
    ends = xs + sizes
    tolerance = 1e-6

    bounds = []
    for segment in find_best_segments(runs, edit_cost, max_edit):
        first = xs.searchsorted(segment[0].x)
        last = first + len(segment) - 1
        if bounds and last <= bounds[-1][1]:
            continue
        if ends[last] - xs[first] < min_words:
            low, high = group_ids.searchsorted([group_ids[first], group_ids[first] + 1])
            if ends[high - 1] - xs[low] < min_words:
                continue
            suffix_max = np.append(
                np.maximum.accumulate(end_scores[last:high][::-1])[::-1], -inf
            )
            min_offsets = ends[last:high].searchsorted(xs[low : first + 1] + min_words)
            scores = suffix_max[min_offsets] - start_scores[low : first + 1]
            if scores[best := scores.argmax()] < -tolerance:
                continue
            first, last = (
                low + best,
                high - 1 - end_scores[last + min_offsets[best] : high][::-1].argmax(),
            )
        while (
            bounds
            and first <= bounds[-1][1]
            and end_scores[last] - start_scores[min(first, bounds[-1][0])] >= -tolerance
        ):
            first = min(first, bounds.pop()[0])
        bounds.append((first, last))
    yield from (runs[first : last + 1] for first, last in bounds)


def passages_along(
    chain: list[Match],
    query: LocatedWords,
    row: int,
    source: LocatedWords,
    source_row: int,
    config: SearchConfig,
) -> Iterator[np.ndarray]:
    """Align two texts along a chain and yield each passage's ``ALIGNMENT_COLUMNS`` values, relative to those texts."""
    runs = align(query.hashes(row), source.hashes(source_row), chain)
    for segment in find_long_segments(
        runs, config.edit_cost, config.max_edit, config.min_words
    ):
        first, last = segment[0], segment[-1]
        query_span = query.span(row, first.x, last.x + last.size)
        source_span = source.span(source_row, first.y, last.y + last.size)
        yield np.array(
            [
                *query_span,
                *source_span,
                first.x,
                last.x + last.size - first.x,
                sum(run.size for run in segment),
            ]
        )


def _find_longest_matches(a: np.ndarray, b: np.ndarray) -> Iterator[Match]:
    """Yield the longest runs of equal words, each the earliest that follows the previous one in both sequences."""
    size, a_kmers, b_kmers = _longest_shared_kmers(a, b)
    ys = np.argsort(b_kmers, kind="stable")
    starts, ends = (
        b_kmers[ys].searchsorted(a_kmers, side) for side in ("left", "right")
    )
    xs, ys, min_x, min_y = np.flatnonzero(starts < ends), ys.tolist(), 0, 0
    for x, start, end in zip(xs.tolist(), starts[xs].tolist(), ends[xs].tolist()):
        if x >= min_x and ys[end - 1] >= min_y:
            y = ys[bisect_left(ys, min_y, start, end)]
            yield Match(x, y, size)
            min_x, min_y = x + size, y + size


def _longest_shared_kmers(
    a: np.ndarray, b: np.ndarray
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the length of the longest shared k-mer (1 if none) and each sequence's k-mer IDs for that length.

    Two overlapping or adjacent k-mers identify a longer one, so the length is found by exponential then binary search.
    """
    size = step = 1
    while step:
        kmers = np.unique(np.concatenate([a, b]), return_inverse=True)[1]
        a_kmers, b_kmers = (
            ids[:-step] * len(kmers) + ids[step:]
            for ids in (kmers[: len(a)], kmers[len(a) :])
        )
        if set(a_kmers.tolist()).isdisjoint(b_kmers.tolist()):
            step //= 2
        else:
            a, b, size, step = (
                a_kmers,
                b_kmers,
                size + step,
                2 * step if step == size else step // 2,
            )
    return size, a, b
