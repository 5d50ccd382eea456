"""Per-task step of the Jaccard join: index ordered sets in a prefix tree and traverse it with a batch of probe sets."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class OrderedSets:
    """Sets of ``tokens`` in global order. ``sizes`` also counts tokens that appear in no other set."""

    tokens: Sequence[np.ndarray]
    sizes: np.ndarray


@dataclass
class Node:
    """A trie node with the ``run`` of tokens shared by all sets in its subtree, and the ``members`` that end here.

    ``remaining`` is the maximum token count from the start of the run to a leaf, and ``least_size`` is the minimum
    set size in the subtree.
    """

    run: np.ndarray
    members: np.ndarray
    remaining: int
    least_size: int
    children: list["Node"] = field(default_factory=list)


def build_tree(sets: OrderedSets) -> Node:
    """Build a path-compressed trie from one or more sets."""
    order = np.array(
        sorted(
            range(len(sets.tokens)), key=lambda set_id: sets.tokens[set_id].tobytes()
        )
    )
    paths = [sets.tokens[set_id] for set_id in order]
    sizes = sets.sizes[order]
    lengths = np.array([len(path) for path in paths])
    prefix_lengths = np.array(
        [_common_prefix_length(first, second) for first, second in pairwise(paths)], int
    )

    roots: list[Node] = []
    stack = [(roots, 0, len(paths), 0)]
    while stack:
        siblings, low, high, depth = stack.pop()
        end_depth = prefix_lengths[low : high - 1].min(initial=lengths[low])
        child_start = low + np.count_nonzero(lengths[low:high] == end_depth)
        node = Node(
            paths[low][depth:end_depth],
            order[low:child_start],
            lengths[low:high].max() - depth,
            sizes[low:high].min(),
        )
        siblings.append(node)
        if child_start < high:
            split_points = (
                child_start
                + 1
                + np.flatnonzero(prefix_lengths[child_start : high - 1] == end_depth)
            )
            stack.extend(
                (node.children, *bounds, end_depth)
                for bounds in pairwise([child_start, *split_points, high])
            )
    return roots[0]


def similar_sets(
    indexed: OrderedSets,
    probes: OrderedSets,
    owned_tokens: np.ndarray,
    threshold_pct: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield indexed set ids with the probes whose Jaccard similarity is at least ``threshold_pct`` percent.

    A pair is emitted only if its first common token is in ``owned_tokens``. Overlap with a node's run is computed once
    for all sets in its subtree. A probe is pruned from a subtree as soon as its maximum possible overlap, bounded by
    the subtree's remaining tokens and its own length, cannot meet the threshold.
    """

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return 100 * overlap >= threshold_pct * (size_sum - overlap)

    postings = _Postings(probes, owned_tokens)
    num_probes = len(probes.sizes)
    stack = [
        (build_tree(indexed), np.arange(num_probes), np.zeros(num_probes, np.int64))
    ]
    while stack:
        node, active_ids, overlap = stack.pop()
        max_overlap = np.minimum(overlap + node.remaining, postings.lengths[active_ids])
        can_match = meets_threshold(
            max_overlap, probes.sizes[active_ids] + node.least_size
        )
        active_ids, overlap = active_ids[can_match], overlap[can_match]
        if not len(active_ids):
            continue
        match_counts, first_is_unowned = postings.match(node.run)
        is_eligible = (overlap > 0) | ~first_is_unowned[active_ids]
        active_ids, overlap = (
            active_ids[is_eligible],
            (overlap + match_counts[active_ids])[is_eligible],
        )
        for set_id in node.members:
            yield set_id, active_ids[
                meets_threshold(
                    overlap, probes.sizes[active_ids] + indexed.sizes[set_id]
                )
            ]
        stack.extend((child, active_ids, overlap) for child in node.children)


class _Postings:
    """Inverted index from each token to the probes that contain it."""

    def __init__(self, probes: OrderedSets, owned_tokens: np.ndarray):
        self.lengths = np.array([len(tokens) for tokens in probes.tokens])
        tokens = np.concatenate(probes.tokens)
        order = np.argsort(tokens)
        self._tokens = tokens[order]
        self._holders = np.repeat(np.arange(len(self.lengths)), self.lengths)[order]
        self._foreign = ~np.isin(self._tokens, owned_tokens)

    def match(self, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, per probe, the number of tokens shared with ``run`` and whether the first of them is unowned."""
        starts = np.searchsorted(self._tokens, run)
        counts = np.searchsorted(self._tokens, run, "right") - starts
        positions = np.arange(counts.sum())
        posting_indices = (
            np.repeat(starts - (np.cumsum(counts) - counts), counts) + positions
        )
        probe_ids = self._holders[posting_indices]
        first_positions = np.full(len(self.lengths), len(positions))
        np.minimum.at(first_positions, probe_ids, positions)
        match_counts = np.bincount(probe_ids, minlength=len(self.lengths))
        return (
            match_counts,
            np.append(self._foreign[posting_indices], False)[first_positions],
        )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.append(first[:length] != second[:length], True).argmax())
