"""Task-local steps of an exact Jaccard join: generate candidate pairs from posting lists and count their overlaps.

When all sets use the same token order, two similar sets must share a token in their prefixes
(Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). Index-level and answer-level skipping
follow Wang et al., "Leveraging set relations in exact set similarity join", 2017.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from shoptrail.llm.ragged import Ragged, expand_ranges, run_starts

Pairs = tuple[np.ndarray, np.ndarray]

_LOW_32_MASK = (1 << 32) - 1


class JaccardThreshold:
    """A minimum Jaccard similarity, stored as the fraction ``shared / whole`` to avoid rounding errors in bounds."""

    def __init__(self, similarity: float):
        if not 0.001 <= similarity <= 1:
            raise ValueError(
                f"A similarity threshold lies between 0.001 and 1, not at {similarity}"
            )
        self.shared, self.whole = (
            Fraction(similarity).limit_denominator(10_000).as_integer_ratio()
        )

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a similar set (length filter)."""
        return -(-size * self.shared // self.whole)

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the length of the prefix that any similar set must overlap (prefix filter)."""
        return size - self.smallest_partner(size) + 1

    def least_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap at which two sets of these sizes are similar."""
        return -(-(size + other_size) * self.shared // (self.shared + self.whole))

    def largest_partner(self, size: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set if the first shared token is at ``position`` (positional filter)."""
        return (size - position) * (self.shared + self.whole) // self.shared - size


def generate_candidate_pairs(
    list_keys: np.ndarray,
    sizes: np.ndarray,
    positions: np.ndarray,
    threshold: JaccardThreshold,
) -> Iterator[Pairs]:
    """Yield bounded batches of entry pairs that share a posting list and pass the length and positional filters.

    An entry records a set's size and the position of the list's token in that set. Each list is split into blocks by
    set size, each sorted by position. A probe scans only blocks of eligible sizes, and stops in each at
    the first entry past the maximum position, so entries that fail the filters are never scanned.
    """
    order = np.lexsort((positions, sizes, list_keys))
    sizes = sizes[order].astype(np.int64)
    positions = positions[order].astype(np.int64)
    list_keys = np.cumsum(run_starts(list_keys[order])) << 32
    is_block_start = run_starts(list_keys | sizes)
    block_starts = np.flatnonzero(is_block_start)
    block_keys = (list_keys | sizes)[block_starts]
    entry_keys = (np.cumsum(is_block_start) - 1) << 32 | positions

    first_block = np.searchsorted(
        block_keys, list_keys | threshold.smallest_partner(sizes)
    )
    end_block = np.searchsorted(
        block_keys,
        list_keys | threshold.largest_partner(sizes, positions).clip(0, sizes),
        "right",
    )
    for probe, block in expand_ranges(first_block, end_block):
        block_set_size = sizes[block_starts[block]]
        max_position = block_set_size - threshold.least_overlap(
            sizes[probe], block_set_size
        )
        scan_end = np.searchsorted(entry_keys, block << 32 | max_position, "right")
        for scan_idx, entry_idx in expand_ranges(
            block_starts[block], np.minimum(scan_end, probe)
        ):
            yield order[probe[scan_idx]], order[entry_idx]


def distinct_pairs(pair_batches: Iterator[Pairs], set_ids: np.ndarray) -> Pairs:
    """Map entry pairs to deduplicated set pairs, with the higher set index first and self-pairs removed."""
    packed_batches = [np.empty(0, np.int64)]
    for left, right in pair_batches:
        left, right = set_ids[left], set_ids[right]
        packed_batches.append(
            _distinct(
                (np.maximum(left, right) << 32 | np.minimum(left, right))[left != right]
            )
        )
    pairs = _distinct(np.concatenate(packed_batches))
    return pairs >> 32, pairs & _LOW_32_MASK


def count_overlaps(sets: Ragged, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the intersection size of each pair of sorted sets.

    Only some sets have their overlaps computed in full. A set that is close to one of these pivots reuses
    the pivot's counts, adjusting them only for the tokens added or removed relative to the pivot.
    """
    sets = Ragged(np.unique(sets.values, return_inverse=True)[1], sets.offsets)
    membership_keys = sets.owners() << 32 | sets.values

    def contains(set_ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        lookup_keys = set_ids << 32 | tokens
        return (
            membership_keys.take(
                np.searchsorted(membership_keys, lookup_keys), mode="clip"
            )
            == lookup_keys
        )

    def difference(set_ids: np.ndarray, other_ids: np.ndarray) -> Ragged:
        selected = sets.take(set_ids)
        return selected.where(~contains(selected.per_value(other_ids), selected.values))

    def count_shared(
        tokens: Ragged, rows: np.ndarray, set_ids: np.ndarray
    ) -> np.ndarray:
        counts = np.zeros(len(rows), np.int64)
        for pair_idx, token_idx in expand_ranges(
            tokens.offsets[rows], tokens.offsets[rows + 1]
        ):
            np.add.at(
                counts,
                pair_idx[contains(set_ids[pair_idx], tokens.values[token_idx])],
                1,
            )
        return counts

    dependents, pivots = _assign_pivots(left, right, len(sets))
    added = difference(dependents, pivots)
    removed = difference(pivots, dependents)
    near_pivot = np.flatnonzero(added.sizes + removed.sizes < sets.sizes[dependents])
    base_ids = np.arange(len(sets))
    delta_idx = np.full(len(sets), -1)
    base_ids[dependents[near_pivot]], delta_idx[dependents[near_pivot]] = (
        pivots[near_pivot],
        near_pivot,
    )

    base_pairs, inverse = np.unique(base_ids[left] << 32 | right, return_inverse=True)
    overlaps = count_shared(sets, base_pairs >> 32, base_pairs & _LOW_32_MASK)[inverse]
    has_delta = delta_idx[left] >= 0
    delta_rows = delta_idx[left[has_delta]]
    right_ids = right[has_delta]
    overlaps[has_delta] += count_shared(added, delta_rows, right_ids) - count_shared(
        removed, delta_rows, right_ids
    )
    return overlaps


def _assign_pivots(left: np.ndarray, right: np.ndarray, num_sets: int) -> Pairs:
    """Pick a pivot for each set with several pairs: its highest-degree neighbour, which is the most representative."""
    rank = np.bincount(
        np.concatenate([left, right]), minlength=num_sets
    ) << 32 | np.arange(num_sets)
    best_rank = rank.copy()
    np.maximum.at(best_rank, left, rank[right])
    np.maximum.at(best_rank, right, rank[left])
    dependents = np.flatnonzero(
        (best_rank != rank) & (np.bincount(left, minlength=num_sets) > 2)
    )
    return dependents, best_rank[dependents] & _LOW_32_MASK


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]
