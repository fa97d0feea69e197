"""NumPy helpers for ragged arrays: many short lists stored as a flat array plus offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def scramble(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash uint64 values with SplitMix64. Each seed gives a different pseudo-random bijection."""
    mixed = values + np.uint64((seed + 1) * GOLDEN_GAMMA % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans. Empty lists sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and every element that differs from its predecessor."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_true_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in ascending order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_range_start], max_ends[np.roll(is_range_start, -1)]


def overlaps(
    starts: np.ndarray, ends: np.ndarray, ranges: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return a mask of the half-open ranges that overlap any of the sorted, disjoint ``ranges``."""
    return np.searchsorted(ranges[1], starts, "right") < np.searchsorted(
        ranges[0], ends, "left"
    )


def factorize_keys(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize a composite key, returning each element's group ID and a representative index per group."""
    order = np.lexsort(keys[::-1])
    is_group_start = np.logical_or.reduce([run_start_mask(key[order]) for key in keys])
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return group_ids, order[is_group_start]


def argsort_by_hash_group(values: np.ndarray) -> np.ndarray:
    """Return indices that group equal 64-bit hashes together, ascending within each group.

    The high bits almost always distinguish the hashes, so the index is packed into the low bits for
    a plain sort. Falls back to the slower stable argsort if the high bits collide.
    """
    index_mask = (1 << len(values).bit_length()) - 1
    packed = np.sort(values.view(np.int64) & ~index_mask | np.arange(len(values)))
    order = packed & index_mask
    if np.array_equal(run_start_mask(packed - order), run_start_mask(values[order])):
        return order
    return np.argsort(values, kind="stable")


def find_previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each 64-bit hash's previous occurrence, or -1 if there is none."""
    order = argsort_by_hash_group(values)
    previous = np.empty(len(values), np.int64)
    previous[order] = np.where(run_start_mask(values[order]), -1, np.roll(order, 1))
    return previous


def count_range_coverage(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open ranges that cover each position in ``[0, size)``."""
    is_nonempty = starts < ends
    n_starts, n_ends = (
        np.bincount(edges[is_nonempty], minlength=size)[:size]
        for edges in (starts, ends)
    )
    return np.cumsum(n_starts - n_ends)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    run_starts = np.flatnonzero(run_start_mask(values))
    return values[run_starts], np.diff(run_starts, append=len(values))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten an Arrow list array into parent row indices and values."""
    return (
        offsets_to_parent_indices(
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
        ),
        lists.flatten(),
    )


def build_list_array(row_indices: np.ndarray, n_rows: int, values) -> pa.ListArray:
    """Build an Arrow list array from values and their sorted row indices."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def records(**fields) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
