"""Compact windows (Peng, Wang and Deng, 2023): space-efficient MinHash for every run in a text.

A run is ``width`` consecutive tokens, identified by its start position. In the Cartesian tree of a
text's token hashes, each node is the minimum of all runs that contain it and lie within its subtree.
One window per node with a wide enough subtree therefore covers all runs, using about 2 / ``width``
windows per token.
"""

import numpy as np

from stockwright.llm.arrays import (
    count_range_coverage,
    argsort_by_hash_group,
    merge_ranges,
    scramble,
    run_start_mask,
)
from stockwright.llm.run_probes import first_distinct_windows, count_distinct_per_window

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_HASH_MULTIPLIER = 0x9E3779B1


def find_cartesian_tree_nodes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return (start, node, end) for the subtrees of each text's tree that span at least ``width`` tokens.

    All trees are built together, level by level. Ties are broken by a hash of the position, so a
    text that repeats one word produces a balanced tree rather than a degenerate one.
    """
    tiebreakers = (
        np.arange(len(hashes), dtype=np.uint64) * np.uint64(_HASH_MULTIPLIER)
        & _LOW_32_BITS_MASK
    )
    priorities = np.append(hashes & ~_LOW_32_BITS_MASK | tiebreakers, np.uint64(0))
    spans = np.column_stack([offsets[:-1], offsets[1:]])
    nodes = [np.empty((3, 0), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        minima = np.minimum.reduceat(priorities[: spans[-1, 1] + 1], spans.ravel())[::2]
        centres = (
            minima * np.uint64(pow(_HASH_MULTIPLIER, -1, 2**32)) & _LOW_32_BITS_MASK
        ).astype(np.int64)
        nodes.append(np.stack([spans[:, 0], centres, spans[:, 1]]))
        spans = np.column_stack(
            [spans[:, 0], centres, centres + 1, spans[:, 1]]
        ).reshape(-1, 2)
    nodes = np.concatenate(nodes, axis=1)
    return nodes[:, np.argsort(nodes[1])]


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted (start, end, centre) windows. Runs in ``[start, end)`` have the centre's hash as MinHash.

    Adjacent windows with the same hash, which occur in repetitive text, are merged.
    """
    low, centres, high = find_cartesian_tree_nodes(hashes, offsets, width)
    starts = np.maximum(low, centres - width + 1)
    ends = np.minimum(centres, high - width) + 1
    is_window_start = run_start_mask(hashes[centres])
    is_window_start[1:] |= starts[1:] != ends[:-1]
    return (
        starts[is_window_start],
        ends[np.roll(is_window_start, -1)],
        centres[is_window_start],
    )


def find_covered_ranges(
    starts: np.ndarray, ends: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal ranges covered by at least ``min_count`` intervals (the interval join)."""
    starts = np.sort(starts)[min_count - 1 :]
    ends = np.sort(ends)[: len(starts)]
    return merge_ranges(starts[starts < ends], ends[starts < ends])


def fingerprints(tokens: np.ndarray, runs: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive, signed 64-bit hash of the tokens in each run."""
    hashes = np.zeros(len(runs), np.uint64)
    for offset, multiplier in enumerate(
        scramble(np.arange(width, dtype=np.uint64)) | np.uint64(1)
    ):
        hashes += tokens[offset:][runs] * multiplier
    return hashes.view(np.int64)


def _find_runs_missing_token(
    left: np.ndarray, right: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each ``left`` token, return the range of runs covering it in which it is missing from ``right``."""
    interleaved = np.column_stack([right, left]).ravel()
    order = argsort_by_hash_group(interleaved)
    # Encode (token, position) as one sort key, spacing distinct tokens far enough apart that no run spans two.
    keys = np.cumsum(run_start_mask(interleaved[order])) * (len(left) + width) + (
        order >> 1
    )
    is_left = (order & 1).astype(bool)
    left_idx = np.flatnonzero(is_left)
    right_keys = np.concatenate([[-width], keys[~is_left], [keys[-1] + width]])
    prev_right_idx = left_idx - np.arange(len(left_idx))
    positions = order[left_idx] >> 1
    keys = keys[left_idx]
    starts, ends = np.empty((2, len(left)), np.int64)
    starts[positions] = (
        positions - np.minimum(keys - right_keys[prev_right_idx], width) + 1
    )
    ends[positions] = (
        positions + np.minimum(right_keys[prev_right_idx + 1] - keys, width) - width + 1
    )
    return starts, ends


def compare_runs(
    left: np.ndarray,
    right: np.ndarray,
    runs: np.ndarray,
    width: int,
    threshold_pct: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Verify ``runs`` of two aligned token arrays by the Jaccard similarity of their token sets.

    Returns whether each run is an exact match, and the range within it from the first to the last
    shared token. That range is empty unless the similarity is at least ``threshold_pct``.
    """
    mismatch_counts = np.append(0, np.cumsum(left != right))
    is_exact = mismatch_counts[runs + width] == mismatch_counts[runs]
    begin = np.zeros(len(runs), np.int64)
    end = is_exact * width
    inexact = np.flatnonzero(~is_exact)
    if not len(inexact):
        return is_exact, begin, end

    # Each token contributes to a range of runs, so all runs are scored in one pass regardless of width.
    is_covered = (
        count_range_coverage(runs[inexact], runs[inexact] + width, len(left)) > 0
    )
    left, right, runs = (
        left[is_covered],
        right[is_covered],
        np.cumsum(is_covered)[runs[inexact]] - 1,
    )
    distinct_starts = first_distinct_windows(left, width)
    missing_starts, missing_ends = _find_runs_missing_token(left, right, width)
    n_left = count_range_coverage(distinct_starts, np.arange(len(left)) + 1, len(left))[
        runs
    ]
    n_missing = count_range_coverage(
        np.maximum(distinct_starts, missing_starts), missing_ends, len(left)
    )[runs]
    is_similar = 100 * (n_left - n_missing) >= threshold_pct * (
        count_distinct_per_window(right, runs, width) + n_missing
    )
    similar, runs = inexact[is_similar], runs[is_similar]

    def find_first_shared(offsets: range) -> np.ndarray:
        shared_offsets = np.full(len(runs), offsets[0])
        pending = np.arange(len(runs))
        for offset in offsets:
            starts = runs[pending]
            is_missing = (missing_starts[starts + offset] <= starts) & (
                starts < missing_ends[starts + offset]
            )
            shared_offsets[pending[~is_missing]] = offset
            pending = pending[is_missing]
        return shared_offsets

    begin[similar], end[similar] = (
        find_first_shared(range(width)),
        find_first_shared(range(width)[::-1]) + 1,
    )
    return is_exact, begin, end
