"""Prefix filtering for token windows: any similar window must contain one of a few prefix tokens.

With a window's tokens sorted rarest first, a candidate missing the whole prefix cannot meet the
similarity threshold. Tokens absent from earlier documents sort first and produce no candidates, so
most windows need no lookup at all.
"""

import numpy as np

from stockwright.llm.arrays import (
    count_range_coverage,
    expand_ranges,
    find_previous_occurrences,
)

_WINDOW_BATCH_SIZE = 4096


def sliding_windows(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start position of every window. Each list must have at least ``width`` tokens."""
    return expand_ranges(offsets[:-1], np.diff(offsets) - width + 1)


def first_distinct_windows(tokens: np.ndarray, width: int) -> np.ndarray:
    """For each token, return the first window that contains it but no earlier occurrence of it.

    The last such window starts at the token itself.
    """
    return (
        np.maximum(find_previous_occurrences(tokens), np.arange(len(tokens)) - width)
        + 1
    )


def count_distinct_per_window(
    tokens: np.ndarray, windows: np.ndarray, width: int
) -> np.ndarray:
    """Count the distinct tokens in each window."""
    ends = np.arange(len(tokens)) + 1
    return count_range_coverage(
        first_distinct_windows(tokens, width), ends, len(tokens)
    )[windows]


def min_window_sizes(tokens: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """For each token, return the minimum distinct token count over the windows that contain it."""
    windows = sliding_windows(offsets, width)
    sizes = np.full(len(tokens), width, np.int32)
    sizes[windows] = count_distinct_per_window(tokens, windows, width)
    min_sizes = sizes.copy()
    for shift in range(1, width):
        np.minimum(min_sizes[shift:], sizes[:-shift], out=min_sizes[shift:])
    return min_sizes


def select_prefix_tokens(
    tokens: np.ndarray,
    n_postings: np.ndarray,
    min_sizes: np.ndarray,
    windows: np.ndarray,
    width: int,
    threshold_pct: int,
) -> np.ndarray:
    """Select the tokens that could be the rarest one a window shares with a similar window.

    Each token has ``n_postings`` occurrences to probe, in windows of at least ``min_sizes`` distinct
    tokens. Returns two rows: indices into ``windows`` and token positions.
    """
    prefixes = [np.empty((2, 0), np.int64)]
    for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
        positions = windows[start : start + _WINDOW_BATCH_SIZE, None] + np.arange(width)
        positions = np.take_along_axis(
            positions, np.lexsort((tokens[positions], n_postings[positions])), axis=1
        )
        rank = np.zeros(positions.shape, np.int64)
        np.cumsum(
            tokens[positions[:, 1:]] != tokens[positions[:, :-1]],
            axis=1,
            out=rank[:, 1:],
        )
        size = rank[:, -1:] + 1
        max_overlap = size - rank
        min_union = size + np.maximum(min_sizes[positions] - max_overlap, 0)
        rows, cols = np.nonzero(
            (n_postings[positions] > 0)
            & (100 * max_overlap >= threshold_pct * min_union)
        )
        prefixes.append(np.stack([start + rows, positions[rows, cols]]))
    return np.concatenate(prefixes, axis=1)
