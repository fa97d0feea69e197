"""Exact Jaccard comparison of word shingle sets, for a single pair of texts or between two blocks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from stockwright.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
)
from stockwright.llm.words import shingle_hashes, split_words

_CELLS_AT_ONCE = 1 << 21


def shingle_sets(width: int, texts: pa.Array) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    hashes, offsets = shingle_hashes(split_words(texts), width)
    return [
        group[run_start_mask(group)]
        for group in map(np.sort, np.split(hashes, offsets[1:-1]))
    ]


def word_shingles(width: int, text: bytes) -> set[tuple]:
    """Return a text's shingles as word tuples, so that hash collisions cannot affect comparisons."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(width)))) or {tuple(words)}


def meets_jaccard_threshold(threshold_pct: int, left: set, right: set) -> bool:
    """Return whether the Jaccard similarity of two sets is at least ``threshold_pct`` percent."""
    overlap = len(left & right)
    return 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)


def _iter_incidence_matrices(
    sets: list[np.ndarray], shingles: np.ndarray, batch_size: int
) -> Iterator[np.ndarray]:
    """Yield the incidence matrix of ``sets`` by sorted ``shingles``, ``batch_size`` columns at a time."""
    hashes = np.concatenate(sets)
    rows = offsets_to_parent_indices(lengths_to_offsets([len(s) for s in sets]))
    matches = np.flatnonzero(np.isin(hashes, shingles))
    matches = matches[np.argsort(hashes[matches])]
    rows = rows[matches]
    columns = np.searchsorted(shingles, hashes[matches])
    for start in range(0, len(shingles), batch_size):
        batch = slice(*np.searchsorted(columns, [start, start + batch_size]))
        matrix = np.zeros(
            (len(sets), min(batch_size, len(shingles) - start)), np.float32
        )
        matrix[rows[batch], columns[batch] - start] = 1
        yield matrix


def intersection_sizes(
    left_sets: list[np.ndarray], right_sets: list[np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of every left-right pair of sets by matrix multiplication."""
    common = np.intersect1d(np.concatenate(left_sets), np.concatenate(right_sets))
    batch_size = max(_CELLS_AT_ONCE // (len(left_sets) + len(right_sets)), 1)
    counts = np.zeros((len(left_sets), len(right_sets)), np.int64)
    for left, right in zip(
        _iter_incidence_matrices(left_sets, common, batch_size),
        _iter_incidence_matrices(right_sets, common, batch_size),
    ):
        counts += (left @ right.T).astype(np.int64)
    return counts


def find_spanning_edges(
    width: int,
    threshold_pct: int,
    texts: pa.Array,
    components: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges of the similarity graph between ``left_rows`` and ``right_rows``.

    Rows with the same ``components`` label are already connected. There are fewer edges than rows no
    matter how many pairs are similar, and only those edges are verified against the actual words.
    """
    sets, texts, components = (
        shingle_sets(width, texts),
        texts.cast(pa.binary()),
        components.copy(),
    )
    sizes = np.fromiter(map(len, sets), np.int64)
    overlaps = intersection_sizes(
        [sets[row] for row in left_rows], [sets[row] for row in right_rows]
    )
    is_similar = (100 + threshold_pct) * overlaps >= threshold_pct * (
        sizes[left_rows, None] + sizes[right_rows]
    )
    for left, mask in zip(left_rows, is_similar):
        candidates = right_rows[mask]
        while len(candidates := candidates[components[candidates] != components[left]]):
            right, candidates = candidates[0], candidates[1:]
            if meets_jaccard_threshold(
                threshold_pct,
                *(word_shingles(width, texts[row].as_py()) for row in (left, right)),
            ):
                components[components == components[right]] = components[left]
                yield left, right
