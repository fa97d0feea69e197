"""Vectorized SuperMinHash signatures (Ertl, 2017) for a batch of sets.

Each element generates its own permutation of the signature's slots. Its candidate value for the slot
at rank j is j plus a random fraction, and each slot keeps the minimum. As with MinHash, two sets match
in a slot with probability equal to their Jaccard similarity, but an element that supplies the minimum
for one slot is unlikely to do so for another, which lowers the variance.
"""

import numpy as np

from stockwright.llm.arrays import offsets_to_parent_indices, scramble

_UNSET = np.uint64(2**64 - 1)
_FRACTION_BITS = np.uint64(48)


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute one signature row of ``n_slots`` values for each set of 64-bit ``elements``.

    All permutations advance together, one Fisher-Yates swap per rank. A set exits early once all its
    slots are filled, since later ranks only produce larger values. Large sets exit after the first rank.
    """
    set_ids, perm_starts, permutations = (
        offsets_to_parent_indices(offsets),
        np.zeros(len(elements), np.int64),
        None,
    )
    signatures = np.full((len(offsets) - 1, n_slots), _UNSET)
    active_sets = np.flatnonzero(np.diff(offsets))
    for rank in range(n_slots):
        hashes = scramble(elements, rank)
        slot = swap_idx = rank + (
            (hashes & np.uint64(2**24 - 1)).astype(np.int64) * (n_slots - rank) >> 24
        )
        if rank:
            slot = permutations[perm_starts + swap_idx]
            permutations[perm_starts + swap_idx] = permutations[perm_starts + rank]
        candidates = np.uint64(rank) << _FRACTION_BITS | hashes >> np.uint64(24)
        np.minimum.at(signatures.reshape(-1), set_ids * n_slots + slot, candidates)

        remaining_sets = active_sets[signatures[active_sets].max(axis=1) == _UNSET]
        if not len(remaining_sets):
            break
        if len(remaining_sets) < len(active_sets):
            is_active = np.isin(set_ids, remaining_sets, kind="table")
            elements, set_ids, perm_starts, swap_idx = (
                arr[is_active] for arr in (elements, set_ids, perm_starts, swap_idx)
            )
            active_sets = remaining_sets
        if not rank:
            # Allocate permutations after the first rank, so large sets that have exited never need them.
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(elements)
            )
            perm_starts = np.arange(len(elements)) * n_slots
            permutations[perm_starts + swap_idx] = 0
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one signed 64-bit LSH key per signature and band. Each band uses a different hash seed."""
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(signatures), 1))
    for values in np.moveaxis(signatures.reshape(len(signatures), n_bands, -1), 2, 0):
        keys = scramble(keys) ^ values
    return scramble(keys).view(np.int64)
