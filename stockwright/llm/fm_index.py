"""A word-level FM-index for a single shard (Ferragina and Manzini, 2000).

All operations are vectorized, so phrases are searched as one batch.
"""

import numpy as np

from stockwright.llm.arrays import lengths_to_offsets, run_start_mask

SUFFIX_SAMPLE_INTERVAL = 8


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. The last symbol must be unique.

    Uses prefix doubling: each pass doubles the prefix length and sorts only the suffixes still tied.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied):
        starts = suffix_array[tied]
        keys = rank[starts] << 32 | rank[np.minimum(starts + prefix_length, size - 1)]
        sort_order = np.argsort(keys)
        suffix_array[tied] = starts = starts[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        rank[starts] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        prefix_length *= 2
    return suffix_array


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit block for rank queries."""

    def __init__(self, flags: np.ndarray):
        packed = np.packbits(flags, bitorder="little")
        self.blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.blocks))
        self.zeros = len(flags) - self.ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.blocks[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        prefix_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(
            1
        )
        return self.ones_before[positions >> 6] + np.bitwise_count(
            self.blocks[positions >> 6] & prefix_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions by their ``bits`` to the next wavelet level, where all zeros precede all ones."""
        n_ones = self.rank(positions)
        return np.where(bits, self.zeros + n_ones, positions - n_ones)


class WaveletTree:
    """A wavelet tree for symbol rank queries, in pointer-free matrix layout with one bit vector per level."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self.levels = []
        for level in range(alphabet_size.bit_length()):
            flags = (symbols & 1 << level) != 0
            self.levels.append(BitVector(flags))
            symbols = np.concatenate(
                [symbols.compress(~flags), symbols.compress(flags)]
            )
        leaf_offsets = np.flatnonzero(run_start_mask(symbols))
        self.leaf_start = np.zeros(alphabet_size, np.int64)
        self.leaf_start[symbols[leaf_offsets]] = leaf_offsets

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Every symbol must exist in the sequence."""
        for level, bit_vector in enumerate(self.levels):
            positions = bit_vector.descend(positions, symbols >> level & 1)
        return positions - self.leaf_start[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for level, bit_vector in enumerate(self.levels):
            flags = bit_vector.get(positions)
            symbols |= flags.astype(np.int64) << level
            positions = bit_vector.descend(positions, flags)
        return symbols, positions - self.leaf_start[symbols]


class FmIndex:
    """The Burrows-Wheeler transform of positive ``symbols``, with a sampled suffix array."""

    def __init__(
        self, symbols: np.ndarray, sample_interval: int = SUFFIX_SAMPLE_INTERVAL
    ):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        self.size = len(text)
        self.first_row = lengths_to_offsets(np.bincount(text))
        self.transform = WaveletTree(text[suffix_array - 1], len(self.first_row) - 1)
        is_sampled = suffix_array % sample_interval == 0
        self.sampled_rows = BitVector(is_sampled)
        self.samples = suffix_array[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search and return each phrase's first suffix array row and match count.

        ``phrases`` holds one zero-padded phrase per row and may only use symbols present in the text.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size)
        for column in phrases.T[::-1]:
            active = np.flatnonzero((low < high) & (column > 0))
            symbols = column[active]
            low[active] = self.first_row[symbols] + self.transform.rank(
                symbols, low[active]
            )
            high[active] = self.first_row[symbols] + self.transform.rank(
                symbols, high[active]
            )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping back to the nearest sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self.sampled_rows.get(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled_rows.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self.transform.read(rows[~is_sampled])
            rows = self.first_row[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
