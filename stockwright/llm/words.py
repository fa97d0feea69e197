"""Vectorized word splitting and shingling over the UTF-8 bytes of a batch of texts."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from stockwright.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    offsets_to_parent_indices,
    scramble,
)

SHINGLE_WORDS = 5

# Lookup tables of the bytes that can be part of a word. Both include all non-ASCII characters.
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def texts_to_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and their byte offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def byte_mask(data: bytes, lookup_table: bytes) -> np.ndarray:
    """Return a boolean mask over ``data`` from a 256-entry lookup table of zeros and ones."""
    return np.frombuffer(data.translate(lookup_table), bool)


def to_binary_array(data, offsets: np.ndarray) -> pa.Array:
    """Wrap a buffer and its byte ``offsets`` as a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def dictionary_encode_slices(data, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode the slices of a buffer and return (indices, dictionary)."""
    encoded = to_binary_array(data, offsets).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, strings.to_numpy(False)), np.uint64, len(strings)
    )


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in reading order, with ASCII letters lowercased."""

    codes: np.ndarray  # vocabulary index of each word
    vocabulary: pa.Array
    bounds: np.ndarray  # offsets of each text into the words
    starts: np.ndarray  # byte offset of each word in the concatenated texts
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Words:
    """Split texts into words, where a word is a maximal run of ``word_bytes`` within one text."""
    data, offsets = texts_to_buffer(texts)
    in_word = byte_mask(data, word_bytes)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_data = data.lower().translate(
        None, bytes(b for b in range(256) if not word_bytes[b])
    )
    codes, vocabulary = dictionary_encode_slices(
        word_data, lengths_to_offsets(ends - starts)
    )
    return Words(codes, vocabulary, np.searchsorted(starts, offsets), starts, ends)


def shingle_hashes(
    words: Words, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all ``width``-word shingles and each text's offsets into them.

    A text with at least one word but fewer than ``width`` produces a single shingle of all its words.
    """
    lengths = np.diff(words.bounds)
    pad_offsets = (width - 1) * np.arange(len(words.bounds))
    padded = np.zeros(len(words.codes) + pad_offsets[-1] + width, np.uint64)
    padded[
        np.arange(len(words.codes))
        + pad_offsets[offsets_to_parent_indices(words.bounds)]
    ] = words.hashes()
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= np.uint64(0x100000001B3)
        hashes += padded[shift : shift - width]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return scramble(
        hashes[expand_ranges((words.bounds + pad_offsets)[:-1], counts)]
    ), lengths_to_offsets(counts)


def remove_word_spans(
    texts: pa.Array, spans: pa.ListArray, word_bytes: bytes
) -> pa.Array:
    """Remove sorted, disjoint (start, end) word spans from each text. Texts without spans return null.

    Separators inside a span are removed with it; those around it are preserved.
    """
    result = np.full(len(texts), None)
    rows = np.flatnonzero(spans.value_lengths().fill_null(0).to_numpy())
    affected_texts = texts.take(rows)
    data, offsets = texts_to_buffer(affected_texts)
    words = split_words(affected_texts, word_bytes)
    for i, (row, row_spans) in enumerate(zip(rows, spans.take(rows).to_pylist())):
        first_word, boundaries = words.bounds[i], [offsets[i]]
        for span in row_spans:
            boundaries += [
                words.starts[first_word + span["start"]],
                words.ends[first_word + span["end"] - 1],
            ]
        boundaries.append(offsets[i + 1])
        result[row] = b"".join(
            data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
        ).decode()
    return pa.array(result, pa.string())
