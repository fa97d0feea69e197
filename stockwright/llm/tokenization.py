"""Corpus tokenization with chunk-level caching.

A tokenizer first splits text into pre-tokens and never merges across them. Texts can therefore be
split into chunks at guaranteed pre-token boundaries, and each task tokenizes a distinct chunk only once.
"""

import json
import os
import re
import string
from codecs import charmap_decode
from collections.abc import Callable
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from stockwright.llm.arrays import lengths_to_offsets
from stockwright.llm.words import dictionary_encode_slices, byte_mask, texts_to_buffer

MAX_CACHE_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = (
    130  # memory overhead of a Python dict entry, including its key and value
)
_CHUNKS_PER_CALL = 2000

# Pre-tokenization regex for vocabularies that use end-of-word markers and drop whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizer and pre-tokenizer configs, in tokenizer file format, for which chunking is safe.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
BYTE_SPLITTING = {
    "normalizer": None,
    "pre_tokenizer": _BYTE_LEVEL | {"use_regex": True},
}
WORD_SPLITTING = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            _BYTE_LEVEL | {"use_regex": False},
        ],
    },
}

_LETTER = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_PUNCTUATION = bytes(chr(byte) in ".,;:!?#$%&*" for byte in range(256))
_SPACE = bytes(chr(byte) in " \n" for byte in range(256))
# Bytes that cannot start a special token, such as <|endoftext|>, or a Unicode whitespace character.
_SAFE_NON_SPACE = bytes(
    byte > 0x20 and byte not in b"<\xc2\xe1\xe2\xe3" for byte in range(256)
)

# A word of Latin-1 letters is a single pre-token under both splitting configs and is unchanged by NFC.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies map printable bytes to their Latin-1 characters and the rest to U+0100 onward.
_NON_PRINTABLE_BYTES = dict(zip([*range(0x21), *range(0x7F, 0xA1), 0xAD], count(0x100)))
_BYTE_ALPHABET = "".join(
    chr(_NON_PRINTABLE_BYTES.get(byte, byte)) for byte in range(256)
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file on the driver so that its content can be serialized with the tasks."""
    return Path(path).read_text("utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, leaving parallelism to Spark."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_chunks(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Split texts into chunks and return (dictionary codes, distinct chunks, per-text chunk offsets).

    A chunk ends before a space or newline that is followed by a ``_SAFE_NON_SPACE`` byte, after such a
    newline, and between an ASCII letter and punctuation.
    """
    data, offsets = texts_to_buffer(texts)
    is_boundary = np.zeros(len(data) + 2, bool)
    is_boundary[offsets] = True
    next_is_safe = byte_mask(data, _SAFE_NON_SPACE)[1:] & ~is_boundary[1 : len(data)]
    n_pairs = len(next_is_safe)
    is_boundary[:n_pairs] |= byte_mask(data, _SPACE)[:-1] & next_is_safe
    is_boundary[1 : n_pairs + 1] |= (
        np.frombuffer(data, np.uint8)[:-1] == ord("\n")
    ) & next_is_safe
    is_boundary[1 : n_pairs + 1] |= (
        byte_mask(data, _LETTER)[:-1] & byte_mask(data, _PUNCTUATION)[1:]
    )
    boundaries = np.flatnonzero(is_boundary)
    codes, chunks = dictionary_encode_slices(data, boundaries)
    return (
        codes,
        chunks.cast(pa.large_string()).to_numpy(False).tolist(),
        np.searchsorted(boundaries, offsets),
    )


def matches_splitting_config(definition: str, splitting_config: dict) -> bool:
    """Return whether a tokenizer uses this config and has no added token that chunking could alter."""
    config = json.loads(definition)
    added_tokens = config["added_tokens"]
    codes, _, _ = split_chunks(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        all(config[key] == expected for key, expected in splitting_config.items())
        and not config["model"].get("dropout")
        and len(codes) == len(added_tokens)
        and all(
            token["content"].startswith("<") and token["content"].endswith(">")
            for token in added_tokens
        )
        and not any(
            t[flag]
            for t in added_tokens
            for flag in ("lstrip", "rstrip", "single_word", "normalized")
        )
    )


def plain_pre_token(chunk: str) -> str | None:
    """Return the byte-level pre-token for a chunk that is a single plain word, otherwise None."""
    if not _PLAIN_WORD.fullmatch(chunk):
        return None
    return charmap_decode(chunk.encode(), None, _BYTE_ALPHABET)[0]


class ChunkCache:
    """Per-task cache of results keyed by chunk, cleared when it exceeds ``MAX_CACHE_BYTES``."""

    def __init__(self, compute: Callable[[list[str]], list]):
        self._compute = compute
        self._known = {}
        self._size = 0

    def __call__(self, chunks: list[str]) -> list:
        if self._size > MAX_CACHE_BYTES:
            self._known, self._size = {}, 0
        cache = self._known
        misses = [chunk for chunk in chunks if chunk not in cache]
        for start in range(0, len(misses), _CHUNKS_PER_CALL):
            batch = misses[start : start + _CHUNKS_PER_CALL]
            cache.update(zip(batch, self._compute(batch)))
        self._size += _CACHE_ENTRY_BYTES * len(misses) + 4 * sum(map(len, misses))
        return list(map(cache.__getitem__, chunks))


class Encoder:
    """Encodes texts to exactly the token ids the tokenizer produces, without adding special tokens.

    ``use_chunking`` requires a tokenizer that matches ``BYTE_SPLITTING`` or ``WORD_SPLITTING``. Plain
    words then skip normalization and pre-tokenization, which cost more than the BPE merges themselves.
    """

    def __init__(self, definition: str, use_chunking: bool):
        self._tokenizer = load_tokenizer(definition)
        self._memo = ChunkCache(self._encode_chunks) if use_chunking else None

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        has_normalizer = self._tokenizer.normalizer is not None
        words = (
            [chunk.lstrip(" ").lower() for chunk in chunks]
            if has_normalizer
            else chunks
        )
        pre_tokens = list(map(plain_pre_token, words))
        fallback_ids = iter(
            self._encode(
                [chunk for chunk, pre_token in zip(chunks, pre_tokens) if not pre_token]
            )
        )
        return self._packed(
            [
                [t.id for t in tokenize(pre_token)] if pre_token else next(fallback_ids)
                for pre_token in pre_tokens
            ]
        )

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    @staticmethod
    def _packed(ids: list[list[int]]) -> list[bytes]:
        packed = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        byte_offsets = (
            4 * lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
        ).tolist()
        return [packed[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if self._memo:
            codes, chunks, offsets = split_chunks(texts)
            packed, byte_offsets = texts_to_buffer(
                pa.array(self._memo(chunks), pa.large_binary()).take(codes)
            )
            byte_offsets = byte_offsets[offsets]
        else:
            encoded = self._packed(self._encode(texts.fill_null("").to_pylist()))
            packed, byte_offsets = texts_to_buffer(pa.array(encoded, pa.large_binary()))
        return np.frombuffer(packed, "<u4"), byte_offsets // 4
