"""Exact token counts for byte-level BPE, without materializing the tokens.

Most pre-tokens in a corpus are single vocabulary entries. Vocabulary membership does not guarantee that
the BPE merges produce that entry, so this is verified once per tokenizer before the job runs. Tasks
count verified pre-tokens as one token and run the merges only on the rest. No shuffle is required.
"""

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockwright.llm.arrays import records, sum_lists
from stockwright.llm.batches import with_kernel_columns, sanitize_utf8
from stockwright.llm.tokenization import (
    BYTE_SPLITTING,
    ChunkCache,
    load_tokenizer,
    plain_pre_token,
    read_tokenizer_definition,
    split_chunks,
    matches_splitting_config,
)


@lru_cache(maxsize=4)
def whole_tokens(definition: str) -> frozenset[str]:
    """Return the vocabulary entries that the BPE merges encode as exactly one token."""
    tokenizer = load_tokenizer(definition)
    tokenize = tokenizer.model.tokenize
    return frozenset(
        entry for entry in tokenizer.get_vocab(False) if len(tokenize(entry)) == 1
    )


class _TokenCounter:
    def __init__(self, definition: str, single_tokens: frozenset[str]):
        self._tokenizer = load_tokenizer(definition)
        self._whole = single_tokens
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = self._tokenizer.model.tokenize
        self._memo = ChunkCache(lambda chunks: map(self._count_chunk, chunks))

    def _count_pre_token(self, pre_token: str) -> int:
        return 1 if pre_token in self._whole else len(self._merge(pre_token))

    def _count_chunk(self, chunk: str) -> int:
        if pre_token := plain_pre_token(chunk):
            return self._count_pre_token(pre_token)
        if any(map(chunk.__contains__, self._added)):
            return len(self._tokenizer.encode(chunk, add_special_tokens=False))
        return sum(
            self._count_pre_token(pre_token) for pre_token, _ in self._split(chunk)
        )

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        codes, chunks, offsets = split_chunks(texts)
        return records(
            n_tokens=sum_lists(np.array(self._memo(chunks), np.int64)[codes], offsets)
        )


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of the full ``text``, excluding BOS and EOS.

    A special token appearing literally in a text counts as one token. Null or empty text counts as 0.
    Rows are counted independently, so duplicate rows, null ids and empty input are supported. An
    existing ``n_tokens`` column is overwritten; all other columns are preserved.

    Raises ValueError if the tokenizer is not plain byte-level BPE.
    """
    definition = read_tokenizer_definition(tokenizer_file)
    if not matches_splitting_config(definition, BYTE_SPLITTING):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
    make_counter = partial(_TokenCounter, definition, whole_tokens(definition))
    return with_kernel_columns(
        docs, [sanitize_utf8()], make_counter, "n_tokens BIGINT", slice_bytes=4 << 20
    )
