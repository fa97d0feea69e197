import json
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from stockwright.llm import queries
from stockwright.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack_pieces,
)
from stockwright.llm.token_counts import count_tokens, whole_tokens
from stockwright.llm.tokenization import (
    Encoder,
    read_tokenizer_definition,
    tokenizer_path,
)
from tests.llm.support import (
    to_multiset,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

BYTES, WORDS = map(
    tokenizer_path, (queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER)
)

# Text fragments that exercise edge cases in pre-tokenization and normalization.
EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    " ",
    "　",
    "\x00",
]
EDGE_CASE_FRAGMENTS += [
    *"aZ7'.,!#<>|éİΣ中😀̸́﻿",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|startoftext|>",
]
ODD = [
    (1, None),
    (2, ""),
    (3, "twice"),
    (3, "twice"),
    (None, "no id"),
    (4, generate_text(1, 60_000)),
    (5, "é" * 9000),
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = Random(1)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(count)
    ]


def get_reference_token_ids(path: str, texts) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def get_sequence_lengths(packed_rows) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("path", [BYTES, WORDS])
@pytest.mark.parametrize("by_chunks", [True, False])
def test_encoder_matches_reference_tokenizer(path, by_chunks):
    texts = generate_edge_case_texts(20_000)
    ids, offsets = Encoder(read_tokenizer_definition(path), by_chunks)(pa.array(texts))
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == get_reference_token_ids(path, texts)


def test_whole_tokens_excludes_entries_unreachable_by_bpe_merges():
    definition = json.loads(read_tokenizer_definition(BYTES)) | {"added_tokens": []}
    vocab = ["a", "b", "c", "bc", "ab", "abc"]
    definition["model"]["vocab"] = {
        token: token_id for token_id, token in enumerate(vocab)
    }
    definition["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    assert whole_tokens(json.dumps(definition)) == set(vocab) - {"abc"}


def test_edge_case_token_counts_match_reference_tokenizer(spark):
    docs = ODD + list(enumerate(generate_edge_case_texts(5000), 10))
    counts_df = count_tokens(
        with_conflicting_columns(table(spark, docs)).selectExpr("*", "'x' N_Tokens"),
        BYTES,
    )
    doc_ids, texts = zip(*docs)
    expected = [
        (doc_id, len(ids), "mine")
        for doc_id, ids in zip(doc_ids, get_reference_token_ids(BYTES, texts))
    ]
    assert to_multiset(counts_df.select("doc_id", "n_tokens", "`a.b`")) == to_multiset(
        expected
    )
    assert count_tokens(table(spark, []), BYTES).count() == 0
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(table(spark, []), WORDS)


def test_token_count_job_matches_reference_tokenizer(spark, samples):
    doc_ids, texts = zip(
        *read_sample_rows(samples / "sf0.01", "documents", "doc_id", "text")
    )
    counts = map(len, get_reference_token_ids(BYTES, texts))
    expected = [
        (doc_id, len(text.encode()), n, n > 1024)
        for doc_id, text, n in zip(doc_ids, texts, counts)
    ]
    assert to_multiset(
        queries.document_token_counts(spark, str(samples / "sf0.01"))
    ) == to_multiset(expected)


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert pack_best_fit([6, 7, 3, 4, 1], 10) == ([0, 1, 1, 0, 2], [0, 0, 7, 6, 0])


def test_underfilled_bins_are_merged_hierarchically(spark):
    rng = Random(1)
    lengths = [min(int(rng.lognormvariate(3, 1)) + 1, 256) for _ in range(3000)]
    pieces_df = table(spark, enumerate(lengths), "item BIGINT, length INT")
    packed_rows = pack_pieces(
        pieces_df, capacity=256, group_items=60, fan_in=4
    ).collect()
    sequence_lengths = get_sequence_lengths(packed_rows)
    assert to_multiset((row.item, row.length) for row in packed_rows) == to_multiset(
        enumerate(lengths)
    )
    # Without merging, each of the 51 groups would waste half a bin.
    assert (
        max(sequence_lengths) <= 256 and len(sequence_lengths) <= sum(lengths) / 256 + 5
    )


def test_all_underfilled_bins_with_long_pieces_are_repacked(spark):
    lengths = [150, 106] * 600
    pieces_df = table(spark, enumerate(lengths), "item BIGINT, length INT")
    packed_rows = pack_pieces(pieces_df, capacity=256, group_items=100).collect()
    sequence_lengths = get_sequence_lengths(packed_rows)
    assert to_multiset((row.item, row.length) for row in packed_rows) == to_multiset(
        enumerate(lengths)
    )
    # A group's excess pieces of one length can only be paired with pieces from other groups.
    assert sequence_lengths == [256] * 600


def test_packing_terminates_when_no_bins_can_be_merged(spark):
    pieces_df = table(spark, [(129,)] * 300, "length INT")
    assert (
        get_sequence_lengths(
            pack_pieces(pieces_df, capacity=256, group_items=60).collect()
        )
        == [129] * 300
    )


def test_packing_round_trips_edge_case_documents(spark):
    docs = [*ODD, (6, "a " * 4095), (7, "a " * 4096)]
    packed_df = pack_pieces(
        tokenize_and_split(with_conflicting_columns(table(spark, docs)), WORDS, 1)
    )
    unpacked = []
    for row in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == row.length <= 4096
        unpacked += zip(row.doc_ids, map(tuple, np.split(ids, row.offsets[1:])))
    tokenized_docs = [
        (doc[0], (*ids, 1))
        for doc, ids in zip(
            docs, get_reference_token_ids(WORDS, [doc[1] for doc in docs])
        )
    ]
    expected = [
        (doc_id, ids[pos : pos + 4096])
        for doc_id, ids in tokenized_docs
        for pos in range(0, len(ids), 4096)
    ]
    assert to_multiset(unpacked) == to_multiset(expected)
    assert [len(ids) for doc_id, ids in expected if doc_id in (6, 7)] == [4096, 4096, 1]


def test_packing_accepts_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_pieces(tokenize_and_split(table(spark, []), WORDS, 1)).count() == 0
    with pytest.raises(PySparkException, match="within 0 and 4096"):
        pack_pieces(table(spark, [(4097,)], "length INT"))


def test_packing_job_preserves_tokens_and_is_near_optimal(spark, samples):
    doc_ids, texts = zip(
        *read_sample_rows(samples / "sf0.01", "documents", "doc_id", "text")
    )
    expected = []
    for doc_id, ids in zip(doc_ids, get_reference_token_ids(WORDS, texts)):
        pieces = np.split(np.array([*ids, 1], "<u4"), range(4096, len(ids) + 1, 4096))
        expected += [
            (doc_id, n, 4096 * n, len(piece), zlib.crc32(piece))
            for n, piece in enumerate(pieces)
        ]
    packed_rows = queries.packed_pieces(spark, str(samples / "sf0.01")).collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(expected)
    sequence_lengths = get_sequence_lengths(packed_rows)
    assert (
        max(sequence_lengths) <= 4096
        and len(sequence_lengths) <= sum(sequence_lengths) / 4096 + 2
    )
