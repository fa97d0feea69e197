"""Detect and remove evaluation benchmark text from training documents.

Each task splits its documents into shards of a few megabytes and builds a word-level FM-index per
shard. It searches the index for all benchmark n-grams, locates the matches, and merges overlapping
matches into removal spans. Documents are never shuffled, so neither a hot source nor a passage
shared by a third of the documents can cause data skew.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    merge_ranges,
    build_list_array,
    offsets_to_parent_indices,
    records,
)
from stockwright.llm.batches import with_kernel_columns, sanitize_utf8
from stockwright.llm.documents import wrap_rows, unwrap_rows
from stockwright.llm.fm_index import FmIndex
from stockwright.llm.words import ALPHANUMERIC, remove_word_spans, split_words
from stockwright.llm.workspace import workspace

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

_SEPARATOR, _FIRST_WORD = 1, 2
_SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


class BenchmarkNgramIndex(NamedTuple):
    """Inverted index from distinct word n-grams to the benchmark items that contain them."""

    vocabulary: pa.Array
    windows: np.ndarray  # One n-gram per row, as vocabulary indices padded with -1
    item_bounds: np.ndarray  # Offsets into ``items`` for each n-gram
    items: np.ndarray  # Indices into ``item_ids``
    item_ids: pa.Array


def _build_ngram_index(items: pa.Table, window_words: int) -> BenchmarkNgramIndex:
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
    lengths = np.diff(words.bounds)
    ngram_counts = np.maximum(lengths - window_words + 1, lengths > 0)
    item_indices = offsets_to_parent_indices(lengths_to_offsets(ngram_counts))
    starts = expand_ranges(words.bounds[:-1], ngram_counts)
    ends = words.bounds[item_indices + 1]
    columns = [
        np.where(
            starts + offset < ends, words.codes.take(starts + offset, mode="clip"), -1
        )
        for offset in range(window_words)
    ]
    ngrams, ngram_ids = np.unique(np.column_stack(columns), axis=0, return_inverse=True)
    return BenchmarkNgramIndex(
        words.vocabulary,
        ngrams,
        lengths_to_offsets(np.bincount(ngram_ids)),
        item_indices[np.argsort(ngram_ids)],
        items["item_id"].combine_chunks(),
    )


def _find_shard_matches(
    phrases: BenchmarkNgramIndex, texts: pa.Array, earlier_spans: pa.ListArray
) -> pa.StructArray:
    """Search one shard and merge the matches with the spans from earlier benchmark blocks."""
    words = split_words(texts, ALPHANUMERIC)
    doc_offsets = words.bounds + np.arange(len(words.bounds))
    index = FmIndex(np.insert(words.codes + _FIRST_WORD, words.bounds[1:], _SEPARATOR))

    benchmark_codes = (
        pc.index_in(words.vocabulary, phrases.vocabulary).fill_null(-1).to_numpy()
    )
    code_to_symbol = np.append(
        np.full(len(phrases.vocabulary), -1, np.int32), np.int32(0)
    )
    code_to_symbol[benchmark_codes[benchmark_codes >= 0]] = (
        np.flatnonzero(benchmark_codes >= 0) + _FIRST_WORD
    )
    candidates = np.arange(len(phrases.windows))
    for column in phrases.windows.T:
        candidates = candidates[code_to_symbol[column[candidates]] >= 0]
    patterns = code_to_symbol[phrases.windows[candidates]]
    first_rows, match_counts = index.search(patterns)
    starts = index.locate(expand_ranges(first_rows, match_counts))
    ends = starts + np.repeat(np.count_nonzero(patterns, axis=1), match_counts)

    def positions_to_rows(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(doc_offsets, positions, "right") - 1

    rows, matched_ngrams = np.divmod(
        np.unique(
            positions_to_rows(starts) << 32 | np.repeat(candidates, match_counts)
        ),
        1 << 32,
    )
    n_items = np.diff(phrases.item_bounds)[matched_ngrams]
    items = phrases.items[expand_ranges(phrases.item_bounds[matched_ngrams], n_items)]
    item_rows, items = np.divmod(
        np.unique(np.repeat(rows, n_items) << 32 | items), 1 << 32
    )

    span_offsets = np.repeat(doc_offsets[:-1], earlier_spans.value_lengths().to_numpy())
    earlier_starts, earlier_ends = (
        bound.to_numpy() + span_offsets for bound in earlier_spans.flatten().flatten()
    )
    starts, ends = merge_ranges(
        np.append(starts, earlier_starts), np.append(ends, earlier_ends)
    )
    rows = positions_to_rows(starts)
    spans = build_list_array(
        rows,
        len(texts),
        records(start=starts - doc_offsets[rows], end=ends - doc_offsets[rows]),
    )
    return records(
        n_words=np.diff(words.bounds),
        spans=spans,
        remainder=remove_word_spans(texts, spans, ALPHANUMERIC),
        found=build_list_array(item_rows, len(texts), phrases.item_ids.take(items)),
    )


def _with_benchmark_matches(
    df: DataFrame, benchmark: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    """Add ``n_words``, ``spans``, ``item_ids`` and ``n_hit``, in one pass per benchmark block."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), sanitize_utf8().alias("text")
    ).distinct()
    total_bytes = (
        items_df.agg(
            F.sum(F.octet_length(F.concat_ws(" ", *items_df.columns)))
        ).first()[0]
        or 0
    )
    n_blocks = total_bytes // block_bytes + 1
    df = df.withColumns(
        {
            "spans": F.array().cast(_SPANS_TYPE),
            "item_ids": F.array().cast("ARRAY<STRING>"),
        }
    )
    with workspace(df.sparkSession, "decontamination") as work:
        for block_id in range(n_blocks):
            if block_id:
                df = work.result(df) if block_id == n_blocks - 1 else work.step(df)
            block_df = items_df.filter(
                F.pmod(F.xxhash64(*items_df.columns), F.lit(n_blocks)) == block_id
            )
            kernel = partial(
                _find_shard_matches,
                _build_ngram_index(block_df.toArrow(), window_words),
            )
            schema = f"n_words BIGINT, spans {_SPANS_TYPE}, remainder STRING, found ARRAY<STRING>"
            df = with_kernel_columns(
                df,
                [sanitize_utf8(), F.col("spans")],
                lambda: kernel,
                schema,
                SHARD_BYTES,
            )
            item_ids = F.array_sort(F.array_union("item_ids", F.array_compact("found")))
            df = df.withColumn("item_ids", item_ids).drop("found")
    return df.withColumn(
        "n_hit", F.expr("aggregate(spans, 0L, (n, span) -> n + span.end - span.start)")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find the n-gram overlap between each row of ``docs`` and ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An
    n-gram is ``window_words`` consecutive words of an item, or all words of a shorter item. Returns:

    - ``doc_id``, ``n_words``;
    - ``spans``: the merged n-gram matches, as end-exclusive word offsets;
    - ``n_hit``: the number of words in the spans;
    - ``contaminated``: whether ``n_hit`` is nonzero and at least ``threshold_percent`` of ``n_words``;
    - ``remainder``: the text with the spans removed, or null if there are no spans;
    - ``item_ids``: the IDs of the matched items, as sorted distinct strings;
    - ``original``: the input row as a struct, which avoids column name collisions.

    Null or empty text has no words. Texts are searched in full regardless of length. Duplicate rows
    and rows with null IDs each get a result. An item with a null ID still produces spans but is
    omitted from ``item_ids``. An empty benchmark matches nothing, and empty ``docs`` returns no rows.

    The benchmark's size is computed up front. It is sent to the executors in blocks of about
    ``block_bytes``, and each additional block costs another pass over the documents.
    """
    matches_df = _with_benchmark_matches(
        wrap_rows(docs, "doc_id", "text"), benchmark, window_words, block_bytes
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= threshold_percent * F.col("n_words")
    )
    return matches_df.withColumn("contaminated", is_contaminated).drop("text")


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop contaminated documents and remove the matched spans from the rest.

    See :func:`find_contamination` for ``options`` and edge cases. Rows without spans are unchanged.
    """
    retained_df = find_contamination(docs, benchmark, **options).filter(
        "NOT contaminated"
    )
    return unwrap_rows(retained_df, F.coalesce("remainder", "original.text"))
