"""Packing of documents into fixed-capacity training sequences, splitting only oversized documents.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing (Ding et al., 2024). Nearly full bins are final. Underfull bins from several groups become
the items of the next level and are repacked, until one group remains or progress stalls. Only lengths
are shuffled between levels; token ids are shuffled once, to their final position.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    records,
)
from stockwright.llm.batches import with_kernel_columns, sanitize_utf8
from stockwright.llm.tokenization import (
    BYTE_SPLITTING,
    WORD_SPLITTING,
    Encoder,
    read_tokenizer_definition,
    matches_splitting_config,
)
from stockwright.llm.words import to_binary_array
from stockwright.llm.workspace import workspace

MAX_SEQUENCE_LENGTH = 4096
ITEMS_PER_GROUP = 50_000
FAN_IN = 8
MIN_FILL_RATIO = 0.998

_STALL_RATIO = 0.95
_PIECES_SCHEMA = (
    "pieces ARRAY<STRUCT<piece: INT, start: BIGINT, length: BIGINT, ids: BINARY>>"
)
_PLACEMENT_SCHEMA = (
    "group BIGINT, item BIGINT, bin BIGINT, offset BIGINT, passed_on BIGINT"
)


class _DocumentSplitter:
    def __init__(self, definition: str, by_chunks: bool, eos_id: int, capacity: int):
        self._encode = Encoder(definition, by_chunks)
        self._end_id = eos_id
        self._capacity = capacity

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        token_ids, token_offsets = self._encode(texts)
        token_ids = np.insert(token_ids, token_offsets[1:], self._end_id)
        n_tokens = np.diff(token_offsets) + 1
        piece_offsets = lengths_to_offsets(-(-n_tokens // self._capacity))
        doc_idx = offsets_to_parent_indices(piece_offsets)
        piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
        start = piece_idx * self._capacity
        length = np.minimum(n_tokens[doc_idx] - start, self._capacity)
        token_bytes = to_binary_array(token_ids, lengths_to_offsets(4 * length))
        pieces = records(piece=piece_idx, start=start, length=length, ids=token_bytes)
        return records(
            pieces=pa.ListArray.from_arrays(piece_offsets.astype(np.int32), pieces)
        )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns doc_id, piece (0-based), start (token offset within the document), length and ids
    (little-endian uint32). A null or empty text produces only the EOS token. Each row is treated as a
    document, including duplicates and rows with a null id. Other columns are ignored.
    """
    definition = read_tokenizer_definition(tokenizer_file)
    by_chunks = any(
        matches_splitting_config(definition, config)
        for config in (BYTE_SPLITTING, WORD_SPLITTING)
    )
    make_splitter = partial(_DocumentSplitter, definition, by_chunks, eos_id, capacity)
    split_docs = with_kernel_columns(
        docs.select("doc_id", "text"),
        [sanitize_utf8()],
        make_splitter,
        _PIECES_SCHEMA,
        4 << 20,
    )
    return split_docs.select("doc_id", F.inline("pieces"))


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to the fullest bin it fits in. Return the bin ids and offsets."""
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    bins = []
    offsets = []
    n_bins = 0
    for length in lengths:
        idx = bisect_left(free_sizes, length)
        if idx == len(free_sizes):
            free_size = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            free_size = free_sizes[idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[idx]
        bins.append(bin_id)
        offsets.append(capacity - free_size)
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return bins, offsets


def _pack_level(items: DataFrame, capacity: int, full: float) -> DataFrame:
    """Pack items (group, item, length) into bins, using each bin's first item as its id.

    Bins with a total length below ``full`` are promoted to the next level. Each is split into two halves,
    since few gaps could fit it whole. A half's total length is stored in ``passed_on`` on its first item.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        item_ids = group["item"].to_numpy()
        lengths = group["length"].to_numpy()
        bins, offsets = map(np.array, pack_best_fit(lengths.tolist(), capacity))
        bin_loads = np.bincount(bins, lengths)
        is_underfull = bin_loads[bins] < full
        in_second_half = is_underfull & (2 * offsets + lengths > bin_loads[bins])
        _, first_idx_by_bin, bins = np.unique(
            2 * bins + in_second_half, return_index=True, return_inverse=True
        )
        first_idx = first_idx_by_bin[bins]
        split_loads = np.bincount(bins, lengths).astype(np.int64)[bins]
        promoted_lengths = pa.array(
            split_loads, mask=~is_underfull | (item_ids != item_ids[first_idx])
        )
        columns = [
            group["group"],
            item_ids,
            item_ids[first_idx],
            offsets - offsets[first_idx],
            promoted_lengths,
        ]
        return pa.table(columns, names=["group", "item", "bin", "offset", "passed_on"])

    return items.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    group_items: int = ITEMS_PER_GROUP,
    fan_in: int = FAN_IN,
    min_fill_ratio: float = MIN_FILL_RATIO,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    Only ``length`` is read; a null or a value outside [0, ``capacity``] raises an error. Existing
    ``sequence_id`` and ``offset`` columns are replaced. Every row is packed, including duplicates, and
    ties in length are broken by input order. Empty input returns no rows.

    Each task packs about ``group_items`` items, regardless of corpus size. Bins filled to at least
    ``min_fill_ratio`` of capacity are final, and the rest are promoted to the next level. Each level's
    group count follows its item count, but shrinks by at most a factor of ``fan_in``. Some pieces can
    never fill a bin, so a level with over 95 percent of the previous level's item count is the last,
    regardless of its group count.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    length = F.when(
        F.col("length").between(0, capacity), F.col("length").cast("long")
    ).otherwise(
        F.raise_error(F.lit(f"A piece's length must be within 0 and {capacity}"))
    )
    indexed = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("item"),
        length.alias("length"),
        F.struct("*").alias("row"),
    )
    with workspace(pieces.sparkSession, "packing") as work:
        indexed = work.result(indexed)
        n_items, levels = indexed.count(), []
        n_groups = n_items // group_items + 1
        items = indexed.selectExpr(
            f"pmod(xxhash64(item), {n_groups}) AS group", "item", "length"
        )
        while n_groups > 1:
            levels.append(
                work.step(_pack_level(items, capacity, min_fill_ratio * capacity))
            )
            underfull = levels[-1].filter("passed_on IS NOT NULL")
            prev_n_items, n_items = n_items, underfull.count()
            n_groups = max(n_items // group_items + 1, -(-n_groups // fan_in))
            group_expr = f"pmod(xxhash64(item, {len(levels)}), {n_groups}) AS group"
            items = underfull.selectExpr(group_expr, "item", "passed_on AS length")
            if n_items > _STALL_RATIO * prev_n_items:
                break

        placements = _pack_level(items, capacity, full=0).select(
            "item", "bin", "offset"
        )
        for level in reversed(levels):
            parent_placements = placements.selectExpr(
                "item AS bin", "bin AS outer_bin", "offset AS shift"
            )
            placements = level.join(parent_placements, "bin", "left").selectExpr(
                "item",
                "coalesce(outer_bin, bin) AS bin",
                "offset + coalesce(shift, 0) AS offset",
            )
        placements = work.result(placements)
    return indexed.join(placements, "item").selectExpr(
        "row.*", "bin AS sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per packed sequence: sequence_id, length, ids, and doc_ids with their offsets."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
