"""Find and remove passages that are exact or near duplicates of text in an earlier document.

A token is a word shingle, and a run is the token sequence covering ``min_words`` consecutive words.

1. For each of several hash functions, group a text's runs into compact windows by min-hash.
2. Pair each window whose min-hash occurs in other documents with the earliest window that has it.
   This yields one collision per window, regardless of how many documents share the passage.
3. Interval-join each document's collisions to find runs that match one source under enough hashes.
4. Verify these candidates against the source's tokens and merge them into passages.
5. If fragments of a passage occur earlier, its windows can be paired with different sources. Unresolved
   runs that collide under all hashes are therefore matched by a fingerprint of their full content,
   so exact duplicates are never missed.
6. Earlier fragments can also mask the source of a near duplicate. Unresolved runs that collide under
   enough hashes, with any documents, are therefore compared with all other colliding runs that contain
   one of their rarest tokens (prefix filtering), until a source is verified or none remain. The only
   probabilistic part is whether a near duplicate collides under enough hashes.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    merge_ranges,
    build_list_array,
    factorize_keys,
    overlaps,
    offsets_to_parent_indices,
    find_previous_occurrences,
    records,
    scramble,
    run_start_mask,
    find_true_ranges,
    flatten_lists,
)
from stockwright.llm.batches import with_kernel_columns, flat_map, sanitize_utf8
from stockwright.llm.compact_windows import (
    compact_windows,
    compare_runs,
    find_covered_ranges,
    fingerprints,
)
from stockwright.llm.documents import wrap_rows, unwrap_rows, split_duplicate_ids
from stockwright.llm.run_probes import (
    min_window_sizes,
    select_prefix_tokens,
    count_distinct_per_window,
    sliding_windows,
)
from stockwright.llm.words import (
    NOT_SPACE,
    SHINGLE_WORDS,
    to_binary_array,
    remove_word_spans,
    shingle_hashes,
    split_words,
    texts_to_buffer,
)
from stockwright.llm.workspace import (
    MAX_BROADCAST_KEYS,
    Workspace,
    filter_by_keys,
    workspace,
)
from stockwright.operators.joins import lookup_join


class PassageSettings(NamedTuple):
    min_words: int = 50
    shingle_words: int = SHINGLE_WORDS
    percent: int = 75  # Minimum Jaccard similarity between two runs
    hashes: int = 5
    min_collisions: int = (
        2  # An isolated run at 75% similarity collides under at least 2 of 5 hashes 98% of the time
    )

    @property
    def width(self) -> int:
        return self.min_words - self.shingle_words + 1

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return shingle_hashes(split_words(texts), self.shingle_words)


# Kinds of run ranges produced by the interval joins:
#   _CANDIDATE: collides with a single source under at least min_collisions hashes.
#   _SHARED: all of its min-hashes occur in other documents.
#   _SEEN: all of its min-hashes occur in earlier documents.
#   _PARTLY_SHARED, _PARTLY_SEEN: as above, but for at least min_collisions of its min-hashes.
_CANDIDATE, _SHARED, _SEEN, _PARTLY_SHARED, _PARTLY_SEEN = range(5)
_RUNS_PER_BLOCK = 256
_SOURCE_BATCH_FACTOR = 16  # Approximate sources tried per token in the first round, and the growth factor per round
_POSITION_STRIDE = (
    1 << 32
)  # Positions are packed as group * stride + position so that groups never overlap
_PASSAGE_SCHEMA = (
    "doc_id BIGINT, start INT, end INT, source_id BIGINT, source_start INT"
)
_RESIDUAL_SCHEMA = "fingerprints ARRAY<BIGINT>, is_unexplained BOOLEAN"
_POOL_SCHEMA = "n_runs INT, is_open BOOLEAN, tokens ARRAY<BIGINT>, least ARRAY<INT>"
_PENDING_SCHEMA = """doc_id BIGINT, start INT, n_runs INT, tokens ARRAY<BIGINT>,
    seen ARRAY<STRUCT<at: INT, n_holders: BIGINT, least: INT>>,
    probes ARRAY<STRUCT<token: BIGINT, place: BIGINT>>"""
# AQE uses a shuffled hash join, avoiding a sort, when every partition on one side is within this size.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}


def _build_compact_windows(
    settings: PassageSettings, texts: pa.Array, doc_ids: pa.Array
) -> pa.StructArray:
    tokens, offsets = settings.tokens(texts)
    windows_per_seed = []
    for seed in range(settings.hashes):
        hashes = scramble(tokens, seed)
        first, end, min_pos = compact_windows(hashes, offsets, settings.width)
        row = np.searchsorted(offsets, first, "right") - 1
        previous = find_previous_occurrences(hashes[min_pos])
        windows_per_seed.append(
            records(
                min_hash=hashes[min_pos].view(np.int64),
                doc_id=doc_ids.take(row),
                first=first - offsets[row],
                n_runs=end - first,
                lead=min_pos - first,
                is_first_in_text=(previous < 0) | (row[previous] != row),
            )
        )
    return pa.concat_arrays(windows_per_seed)


def _join_intervals(settings: PassageSettings, batches) -> Iterator[pa.RecordBatch]:
    """Interval-join each document's collisions into run ranges of each kind."""
    for batch in batches:
        row, collisions = flatten_lists(batch["collisions"])
        doc_ids = batch["doc_id"].to_numpy()[row]
        source_ids, shift, first, end = (
            column.to_numpy() for column in collisions.flatten()
        )

        def find_group_ranges(
            mask: np.ndarray, group: np.ndarray, min_count: int
        ) -> tuple[np.ndarray, np.ndarray]:
            return find_covered_ranges(
                (group * _POSITION_STRIDE + first)[mask],
                (group * _POSITION_STRIDE + end)[mask],
                min_count,
            )

        has_source = source_ids != doc_ids
        pair_ids, _ = factorize_keys(row, source_ids)
        covered_ranges = find_group_ranges(
            has_source, pair_ids, settings.min_collisions
        )
        is_candidate = overlaps(
            pair_ids * _POSITION_STRIDE + first,
            pair_ids * _POSITION_STRIDE + end,
            covered_ranges,
        )
        select_all = np.ones(len(row), bool)
        by_row = factorize_keys(row)
        for kind, mask, (group, representatives), min_count in (
            (_CANDIDATE, is_candidate, factorize_keys(pair_ids, shift), 1),
            (_SHARED, select_all, by_row, settings.hashes),
            (_SEEN, has_source, by_row, settings.hashes),
            (_PARTLY_SHARED, select_all, by_row, settings.min_collisions),
            (_PARTLY_SEEN, has_source, by_row, settings.min_collisions),
        ):
            low, high = find_group_ranges(mask, group, min_count)
            idx = representatives[low // _POSITION_STRIDE]
            columns = [
                doc_ids[idx],
                np.full(len(idx), kind),
                source_ids[idx],
                shift[idx],
                low % _POSITION_STRIDE,
                high % _POSITION_STRIDE,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "kind", "source_id", "shift", "first", "end"]
            )


def _build_token_blocks(
    settings: PassageSettings, texts: pa.Array, doc_ids: pa.Array
) -> pa.StructArray:
    """Split each text's tokens into overlapping blocks so a long source is never shuffled as one row."""
    tokens, offsets = settings.tokens(texts)
    block_offsets = lengths_to_offsets(-(-np.diff(offsets) // _RUNS_PER_BLOCK))
    row = offsets_to_parent_indices(block_offsets)
    block_idx = np.arange(len(row)) - block_offsets[row]
    starts = offsets[row] + block_idx * _RUNS_PER_BLOCK
    lengths = np.minimum(
        offsets[row + 1] - starts, _RUNS_PER_BLOCK + settings.width - 1
    )
    blocks = to_binary_array(
        tokens[expand_ranges(starts, lengths)], lengths_to_offsets(8 * lengths)
    )
    return records(source_id=doc_ids.take(row), block=block_idx, tokens=blocks)


class _CandidateVerifier:
    """Verifies the candidate ranges in a batch of documents against their attached source tokens."""

    def __init__(
        self,
        settings: PassageSettings,
        texts: pa.Array,
        doc_ids: pa.Array,
        ranges: pa.ListArray,
    ):
        self.settings, self.doc_ids = settings, doc_ids
        self.tokens, self.bounds = settings.tokens(texts)
        self.row, ranges = flatten_lists(ranges)
        *numeric_columns, self.excerpts = ranges.flatten()
        self.kind, self.source, self.shift, self.first, self.end = (
            c.to_numpy() for c in numeric_columns
        )
        # Per-run masks: the run matches its source exactly; the run is fully contained in a passage.
        self.is_verbatim, self.is_removed = np.zeros((2, len(self.tokens)), bool)

    def _places(self, range_selector, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Expand document-relative spans of the selected ranges into batch-wide token positions."""
        return expand_ranges(
            self.bounds[self.row[range_selector]] + first, np.maximum(end - first, 0)
        )

    def _flags(self, kind: int) -> np.ndarray:
        """Return a mask of the runs covered by ranges of the given kind."""
        mask = np.zeros(len(self.tokens), bool)
        is_kind = self.kind == kind
        mask[self._places(is_kind, self.first[is_kind], self.end[is_kind])] = True
        return mask

    def _similar_stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Trim each candidate's similar runs to their shared words and merge them into (range index, start, end)."""
        width = self.settings.width
        buffer, offsets = texts_to_buffer(self.excerpts)
        source_tokens = np.frombuffer(buffer, np.uint64)
        offsets = offsets // 8
        positions = self._places(slice(None), self.first, self.first + np.diff(offsets))
        n_runs = np.maximum(np.diff(offsets) - width + 1, 0)
        runs = expand_ranges(offsets[:-1], n_runs)
        range_idx = offsets_to_parent_indices(lengths_to_offsets(n_runs))
        is_exact_match, begin, stop = compare_runs(
            self.tokens[positions], source_tokens, runs, width, self.settings.percent
        )
        self.is_verbatim[positions[runs[is_exact_match]]] = True

        packed_pos = (
            range_idx * _POSITION_STRIDE
            + positions[runs]
            - self.bounds[self.row[range_idx]]
        )
        n_trailing_words = self.settings.shingle_words - 1
        low, high = merge_ranges(
            (packed_pos + begin)[stop > 0],
            (packed_pos + stop + n_trailing_words)[stop > 0],
        )
        return low // _POSITION_STRIDE, low % _POSITION_STRIDE, high % _POSITION_STRIDE

    def passages(self) -> pa.Table:
        """Return the similar spans that reach ``min_words`` when merged with others from the same source."""
        min_words = self.settings.min_words
        range_idx, start, end = self._similar_stretches()
        pair_offset = (
            factorize_keys(self.row, self.source)[0][range_idx] * _POSITION_STRIDE
        )
        spans = np.array(merge_ranges(pair_offset + start, pair_offset + end))
        meets_min_words = overlaps(
            pair_offset + start,
            pair_offset + end,
            spans[:, spans[1] - spans[0] >= min_words],
        )
        range_idx = range_idx[meets_min_words]
        start = start[meets_min_words]
        end = end[meets_min_words]
        self.is_removed[self._places(range_idx, start, end - min_words + 1)] = True
        columns = [
            self.doc_ids.take(self.row[range_idx]),
            start,
            end,
            self.source[range_idx],
            start + self.shift[range_idx],
        ]
        return pa.table(
            columns, names=["doc_id", "start", "end", "source_id", "source_start"]
        )

    def leftovers(self) -> pa.Table:
        """Return fingerprints of the shared runs with no exact match yet. Call after :meth:`passages`.

        Includes the first occurrence of every duplicated run. Each row holds consecutive runs from ``start``.
        """
        runs = np.flatnonzero(self._flags(_SHARED) & ~self.is_verbatim)
        row = np.searchsorted(self.bounds, runs, "right") - 1
        is_unresolved = (self._flags(_SEEN) & ~self.is_removed)[runs]
        is_start = (
            run_start_mask(runs - np.arange(len(runs)))
            | run_start_mask(row)
            | run_start_mask(is_unresolved)
        )
        run_fingerprints = fingerprints(self.tokens, runs, self.settings.width)
        return pa.table(
            {
                "doc_id": self.doc_ids.take(row[is_start]),
                "start": runs[is_start] - self.bounds[row[is_start]],
                "fingerprints": build_list_array(
                    np.cumsum(is_start) - 1, is_start.sum(), run_fingerprints
                ),
                "is_unexplained": is_unresolved[is_start],
            }
        )

    def pool(self, is_open: bool) -> pa.Table:
        """Return segments of colliding runs: the unresolved ones if ``is_open``, otherwise the rest.

        Call after :meth:`passages`. Exact duplicates are excluded because their sources represent them.
        ``n_runs`` is the run count of the whole document.
        """
        width = self.settings.width
        is_unresolved = self._flags(_PARTLY_SEEN) & ~self.is_removed
        first, end = find_true_ranges(
            self._flags(_PARTLY_SHARED) & ~self.is_verbatim & (is_unresolved == is_open)
        )
        row = np.searchsorted(self.bounds, first, "right") - 1
        lengths = end - first + width - 1
        tokens = self.tokens[expand_ranges(first, lengths)].view(np.int64)
        offsets = lengths_to_offsets(lengths)
        to_list_array = partial(pa.ListArray.from_arrays, offsets.astype(np.int32))
        return pa.table(
            {
                "doc_id": self.doc_ids.take(row),
                "start": first - self.bounds[row],
                "n_runs": np.diff(self.bounds)[row] - width + 1,
                "is_open": np.full(len(row), is_open),
                "tokens": to_list_array(tokens),
                "least": to_list_array(min_window_sizes(tokens, offsets, width)),
            }
        )


def _analyze_candidates(
    settings: PassageSettings, *columns: pa.Array
) -> pa.StructArray:
    """Return passages, residual runs and the search pool in one schema, so the texts are read only once."""
    verifier = _CandidateVerifier(settings, *columns)
    return _concat_to_struct_array(
        verifier.passages(),
        verifier.leftovers(),
        verifier.pool(True),
        verifier.pool(False),
    )


def _verify_candidates(settings: PassageSettings, *columns: pa.Array) -> pa.StructArray:
    return _concat_to_struct_array(_CandidateVerifier(settings, *columns).passages())


def _concat_to_struct_array(*tables: pa.Table) -> pa.StructArray:
    combined = pa.concat_tables(tables, promote_options="default")
    return records(
        **{name: combined[name].combine_chunks() for name in combined.column_names}
    )


def _choose_probes(
    settings: PassageSettings, n_tried: int, batches
) -> Iterator[pa.RecordBatch]:
    """Yield the unresolved segments where another source could remove more words, with their probe tokens.

    Tokens with at most ``n_tried`` occurrences are exhausted. Once the rare tokens around a frequent line
    or passage have failed to match, its many occurrences are not searched.
    """
    width, percent = settings.width, settings.percent
    for batch in batches:
        row, tokens = flatten_lists(batch["tokens"])
        tokens = tokens.to_numpy()
        offsets = np.searchsorted(row, np.arange(len(batch) + 1))
        packed_pos = (
            row * _POSITION_STRIDE
            + (batch["start"].to_numpy() - offsets[:-1])[row]
            + np.arange(len(row))
        )
        parent_row, seen = flatten_lists(batch["seen"])
        token_idx, *token_stats = (column.to_numpy() for column in seen.flatten())
        frequencies, min_sizes = np.zeros((2, len(tokens)), np.int64)
        (
            frequencies[offsets[parent_row] + token_idx],
            min_sizes[offsets[parent_row] + token_idx],
        ) = token_stats
        frequencies[frequencies <= n_tried] = 0
        parent_row, removed = flatten_lists(batch["removed"])
        removed = merge_ranges(
            *(
                parent_row * _POSITION_STRIDE + column.to_numpy()
                for column in removed.flatten()
            )
        )

        # A run can match at most the words from its first to its last non-exhausted token.
        runs = sliding_windows(offsets, width)
        active_pos = np.flatnonzero(frequencies)
        low, high = np.searchsorted(active_pos, [runs, runs + width])
        can_match = 100 * (high - low) >= percent * count_distinct_per_window(
            tokens, runs, width
        )
        start = packed_pos[active_pos[low[can_match]]]
        end = packed_pos[active_pos[high[can_match] - 1]] + settings.shingle_words
        adds_coverage = np.searchsorted(removed[0], start, "right") <= np.searchsorted(
            removed[1], end, "left"
        )
        run_idx, probe_pos = select_prefix_tokens(
            tokens,
            frequencies,
            min_sizes,
            runs[can_match][adds_coverage],
            width,
            percent,
        )
        start = start[adds_coverage][run_idx]
        end = end[adds_coverage][run_idx]
        spans = np.array(
            merge_ranges(np.append(start, removed[0]), np.append(end, removed[1]))
        )
        meets_min_words = overlaps(
            start, end, spans[:, spans[1] - spans[0] >= settings.min_words]
        )
        probe_pos = np.unique(probe_pos[meets_min_words])
        probes = build_list_array(
            row[probe_pos],
            len(batch),
            records(
                token=tokens[probe_pos], place=packed_pos[probe_pos] % _POSITION_STRIDE
            ),
        )
        yield batch.drop_columns("removed").append_column("probes", probes).take(
            np.unique(row[probe_pos])
        )


def _collect_by_key(df: DataFrame, keys: list[str], output_col: str) -> DataFrame:
    """Group by ``keys`` and collect the remaining columns into a list of structs.

    Repartition first: a key's rows are spread across all tasks, so map-side aggregation would only
    shuffle lists of one or two elements.
    """
    collected = F.collect_list(F.struct(*df.drop(*keys).columns))
    return df.repartition(*keys).groupBy(*keys).agg(collected.alias(output_col))


def _prepare_filter_keys(keys: DataFrame, work: Workspace) -> DataFrame:
    """Prepare keys read from materialized tables for :func:`filter_by_keys`.

    Deduplicate and materialize them only if there are too many to broadcast.
    """
    return keys if keys.count() <= MAX_BROADCAST_KEYS else work.step(keys.distinct())


def _find_candidate_ranges(
    texts: DataFrame, work: Workspace, settings: PassageSettings
) -> DataFrame:
    """Find ranges of colliding runs (steps 1-3). Source position = document position + ``shift``."""
    with workspace(texts.sparkSession, "compact-windows") as window_work:
        schema = """min_hash BIGINT, doc_id BIGINT, first INT, n_runs INT, lead INT,
            is_first_in_text BOOLEAN"""
        windows = window_work.step(
            flat_map(texts, partial(_build_compact_windows, settings), schema)
        )
        agg_exprs = (
            "min(doc_id) source_id",
            "min_by(first + lead, doc_id) centre",
            "count(*) n_texts",
        )
        earliest = (
            windows.filter("is_first_in_text")
            .groupBy("min_hash")
            .agg(*map(F.expr, agg_exprs))
        )
        earliest = window_work.step(earliest.filter("n_texts > 1").drop("n_texts"))
        collisions = windows.join(earliest, "min_hash").selectExpr(
            "doc_id",
            "source_id",
            "centre - first - lead AS shift",
            "first",
            "first + n_runs AS end",
        )
        collisions_by_doc = _collect_by_key(collisions, ["doc_id"], "collisions")
        schema = "doc_id BIGINT, kind BIGINT, source_id BIGINT, shift INT, first BIGINT, end BIGINT"
        return work.step(
            collisions_by_doc.mapInArrow(partial(_join_intervals, settings), schema)
        )


def _with_source_tokens(
    candidates: DataFrame, texts: DataFrame, work: Workspace, settings: PassageSettings
) -> DataFrame:
    """Split candidates at source block boundaries and attach the source's tokens to each part."""
    source_ids = _prepare_filter_keys(
        candidates.selectExpr("source_id AS doc_id"), work
    )
    schema = "source_id BIGINT, block BIGINT, tokens BINARY"
    blocks = flat_map(
        filter_by_keys(texts, source_ids),
        partial(_build_token_blocks, settings),
        schema,
    )
    first_block, last_block = (
        f"{run} DIV {_RUNS_PER_BLOCK}"
        for run in ("greatest(first + shift, 0)", "(end + shift - 1)")
    )
    block_indices = f"sequence({first_block}, {last_block})"
    parts = candidates.filter("end + shift > 0").selectExpr(
        "*", f"explode({block_indices}) AS block"
    )
    block_start = F.col("block") * _RUNS_PER_BLOCK - F.col("shift")
    first = F.greatest("first", block_start)
    end = F.least("end", block_start + _RUNS_PER_BLOCK)
    excerpt = F.substring(
        "tokens", 8 * (first - block_start) + 1, 8 * (end - first + settings.width - 1)
    )
    joined = parts.join(blocks, ["source_id", "block"])
    return joined.withColumns({"first": first, "end": end, "excerpt": excerpt}).drop(
        "block", "tokens"
    )


def _pending(
    segments: DataFrame, passages: DataFrame, n_tried: int, settings: PassageSettings
) -> DataFrame:
    removed = passages.groupBy("doc_id").agg(
        F.expr("collect_set(struct(start, end)) AS removed")
    )
    segment_end = f"start + size(tokens) + {settings.shingle_words}"
    nearby_spans = f"filter(removed, span -> span.end >= start AND span.start <= {segment_end}) AS removed"
    joined = segments.join(removed, "doc_id", "left")
    joined = joined.selectExpr(
        "doc_id", "start", "n_runs", "tokens", "seen", nearby_spans
    )
    return joined.mapInArrow(
        partial(_choose_probes, settings, n_tried), _PENDING_SCHEMA
    )


def _resolve_remaining_sources(
    passages: DataFrame,
    pool: DataFrame,
    texts: DataFrame,
    work: Workspace,
    settings: PassageSettings,
) -> DataFrame:
    """Find sources for unresolved near duplicates (step 6).

    Sources are tried in exponentially growing batches to avoid comparing all pairs in a large cluster.
    """
    occurrences = pool.selectExpr("*", "posexplode(tokens) AS (at, token)").selectExpr(
        "token", "doc_id", "start", "at", "least[at] AS least", "is_open"
    )
    agg_exprs = (
        "min(doc_id) first_id",
        "max(doc_id) last_id",
        "count(*) n_holders",
        "min(least) least",
    )
    shared_tokens = work.step(
        occurrences.groupBy("token")
        .agg(*map(F.expr, agg_exprs))
        .filter("first_id < last_id")
    )
    seen_earlier = (
        occurrences.filter("is_open")
        .drop("least")
        .join(shared_tokens, "token")
        .filter("first_id < doc_id")
    )
    segment_key = ["doc_id", "start"]
    seen_by_segment = _collect_by_key(
        seen_earlier.select(*segment_key, "at", "n_holders", "least"),
        segment_key,
        "seen",
    )
    # Most segments share too few tokens with earlier documents for even their smallest run to match.
    can_match = f"100L * size(seen) >= {settings.percent} * array_min(least)"
    segments = (
        pool.filter("is_open").join(seen_by_segment, segment_key).filter(can_match)
    )
    relevant_passages = passages.join(pool.filter("is_open"), "doc_id", "left_semi")
    pending = work.step(_pending(segments, relevant_passages, 0, settings))
    if pending.isEmpty():
        return passages

    probe_tokens = _prepare_filter_keys(
        pending.selectExpr("explode(probes.token) AS token"), work
    )
    rank_expr = f"pmod(xxhash64(doc_id), {_POSITION_STRIDE}) / {_POSITION_STRIDE} * n_holders AS turn"
    postings = lookup_join(
        filter_by_keys(occurrences, probe_tokens),
        filter_by_keys(shared_tokens, probe_tokens),
        ["token"],
        "inner",
    )
    postings = work.step(
        postings.selectExpr(
            "token", "doc_id AS source_id", "start + at AS target", rank_expr
        )
    )
    required_ids = pending.select("doc_id").union(postings.select("source_id"))
    texts = work.step(filter_by_keys(texts, _prepare_filter_keys(required_ids, work)))
    n_tried, limit = 0, _SOURCE_BATCH_FACTOR
    while not pending.isEmpty():
        probes = pending.selectExpr("doc_id", "start", "n_runs", "inline(probes)")
        pairs = lookup_join(
            probes,
            postings.filter(f"{n_tried} <= turn AND turn < {limit}"),
            ["token"],
            "inner",
        )
        # Also verify the runs surrounding each probe, since they count toward the passage length.
        candidates = work.step(
            pairs.filter("source_id < doc_id")
            .groupBy("doc_id", "start", "source_id", F.expr("target - place AS shift"))
            .agg(
                F.expr(
                    f"greatest(min(place) + 1 - {settings.width + settings.min_words}, 0) AS first"
                ),
                F.expr(
                    f"least(max(place) + 1 + {settings.min_words}, max(n_runs)) AS end"
                ),
            )
        )
        range_struct = f"struct({_CANDIDATE}, source_id, shift, first, end, excerpt)"
        to_verify = (
            _with_source_tokens(candidates, texts, work, settings)
            .groupBy(
                "doc_id",
                F.pmod(F.hash("source_id"), F.lit(limit // _SOURCE_BATCH_FACTOR)),
            )
            .agg(F.expr(f"collect_list({range_struct}) AS ranges"))
        )
        to_verify = texts.join(to_verify, "doc_id").select("text", "doc_id", "ranges")
        passages = passages.union(
            work.step(
                flat_map(
                    to_verify, partial(_verify_candidates, settings), _PASSAGE_SCHEMA
                )
            )
        )
        n_tried = limit
        limit = limit * _SOURCE_BATCH_FACTOR
        relevant_passages = passages.join(pending, "doc_id", "left_semi")
        pending = work.step(_pending(pending, relevant_passages, n_tried, settings))
    return passages


def _find_passages(
    texts: DataFrame, work: Workspace, settings: PassageSettings
) -> DataFrame:
    texts = texts.select("text", "doc_id")
    ranges = _find_candidate_ranges(texts, work, settings)
    candidates = _with_source_tokens(
        ranges.filter(f"kind = {_CANDIDATE}"), texts, work, settings
    )
    ranges_by_doc = (
        candidates.unionByName(
            ranges.filter(f"kind != {_CANDIDATE}"), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(
            F.expr(
                "collect_list(struct(kind, source_id, shift, first, end, excerpt)) AS ranges"
            )
        )
    )
    colliding_texts = filter_by_keys(
        texts, _prepare_filter_keys(ranges.select("doc_id"), work)
    )
    analyzed = work.step(
        flat_map(
            colliding_texts.join(ranges_by_doc, "doc_id").select(
                "text", "doc_id", "ranges"
            ),
            partial(_analyze_candidates, settings),
            f"{_PASSAGE_SCHEMA}, {_RESIDUAL_SCHEMA}, {_POOL_SCHEMA}",
        )
    )
    passages = analyzed.filter("source_id IS NOT NULL").select(
        "doc_id", "start", "end", "source_id", "source_start"
    )

    residual_runs = analyzed.selectExpr(
        "*", "posexplode(fingerprints) AS (at, fingerprint)"
    ).selectExpr("doc_id", "start + at AS start", "fingerprint", "is_unexplained")
    unresolved = residual_runs.filter("is_unexplained")
    occurrences = filter_by_keys(
        residual_runs, _prepare_filter_keys(unresolved.select("fingerprint"), work)
    )
    earliest = occurrences.groupBy("fingerprint").agg(
        F.min(F.struct("doc_id", "start")).alias("source")
    )
    resolved = lookup_join(unresolved, earliest, ["fingerprint"], "inner").filter(
        "source.doc_id < doc_id"
    )
    end_expr = f"start + {settings.min_words} AS end"
    exact_matches = resolved.selectExpr(
        "doc_id",
        "start",
        end_expr,
        "source.doc_id AS source_id",
        "source.start AS source_start",
    )
    pool = analyzed.filter("is_open IS NOT NULL")
    return _resolve_remaining_sources(
        passages.union(work.step(exact_matches)), pool, texts, work, settings
    )


def _split_texts_by_id(docs: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    return split_duplicate_ids(
        docs.select(F.col("doc_id").cast("long"), sanitize_utf8().alias("text")), work
    )


def find_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Find passages that duplicate text in a document with a smaller id.

    Returns doc_id, start, end, source_id and source_start. Positions are zero-based word indices, and
    ``end`` is exclusive. A passage may be reported as several overlapping rows.
    See :func:`mark_repeated_passages` for the matching criteria.
    """
    with workspace(docs.sparkSession, "passages", _HASH_JOIN_CONF) as work:
        unique, deduplicated = _split_texts_by_id(docs, work)
        return work.result(_find_passages(unique.union(deduplicated), work, settings))


def _apply_marks(texts: pa.Array, marks: pa.ListArray) -> pa.StructArray:
    row, marks = flatten_lists(marks)
    start, end, is_copy = (column.to_numpy(False) for column in marks.flatten())

    def merge_spans(selector) -> tuple[np.ndarray, pa.ListArray]:
        low, high = merge_ranges(
            (row * _POSITION_STRIDE + start)[selector],
            (row * _POSITION_STRIDE + end)[selector],
        )
        n_words = np.bincount(low // _POSITION_STRIDE, high - low, len(texts)).astype(
            np.int64
        )
        return n_words, build_list_array(
            low // _POSITION_STRIDE,
            len(texts),
            records(start=low % _POSITION_STRIDE, end=high % _POSITION_STRIDE),
        )

    (n_repeated, _), (n_removed, spans) = merge_spans(slice(None)), merge_spans(is_copy)
    text = remove_word_spans(texts, spans, NOT_SPACE)
    return records(n_repeated=n_repeated, n_removed=n_removed, spans=spans, text=text)


def mark_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Annotate each row of ``docs`` with its duplicate passages and its deduplicated text.

    Words are split on ASCII whitespace, and A-Z is lowercased. A passage consists of runs of
    ``min_words`` words whose shingle sets have at least ``percent`` Jaccard similarity with a run in a
    single other document. It starts and ends with shared words and spans at least ``min_words``. Returns:

    - ``doc_id`` and ``n_repeated``: the number of words in such passages, as source or as duplicate;
    - ``spans`` and ``n_removed``: the spans duplicating a document with a smaller id, and their word count;
    - ``text``: the text with those spans removed;
    - ``original``: the input row as a struct, so input column names cannot conflict.

    Duplicates within a document are left unchanged, as are null, empty and too-short texts and rows with
    a null id. Texts are never truncated. Rows sharing an id count as one document: the result applies to
    those with the maximum text value, and the others are unchanged. Empty input returns no rows.
    """
    with workspace(docs.sparkSession, "passages", _HASH_JOIN_CONF) as work:
        unique, deduplicated = _split_texts_by_id(docs, work)
        all_spans = _find_passages(
            unique.union(deduplicated), work, settings
        ).selectExpr(
            """stack(
                2, doc_id, start, end, true, source_id, source_start, source_start + end - start, false
            ) AS (marked_id, start, end, is_copy)"""
        )
        # Keep the longest span per (start, is_copy) to bound the list size for heavily duplicated documents.
        longest_spans = all_spans.groupBy("marked_id", "start", "is_copy").agg(
            F.max("end").alias("end")
        )
        marks = longest_spans.groupBy("marked_id").agg(
            F.expr("collect_list(struct(start, end, is_copy)) marks")
        )
        text_hashes = deduplicated.selectExpr(
            "doc_id AS marked_id", "xxhash64(text) AS text_hash"
        )
        marks = work.result(marks.join(text_hashes, "marked_id", "left"))
    joined = wrap_rows(docs).join(
        marks, F.col("original.doc_id") == F.col("marked_id"), "left"
    )
    text = sanitize_utf8("original.text")
    row_marks = F.when(
        F.isnull("text_hash") | (F.col("text_hash") == F.xxhash64(text)), F.col("marks")
    )
    schema = """n_repeated BIGINT, n_removed BIGINT, spans ARRAY<STRUCT<start: INT, end: INT>>,
        text STRING"""
    marked = with_kernel_columns(
        joined,
        [F.when(row_marks.isNotNull(), text), row_marks],
        lambda: _apply_marks,
        schema,
    )
    return marked.selectExpr(
        "original.doc_id",
        "n_repeated",
        "n_removed",
        "spans",
        "coalesce(text, original.text) text",
        "original",
    )


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return all rows and columns of ``docs``, with ``text`` deduplicated by :func:`mark_repeated_passages`."""
    return unwrap_rows(mark_repeated_passages(docs, settings), F.col("text"))
