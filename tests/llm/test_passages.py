import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.llm import passages as passage_search
from stockwright.llm import queries
from stockwright.llm.arrays import lengths_to_offsets, scramble, find_true_ranges
from stockwright.llm.compact_windows import (
    compact_windows,
    compare_runs,
    find_covered_ranges,
)
from stockwright.llm.passages import (
    PassageSettings,
    mark_repeated_passages,
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm.support import (
    to_multiset,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

PASSAGE = generate_text(1, 60)


def find_repeated_words(docs, width: int) -> dict[int, set[int]]:
    """Map each document ID to the word positions in ``width``-grams also found under a lower ID."""
    first_seen, result = {}, {}
    for doc_id, text in sorted(docs):
        words, result[doc_id] = text.encode().lower().split(), set()
        for pos in range(len(words) - width + 1):
            if (
                first_seen.setdefault(hash(tuple(words[pos : pos + width])), doc_id)
                < doc_id
            ):
                result[doc_id].update(range(pos, pos + width))
    return result


def find_near_repeated_words(docs) -> dict[int, set[int]]:
    """Map document IDs to near-duplicate word positions by brute-force comparison with earlier documents."""
    previous_docs, result = [], {}
    for doc_id, text in sorted(docs):
        words, result[doc_id] = text.split(), set()
        tokens = [hash(tuple(words[pos : pos + 5])) for pos in range(len(words) - 4)]
        runs = [set(tokens[pos : pos + 46]) for pos in range(len(tokens) - 45)]
        for source_tokens, source_runs in previous_docs:
            if source_tokens.isdisjoint(tokens):
                continue
            mask = np.zeros(len(words), bool)
            for (start, run), source_run in product(enumerate(runs), source_runs):
                if 4 * len(run & source_run) >= 3 * len(run | source_run):
                    shared = [
                        pos
                        for pos in range(start, start + 46)
                        if tokens[pos] in source_run
                    ]
                    mask[shared[0] : shared[-1] + 5] = True
            for start, end in zip(*find_true_ranges(mask)):
                result[doc_id].update(range(start, end) if end - start >= 50 else ())
        previous_docs.append((set(tokens), runs))
    return {doc_id: positions for doc_id, positions in result.items() if positions}


def replace_words_at(text: str, prefix: str, *positions: int) -> str:
    return " ".join(
        f"{prefix}at{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def get_removed_words(spark, docs) -> dict[int, set[int]]:
    doc_spans = spans_by_id(mark_repeated_passages(table(spark, docs)))
    return {
        doc_id: {pos for span in spans for pos in range(*span)}
        for doc_id, spans in doc_spans.items()
    }


def spans_by_id(marked_df) -> dict:
    return {
        row.doc_id: list(map(tuple, row.spans))
        for row in marked_df.collect()
        if row.spans
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=60), min_size=1, max_size=4),
    st.integers(2, 8),
)
def test_compact_windows_cover_each_run_once_with_its_min_hash(texts, width):
    hashes = scramble(np.array([token for text in texts for token in text], np.uint64))
    offsets = lengths_to_offsets(list(map(len, texts)))
    windows = zip(*compact_windows(hashes, offsets, width))
    actual = [
        (run, hashes[centre])
        for start, end, centre in windows
        for run in range(start, end)
    ]
    runs = (
        run
        for start, end in zip(offsets, offsets[1:])
        for run in range(start, end - width + 1)
    )
    assert actual == [(run, hashes[run : run + width].min()) for run in runs]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 9)), max_size=12),
    st.integers(1, 4),
)
def test_interval_join_counts_overlaps(intervals, min_count):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    actual = [
        x
        for start, end in zip(*find_covered_ranges(starts, starts + lengths, min_count))
        for x in range(start, end)
    ]
    assert actual == [
        x
        for x in range(40)
        if sum(start <= x < start + n for start, n in intervals) >= min_count
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7)), max_size=40),
    st.integers(1, 8),
    st.sampled_from([40, 75, 100]),
    st.sampled_from([scramble, np.copy]),
)
def test_compare_runs_matches_jaccard_similarity(pairs, width, threshold_pct, hash_fn):
    left, right = map(hash_fn, np.array(pairs, np.uint64).reshape(-1, 2).T)
    runs = np.flatnonzero(np.arange(len(left) - width + 1) % 7 < 4)
    expected = []
    for run in runs:
        left_run, right_run = (
            left[run : run + width].tolist(),
            right[run : run + width].tolist(),
        )
        shared = [pos for pos, token in enumerate(left_run) if token in right_run]
        is_similar = 100 * len({*left_run} & {*right_run}) >= threshold_pct * len(
            {*left_run, *right_run}
        )
        expected.append(
            (
                left_run == right_run,
                *((shared[0], shared[-1] + 1) if is_similar else (0, 0)),
            )
        )
    assert list(zip(*compare_runs(left, right, runs, width, threshold_pct))) == expected


def test_compare_runs_memory_scales_with_token_count_not_width():
    hashes = scramble(np.arange(2000, dtype=np.uint64))
    tracemalloc.start()
    try:
        _, starts, ends = compare_runs(
            hashes, np.roll(hashes, 1), np.arange(1800), 200, 75
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert set(zip(starts, ends)) == {(0, 199)}
    assert peak_bytes < 100 * hashes.nbytes


def test_finds_passages_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(passage_search, "MAX_BROADCAST_KEYS", 0)
    passages_df = find_repeated_passages(table(spark, [(n, PASSAGE) for n in range(3)]))
    assert to_multiset(passages_df) == to_multiset((n, 0, 60, 0, 0) for n in (1, 2))


def test_keeps_only_first_occurrence_of_duplicate_passage(spark):
    docs = [
        (n, f"before{n} " * (n % 70) + f"{PASSAGE} after{n} {generate_text(n, 30)}")
        for n in range(5, 300)
    ]
    passages_df = find_repeated_passages(table(spark, docs))
    assert to_multiset(passages_df) == to_multiset(
        (n, n % 70, n % 70 + 60, 5, 5) for n in range(6, 300)
    )


def test_marks_near_duplicates_but_not_short_or_dissimilar_passages(spark):
    words = generate_text(2, 200).split()
    near_duplicate = [*words[:60], "new", *words[61:130], "extra", *words[130:]]
    dissimilar = [word if pos % 20 else "other" for pos, word in enumerate(words)]
    passages = [
        words,
        near_duplicate,
        dissimilar,
        words[10:59],
        words[10:60],
        generate_text(3, 60).split() * 3,
    ]
    docs = [
        (n, " ".join([generate_text(10 + n, 25), *passage, generate_text(20 + n, 25)]))
        for n, passage in enumerate(passages)
    ]
    assert spans_by_id(mark_repeated_passages(table(spark, docs))) == {
        1: [(25, 226)],
        4: [(25, 75)],
    }


def test_high_recall_for_short_passages_edited_in_the_middle(spark):
    docs = []
    for n in range(300):
        words = generate_text(n, 60).split()
        edited = [*words[:30], *[["new"], [], ["one", "more"]][n % 3], *words[31:]]
        docs += [
            (n, " ".join(words)),
            (1000 + n, " ".join(["opening"] * 9 + edited + ["closing"] * 9)),
        ]
    doc_spans = spans_by_id(mark_repeated_passages(table(spark, docs)))
    assert min(doc_spans) >= 1000
    assert sum(end - start >= 55 for (start, end), in doc_spans.values()) >= 290


def test_finds_exact_duplicates_despite_earlier_fragments_and_repetitive_text(spark):
    words = PASSAGE.split()
    docs = [(n, " ".join(words[n : n + 5] * 30)) for n in range(56)]
    docs += [
        (100, PASSAGE),
        (101, f"{generate_text(5, 7)} {PASSAGE}"),
        (102, "la " * 55),
        (103, "la " * 3000),
    ]
    assert spans_by_id(mark_repeated_passages(table(spark, docs))) == {
        101: [(7, 67)],
        103: [(0, 3000)],
    }


def all_windows_collide(left: str, right: str) -> bool:
    """Return whether all aligned runs of two equal-length texts meet the MinHash collision threshold."""
    defaults = PassageSettings()
    tokens = defaults.tokens(pa.array([left, right]))[0].reshape(2, -1)
    runs = np.lib.stride_tricks.sliding_window_view(tokens, defaults.width, axis=1)
    n_collisions = sum(
        np.equal(*scramble(runs, seed).min(axis=2)) for seed in range(defaults.hashes)
    )
    return n_collisions.min() >= defaults.min_collisions


def test_near_duplicates_among_template_variants_match_brute_force(spark):
    docs, colliding_ids = [], set()
    for n in range(40):
        variants = [
            replace_words_at(generate_text(n, 60), f"name{k}", 18, 40) for k in range(8)
        ]
        docs += enumerate(
            [*variants, replace_words_at(variants[-1], "edit", 29)], 10 * n
        )
        if all_windows_collide(variants[-1], docs[-1][1]):
            colliding_ids.add(docs[-1][0])
    expected = find_near_repeated_words(docs)
    actual = get_removed_words(spark, docs)
    assert len(expected) == 40 and len(colliding_ids) >= 36
    assert [
        doc_id
        for doc_id in sorted(colliding_ids)
        if actual.get(doc_id) != expected[doc_id]
    ] == []
    assert all(
        positions <= expected.get(doc_id, set()) for doc_id, positions in actual.items()
    )


def test_finds_source_when_many_documents_contain_each_shared_token(spark):
    distractors = [
        replace_words_at(PASSAGE, f"name{n}", *[(14, 36), (22, 44)][n % 2], 29)
        for n in range(600)
    ]
    docs = [
        *enumerate(distractors),
        (600, replace_words_at(PASSAGE, "one", 29)),
        (601, replace_words_at(PASSAGE, "other", 29)),
    ]
    actual = get_removed_words(spark, docs)
    assert actual == find_near_repeated_words(docs[-6:]) == {601: set(range(60))}


def test_passage_removal_handles_edge_case_rows(spark):
    long_text = generate_text(6, 200_000)
    unchanged_rows = [
        (1, None),
        (2, ""),
        (3, f"{long_text} {PASSAGE}"),
        (None, PASSAGE),
        (6, f"a {PASSAGE}"),
    ]
    duplicate_rows = [(4, f"Ünï\n{PASSAGE.upper()}\tend")] * 2 + [
        (5, long_text),
        (6, f"b {PASSAGE}"),
    ]
    docs_df = with_conflicting_columns(table(spark, unchanged_rows + duplicate_rows))
    cleaned_df = remove_repeated_passages(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = unchanged_rows + [(4, "Ünï\n\tend")] * 2 + [(5, ""), (6, "b ")]
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(expected)


def test_empty_table(spark):
    assert mark_repeated_passages(table(spark, [])).count() == 0


def test_job_removes_all_exact_duplicates_with_few_false_positives(spark, samples):
    docs = read_sample_rows(samples / "sf0.01", "documents", "doc_id", "text")
    must_remove = find_repeated_words(docs, 50)
    may_remove = find_repeated_words(docs, 5)
    result = queries.passage_deduplication(spark, str(samples / "sf0.01")).collect()
    assert len(result) == len(docs) and any(must_remove.values())
    for row, (doc_id, text) in zip(sorted(result), sorted(docs)):
        spans = [map(int, span.split(":")) for span in row.spans.split(",") if span]
        removed = {pos for start, end in spans for pos in range(start, end)}
        assert (
            must_remove[doc_id] <= removed
            and len(removed - may_remove[doc_id]) <= len(removed) // 10
        )
        assert row.text.split() == [
            word for pos, word in enumerate(text.split()) if pos not in removed
        ]
        assert row.n_removed == len(removed) <= row.n_repeated
