import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.llm import definitions, queries
from stockwright.llm.arrays import expand_ranges
from stockwright.llm.decontamination import decontaminate, find_contamination
from stockwright.llm.fm_index import FmIndex, build_suffix_array
from tests.llm.support import (
    to_multiset,
    generate_text,
    run_sql,
    table,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
LONG = generate_text(1, 30)
OTHER = generate_text(2, 13)
BENCHMARK = [
    (9, LONG),
    (9, LONG),
    (10, LONG),
    (2, OTHER),
    (3, "Café au lait"),
    (4, "..."),
    (5, None),
]
BENCHMARK += [(None, "nameless item"), (6, "la la")]
DOCS = [
    (
        1,
        f"{generate_text(3, 40)} {LONG.upper().replace(' ', ', ')}! {generate_text(4, 40)}",
    ),
    (2, " ".join(LONG.split()[:12])),
    (3, " ".join(LONG.split()[12:24])),
    (4, f"{generate_text(5, 247)} {OTHER}"),
    (5, f"{generate_text(6, 248)} {OTHER}"),
    (6, f"{generate_text(7, 400_000)} café-au-LAIT"),
    (7, "CAFÉ au lait"),
    (8, None),
    (9, ""),
    (10, "la " * 500),
    (10, "la " * 500),
    (None, "a nameless item"),
]


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text):
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[pos : pos + ngram_size])
            for pos in range(len(item_words) - ngram_size + 1)
        }
        for pos in range(len(words) - ngram_size + 1 if ngram_size else 0):
            if tuple(words[pos : pos + ngram_size]) in ngrams:
                hit_positions.update(range(pos, pos + ngram_size))
                item_ids |= {str(item_id)} - {"None"}
    return (
        len(words),
        len(hit_positions),
        ",".join(sorted(item_ids)),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 4), min_size=1, max_size=200), st.data())
def test_fm_index_finds_all_occurrences(symbols, data):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )
    pattern = data.draw(st.lists(st.sampled_from(symbols), min_size=1, max_size=4))
    index = FmIndex(np.array(symbols))
    positions = index.locate(expand_ranges(*index.search(np.array([[*pattern, 0]]))))
    assert sorted(positions) == [
        pos for pos in range(len(text)) if text[pos : pos + len(pattern)] == pattern
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_edge_cases_match_brute_force_across_block_sizes(spark, block_bytes):
    docs = with_conflicting_columns(table(spark, DOCS))
    benchmark = table(spark, BENCHMARK, BENCHMARK_SCHEMA)
    result = find_contamination(docs, benchmark, block_bytes=block_bytes)
    result = to_multiset(
        result.selectExpr(
            "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')", "contaminated"
        )
    )
    assert result == to_multiset(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in DOCS
    )
    expected_subset = {
        (4, 260, 13, "2", True),
        (5, 261, 13, "2", False),
        (1, 110, 30, "10,9", True),
    }
    assert expected_subset <= result.keys()


def test_drops_contaminated_documents_and_removes_remaining_matches(spark):
    docs = with_conflicting_columns(
        table(spark, DOCS).selectExpr("*", "length(text) AS n_chars")
    )
    cleaned = decontaminate(docs, table(spark, BENCHMARK, BENCHMARK_SCHEMA))
    assert cleaned.dtypes == docs.dtypes
    rows = {row.doc_id: row for row in cleaned.collect()}
    assert rows.keys() == {2, 3, 5, 6, 7, 8, 9}
    assert (rows[5].text, rows[5].n_chars) == (
        generate_text(6, 248) + " ",
        len(generate_text(6, 248)) + 1,
    )
    assert [rows[doc_id].text for doc_id in (7, 8, 9)] == ["CAFÉ au lait", None, ""]
    assert rows[5].spans == "mine"


def test_empty_tables(spark):
    assert (
        find_contamination(
            table(spark, []), table(spark, BENCHMARK, BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
    assert to_multiset(
        decontaminate(table(spark, DOCS[6:]), table(spark, [], BENCHMARK_SCHEMA))
    ) == to_multiset(DOCS[6:])


def test_job_matches_reference_sql(spark, samples):
    sample_dir = samples / "sf0.01"
    result = (
        queries.benchmark_contamination(spark, str(sample_dir)).drop("spans").collect()
    )
    assert to_multiset(result) == to_multiset(
        run_sql(sample_dir, definitions.BENCHMARK_CONTAMINATION)
    )
    assert any(row.contaminated for row in result)
