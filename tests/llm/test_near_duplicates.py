from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stockwright.llm import definitions, queries
from stockwright.llm.arrays import lengths_to_offsets, scramble
from stockwright.llm.components import connected_components
from stockwright.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from stockwright.llm.shingle_sets import intersection_sizes, find_spanning_edges
from stockwright.llm.superminhash import compute_signatures
from stockwright.llm.workspace import workspace
from tests.llm.support import (
    to_multiset,
    apply_random_edits,
    generate_text,
    run_sql,
    table,
    with_conflicting_columns,
)

TEXT = generate_text(1, 100)
ODD = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Just three WORDS"),
    (5, "just\nthree  words"),
    (6, "three just words"),
    (8, TEXT),
    (8, TEXT),
    (9, apply_random_edits(TEXT, 1, 1)),
    (9, generate_text(2, 50)),
    (None, TEXT),
    (None, generate_text(3, 50)),
    (10, generate_text(4, 150_000)),
    (11, generate_text(4, 135_000)),
    (12, generate_text(4, 100_000)),
]


def brute_force_near_duplicates(docs):
    def build_shingles(text):
        words = text.lower().split()
        return {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))}

    shingles = {doc_id: build_shingles(text) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if 100 * len(shingles[left] & shingles[right]) >= 75 * len(
            shingles[left] | shingles[right]
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingles
    ]


@pytest.mark.parametrize("n_elements", [1, 3, 40, 900])
def test_early_stopping_preserves_signatures(n_elements):
    elements = scramble(np.arange(n_elements, dtype=np.uint64))
    size = 24
    expected = [2**64] * size
    for hashes in zip(*(scramble(elements, rank).tolist() for rank in range(size))):
        slots = list(range(size))
        for rank, hash_value in enumerate(hashes):
            swap_index = rank + (hash_value % 2**24 * (size - rank) >> 24)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            expected[slots[rank]] = min(
                expected[slots[rank]], rank << 48 | hash_value >> 24
            )
    signatures = compute_signatures(
        np.append(elements, elements[:1]), lengths_to_offsets([0, n_elements, 1]), size
    )
    assert signatures[1].tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = scramble(np.arange(1000 * 80, dtype=np.uint64)).reshape(1000, 80)
    left_signatures, right_signatures = (
        compute_signatures(subset.ravel(), lengths_to_offsets([70] * 1000), 200)
        for subset in (elements[:, :70], elements[:, 10:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert estimates.var() < 0.7 * 0.75 * 0.25 / 200


def test_connected_components_of_chain_and_star_over_multiple_passes(spark):
    chain = Random(1).sample(range(-500, 500), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(1001, 1100)),
        (2000, 2001),
    ]
    graph = table(spark, edges, "left BIGINT, right BIGINT")
    with workspace(spark, "test") as temp_workspace:
        result = connected_components(graph, temp_workspace, 60).collect()
    groups = {
        frozenset(r.node for r in result if r.component == label)
        for label in {r[1] for r in result}
    }
    assert groups == {
        frozenset(chain),
        frozenset(range(1000, 1100)),
        frozenset([2000, 2001]),
    }


def test_large_clusters_chains_and_boilerplate_match_brute_force(spark):
    texts = [apply_random_edits(TEXT, seed, 1 + seed % 5) for seed in range(200)]
    texts += [
        apply_random_edits(texts[seed], 1000 + seed, 1) for seed in range(0, 200, 3)
    ]
    texts += [
        f"{generate_text(7, 30)} {generate_text(100 + seed % 90, 2 + seed % 13)}"
        for seed in range(200)
    ]
    texts += [
        " ".join(generate_text(8, 400).split()[pos : pos + 80])
        for pos in range(0, 300, 10)
    ]
    texts += [
        generate_text(9, 104),
        generate_text(9, 79),
        generate_text(10, 104),
        generate_text(10, 78),
    ]
    docs = list(zip(Random(2).sample(range(-1000, 1000), len(texts)), texts))
    expected = brute_force_near_duplicates(docs)
    assert to_multiset(group_near_duplicates(table(spark, docs))) == to_multiset(
        expected
    )
    assert expected[-4][2] == expected[-3][2] and expected[-2][2] != expected[-1][2]


def test_intersection_sizes_from_matrix_products_are_exact(monkeypatch):
    monkeypatch.setattr("stockwright.llm.shingle_sets._CELLS_AT_ONCE", 100)
    rng = np.random.default_rng(1)
    sets = [
        np.unique(scramble(rng.integers(90, size=size, dtype=np.uint64)))
        for size in range(40)
    ]
    expected = [
        [len(set(left) & set(right)) for right in sets[25:]] for left in sets[:30]
    ]
    assert intersection_sizes(sets[:30], sets[25:]).tolist() == expected
    assert intersection_sizes(sets[:1], sets[1:3]).tolist() == [[0, 0]]


def test_block_of_similar_texts_yields_one_fewer_edge_than_components():
    texts = pa.array(f"{TEXT} end{number}" for number in range(60))
    indices = np.arange(60)
    assert (
        len(list(find_spanning_edges(5, 75, texts, indices // 3, indices, indices)))
        == 19
    )


def test_near_threshold_cluster_matches_brute_force_across_blocks_and_salts(
    spark, monkeypatch
):
    monkeypatch.setattr("stockwright.llm.near_duplicates.BLOCK_NODES", 15)
    monkeypatch.setattr("stockwright.llm.near_duplicates._MEMBERS_PER_SALT", 20)
    docs = [(seed, apply_random_edits(TEXT, seed, 2 + seed % 3)) for seed in range(500)]
    expected = brute_force_near_duplicates(docs)
    assert 50 < sum(is_canonical for *_, is_canonical in expected) < 450
    assert to_multiset(group_near_duplicates(table(spark, docs))) == to_multiset(
        expected
    )


def test_edge_case_rows(spark):
    result = group_near_duplicates(with_conflicting_columns(table(spark, ODD)))
    assert to_multiset(result.filter("doc_id < 7").select("n_shingles")) == {
        (0,): 3,
        (1,): 3,
    }
    canonical_rows = [(n, n, True) for n in (1, 2, 3, 4, 6, 8, 8, 9, 10, 12)]
    non_canonical_rows = [
        (5, 4, False),
        (9, 8, False),
        (None, 8, False),
        (None, None, False),
        (11, 10, False),
    ]
    assert to_multiset(result.drop("n_shingles")) == to_multiset(
        canonical_rows + non_canonical_rows
    )


@pytest.mark.parametrize("broadcast_keys", [1000, 0])
def test_deduplication_keeps_one_row_per_group(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr("stockwright.llm.workspace.MAX_BROADCAST_KEYS", broadcast_keys)
    docs = with_conflicting_columns(table(spark, ODD[:12]))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        ODD[n] for n in (0, 1, 2, 3, 5, 6, 9, 11)
    )


def test_empty_table(spark):
    assert group_near_duplicates(table(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, samples):
    sample_dir = samples / "sf0.01"
    result = queries.near_duplicate_groups(spark, str(sample_dir))
    assert to_multiset(result) == to_multiset(
        run_sql(sample_dir, definitions.NEAR_DUPLICATE_GROUPS)
    )
