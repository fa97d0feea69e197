import numpy as np
import pytest

from stockwright.llm import queries
from stockwright.llm.kmeans_tree import KMeansTree
from stockwright.llm.neighbours import SearchSettings, find_nearest_neighbours
from tests.llm.support import (
    to_multiset,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def generate_clustered_points(n_points: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = 4 * rng.normal(size=(40, 12))
    points = centres[rng.integers(40, size=n_points)] + rng.normal(size=(n_points, 12))
    return points.astype(np.float32)


def recall_against_brute_force(result, points: np.ndarray) -> float:
    """Validate ranks and scores and return mean recall@10. Vector IDs are row indices in ``points``."""
    neighbours_by_query, recalls = {}, []
    for row in sorted(result, key=lambda row: row.rank):
        neighbours_by_query.setdefault(row.query_id, []).append(row)
    for query_id, rows in neighbours_by_query.items():
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        distances[query_id] = np.inf
        assert [row.rank for row in rows] == list(range(1, 11))
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [distances[r.vec_id] for r in rows], 1e-12
        )
        recalls.append(
            len(
                {r.vec_id for r in rows}
                & set(np.argsort(distances, kind="stable")[:10])
            )
            / 10
        )
    return np.mean(recalls)


def test_traversal_starts_at_query_leaf_and_visits_each_leaf_once():
    points = generate_clustered_points(1000).astype(float)
    tree = KMeansTree(points, 4, 20)
    leaves = tree.leaves_of(points)
    for point, leaf in zip(points[:20], leaves):
        visit_order = list(tree.best_bins(point))
        assert visit_order[0] == leaf and sorted(visit_order) == sorted(
            set(leaves)
        ) == sorted(tree.leaves())


def test_meets_recall_target_beyond_calibration_set_with_few_leaf_visits(spark):
    points = generate_clustered_points(6000)
    points[::3] = points[0]
    vectors = table(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    settings = SearchSettings(
        leaf_rows=30, sample_numbers=40_000, calibration_queries=100, block_numbers=600
    )
    result = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 10 = 0"), settings
    ).collect()
    assert len(result) == 6000 and result[0].leaf_visits < 20
    assert (
        recall_against_brute_force([row for row in result if row.query_id % 3], points)
        >= 0.9
    )
    assert (
        recall_against_brute_force(
            [row for row in result if not row.query_id % 3], points
        )
        == 1
    )


def test_results_are_independent_of_shard_and_block_size(spark):
    points = generate_clustered_points(1500)
    points[::3] = points[0]
    vectors = table(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    configs = (
        SearchSettings(leaf_rows=20, block_numbers=block_size)
        for block_size in (120, 2400, 10**6)
    )
    small_block_result, medium_block_result, large_block_result = (
        to_multiset(
            find_nearest_neighbours(vectors, vectors.filter("vec_id % 10 = 0"), config)
        )
        for config in configs
    )
    assert (
        small_block_result == medium_block_result == large_block_result
        and large_block_result.total() == 1500
    )


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (4, [1.0, 0.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_embeddings, 5)]
    vectors = with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA))
    result = find_nearest_neighbours(
        vectors, vectors.filter("vec_id = 1 OR vec_id > 4")
    )
    expected = [(1, 1, 4, 0.0), (1, 2, 2, 2.0), (1, 3, 3, 2.0)]
    assert to_multiset(
        result.select("query_id", "rank", "vec_id", "score")
    ) == to_multiset(expected)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    vectors = table(spark, rows, VECTORS_SCHEMA)
    assert find_nearest_neighbours(vectors, vectors).count() == 0


def test_job_meets_recall_target(spark, samples):
    ids, points = zip(
        *sorted(
            read_sample_rows(samples / "sf0.1", "embeddings", "vec_id", "embedding")
        )
    )
    assert ids == tuple(range(len(ids)))
    result = queries.embedding_neighbours(spark, str(samples / "sf0.1")).collect()
    assert {row.query_id for row in result} == set(ids[::100])
    assert recall_against_brute_force(result, np.array(points)) >= 0.9
