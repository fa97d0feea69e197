"""Tests comparing DataFrame operators with brute-force implementations on skewed data."""

import random
import statistics
from collections import defaultdict, deque
from fractions import Fraction

import pytest

from stockwright.operators import outliers
from stockwright.operators.closure import shortest_paths
from stockwright.operators.frames import iter_batches, create_local_df, aggregate_by
from stockwright.operators.joins import semi_join, lookup_join
from stockwright.operators.ordered import with_lag, with_running_total
from stockwright.operators.upserts import (
    insert_missing,
    deduplicate_keep_last,
    upsert_fields,
)
from stockwright.sinks.scratch import materialize
from tests.support import configured, get_executed_plan, collect_sorted_rows

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed() -> list[tuple[str, int, int]]:
    rng = random.Random(1)
    return [(rng.choice("hhhhabc"), number, rng.randrange(4)) for number in range(400)]


@pytest.fixture(scope="module")
def groups() -> dict[str, list[int]]:
    rng = random.Random(2)
    random_groups = {
        f"g{n}": [
            int(rng.paretovariate(1)) * rng.choice([1, 1, -1])
            for _ in range(2 + n % 40)
        ]
        for n in range(120)
    }
    return random_groups | {
        "on the limit": [1010, 1050, *[1030] * 7],
        "on the limit, far out": [10**15 - 5, 10**15 - 1, *[10**15 - 3] * 7],
        "flat": [7] * 9,
    }


def is_outlier(value: int, values: list[int], k: Fraction) -> bool:
    exact = [Fraction(v) for v in values]
    return len(exact) > 1 and (
        value - statistics.mean(exact)
    ) ** 2 > k * k * statistics.variance(exact)


def clipped(values: list[int]) -> tuple:
    inliers, iterations = values, 0
    while (
        remaining := [v for v in inliers if not is_outlier(v, inliers, Fraction(2))]
    ) != inliers:
        inliers, iterations = remaining, iterations + 1
    return (
        len(values),
        iterations,
        len(inliers),
        sum(inliers),
        min(inliers),
        max(inliers),
    )


def create_groups_df(spark, groups: dict[str, list[int]]):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return create_local_df(spark, rows, "key STRING, value BIGINT")


@pytest.mark.parametrize("grouped", [True, False])
def test_running_total_is_correct_across_partitions(spark, skewed, grouped):
    expected = []
    for key, number, weight in skewed:
        group_rows = [(-w, n) for k, n, w in skewed if k == key or not grouped]
        preceding_weights = [-w for w, n in group_rows if (w, n) < (-weight, number)]
        expected.append(
            (
                number,
                len(preceding_weights) + 1,
                sum(preceding_weights),
                -sum(w for w, _ in group_rows),
            )
        )

    df = create_local_df(spark, skewed, "key STRING, number INT, weight INT")
    with configured(spark, NO_COALESCE_SETTINGS):
        ranked_df = with_running_total(
            df, ["key"] * grouped, ["-weight", "number"], "weight"
        )
        assert (
            collect_sorted_rows(ranked_df, "number position weight_before weight_total")
            == expected
        )


def test_lag_is_correct_across_partitions(spark, skewed):
    last_weight_by_key, expected = {}, []
    for key, number, weight in skewed:
        expected.append((number, last_weight_by_key.get(key)))
        last_weight_by_key[key] = weight

    df = create_local_df(spark, skewed, "key STRING, number INT, weight INT")
    with configured(spark, NO_COALESCE_SETTINGS):
        lagged_df = with_lag(df, ["key"], ["number"], "weight")
        assert collect_sorted_rows(lagged_df, "number previous") == expected


def test_lookup_join_splits_skewed_partition_when_plain_join_cannot(spark):
    ids_df = spark.range(60_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "md5(string(id)) AS x"
    )
    counts_df = aggregate_by(skewed_df, ["key"], size="count(*)")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(spark, settings):
        plain_join_df, lookup_join_df = (
            aggregate_by(joined_df, ["key"], x="max(x)", size="max(size)")
            for joined_df in (
                skewed_df.join(counts_df, "key", "left"),
                lookup_join(skewed_df, counts_df, ["key"]),
            )
        )
        assert sorted(plain_join_df.collect()) == sorted(lookup_join_df.collect())
    assert "skew=true" in get_executed_plan(
        lookup_join_df
    ) and "skew=true" not in get_executed_plan(plain_join_df)


@pytest.mark.parametrize("limit", [1, 100])
def test_semi_join_filter_and_join_strategies_match(spark, skewed, limit):
    df = create_local_df(spark, skewed, "key STRING, number INT, weight INT")
    keys_df = create_local_df(spark, [("h", 1), ("a", 2)], "key STRING, weight INT")
    expected = [
        (n,) for key, n, weight in skewed if (key, weight) in (("h", 1), ("a", 2))
    ]
    assert collect_sorted_rows(semi_join(df, keys_df, limit), "number") == expected


def test_iter_batches_and_materialize_handle_any_row_count(spark):
    assert [len(batch) for batch in iter_batches(spark.range(10_500), 5000)] == [
        5000,
        5000,
        500,
    ]
    assert list(iter_batches(spark.range(0))) == [[]]
    assert collect_sorted_rows(
        materialize(spark.range(3), local_rows=2)
    ) == collect_sorted_rows(materialize(spark.range(3)))


def test_upserts(spark):
    schema = "key STRING, turn INT, name STRING, unit STRING"
    df = create_local_df(spark, [("a", 2, None, "BOX"), ("a", 1, "old", "EA")], schema)
    incoming_df = create_local_df(
        spark, [("a", 9, "x", "x"), ("b", 9, "x", "x")], schema
    )
    latest_df = deduplicate_keep_last(df, ["key"], ["turn"])

    assert collect_sorted_rows(
        upsert_fields(df, ["key"], ["turn"], ["name"]), "name unit"
    ) == [(None, "EA")]
    assert collect_sorted_rows(insert_missing(latest_df, incoming_df, ["key"])) == [
        ("a", 2, None, "BOX"),
        ("b", 9, "x", "x"),
    ]


@pytest.mark.parametrize("k", [Fraction(2), Fraction(5, 2)])
def test_outlier_bounds_are_tight_and_inclusive(spark, groups, k):
    moments_df = aggregate_by(
        create_groups_df(spark, groups), ["key"], **outliers.moment_aggregates()
    )
    for key, lower, upper in collect_sorted_rows(
        outliers.with_outlier_bounds(moments_df, k), "key lowest highest"
    ):
        boundary_values = (lower - 1, lower, upper, upper + 1)
        assert [is_outlier(v, groups[key], k) for v in boundary_values] == [
            True,
            False,
            False,
            True,
        ], key


def test_outlier_bounds_are_exact_for_100_billion_entries(spark):
    tail_count = 12_500_000_000
    counts = [(0, tail_count), (2_000_000, 6 * tail_count + 1), (4_000_000, tail_count)]
    histogram_df = create_local_df(spark, counts, "value BIGINT, weight BIGINT")
    bounds_df = outliers.with_outlier_bounds(
        aggregate_by(histogram_df, [], **outliers.moment_aggregates("weight")),
        Fraction(2),
    )
    assert collect_sorted_rows(bounds_df, "lowest highest") == [(0, 4_000_000)]


def test_in_task_sigma_clip_matches_brute_force(spark, groups):
    groups = groups | {"alone": [3]}
    result_df = outliers.sigma_clip(
        create_groups_df(spark, groups), ["key"], Fraction(2)
    )
    assert collect_sorted_rows(result_df) == sorted(
        (key, *clipped(values)) for key, values in groups.items()
    )


def test_sigma_clip_handles_oversized_groups_in_multiple_passes(spark):
    groups = {
        "wide": [9000, 400, -30, *[1, 2, 3] * 4],
        "wide and calm": [1, 2, 3, 4, 5],
        "wide at first": [9000, 400, 30, 3, *[1] * 12],
        "narrow": [50, *[1] * 8],
    }
    result_df = outliers.sigma_clip(
        create_groups_df(spark, groups), ["key"], Fraction(2), max_values=3
    )
    assert collect_sorted_rows(result_df) == sorted(
        (key, *clipped(values)) for key, values in groups.items()
    )


def test_shortest_paths_match_breadth_first_search(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(12)] + [(5, 5), (12, 9), (0, 1)]
    edges += [
        (rng.randrange(20, 40), rng.choice([20, rng.randrange(20, 40)]))
        for _ in range(50)
    ]
    adjacency, expected = defaultdict(set), []
    for origin, target in edges:
        adjacency[origin].add(target)
    for start in list(adjacency):
        depths, queue = {start: 0}, deque([start])
        while queue:
            node = queue.popleft()
            for target in adjacency[node] - depths.keys():
                depths[target] = depths[node] + 1
                queue.append(target)
        expected += [(start, node, depth) for node, depth in depths.items() if depth]

    paths_df = shortest_paths(create_local_df(spark, edges, "origin INT, target INT"))
    assert collect_sorted_rows(paths_df) == sorted(expected)
