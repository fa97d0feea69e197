"""Approximate nearest neighbour search by Euclidean distance using a k-means tree.

The tree is fitted on a bounded sample, and every row is indexed by its leaf. Brute-force search over a
sample of queries provides ground truth, and the number of leaves to visit is increased until the sample
reaches the target recall. Each query then selects that many leaves by best-bin-first traversal.

Neighbouring leaves are stored together in a shard. A query is sent once to each shard it needs, along
with the leaves to visit there. Shards and their queries are both split into blocks, so the work per
task is bounded even under heavy skew, such as one vector making up a third of the table.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockwright.llm.arrays import build_list_array, factorize_keys, flatten_lists
from stockwright.llm.documents import split_duplicate_ids
from stockwright.llm.kmeans_tree import KMeansTree, squared_distances
from stockwright.llm.workspace import Workspace, filter_by_keys, workspace


class SearchSettings(NamedTuple):
    k: int = 10
    recall: float = 0.95
    branching: int = 16
    leaf_rows: int = (
        256  # target rows per leaf; exceeded when there are too few samples to split it
    )
    sample_numbers: int = (
        2_000_000  # maximum elements (rows x dimensions) in the tree's training sample
    )
    calibration_queries: int = 256
    block_numbers: int = (
        500_000  # elements (rows x dimensions) per block of vectors or queries
    )


_MIN_LEAF_POINTS = 16
_MAX_BATCH_ELEMENTS = 2_000_000
_CANDIDATE_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, leaf INT"
_RESULT_SCHEMA = """query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE, leaf_visits INT,
    calibrated_recall DOUBLE"""


def _unpack_vectors(rows) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and a float64 matrix from a non-empty array of (id, vector, ...) structs."""
    ids, vectors, *_ = rows.flatten()
    return ids.to_numpy(), vectors.flatten().to_numpy().astype(np.float64).reshape(
        len(ids), -1
    )


def _top_k_per_query(candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by(
        [(name, "ascending") for name in ("query_id", "score", "vec_id")]
    )
    query_ids = candidates["query_id"].to_numpy()
    return candidates.filter(
        np.arange(len(candidates)) - np.searchsorted(query_ids, query_ids) < k
    )


def _prune_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``k`` + 1 smallest ids per distinct vector, since the rest can never rank in the top k."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, group_ids))
    keep_idx = order[
        np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order]) <= k
    ]
    return ids[keep_idx], vectors[keep_idx]


def _search_leaf(leaf: int, members, queries, k: int) -> Iterator[pa.Table]:
    """Select candidates by matrix product, allowing for rounding error, then rerank by exact distance."""
    ids, vectors = _prune_duplicate_vectors(*_unpack_vectors(members), k)
    batch_size = max(_MAX_BATCH_ELEMENTS // len(ids), 1)
    for start in range(0, len(queries), batch_size):
        query_ids, points = _unpack_vectors(queries[start : start + batch_size])
        approx_sq_dists = squared_distances(points, vectors)
        approx_sq_dists[query_ids[:, None] == ids] = np.inf
        kth = min(k, len(ids)) - 1
        tolerance = 1e-10 * (
            np.square(points).sum(axis=1) + np.square(vectors).sum(axis=1).max()
        )
        thresholds = np.partition(approx_sq_dists, kth)[:, kth] + tolerance
        candidates = np.argwhere(
            (approx_sq_dists <= thresholds[:, None]) & (approx_sq_dists < np.inf)
        )
        for chunk in np.array_split(
            candidates, len(candidates) * points.shape[1] // _MAX_BATCH_ELEMENTS + 1
        ):
            query_idx, member_idx = chunk.T
            scores = np.sqrt(
                np.square(points[query_idx] - vectors[member_idx]).sum(axis=1)
            )
            columns = [
                query_ids[query_idx],
                ids[member_idx],
                scores,
                np.full(len(query_idx), leaf, np.int32),
            ]
            yield _top_k_per_query(
                pa.table(columns, names=["query_id", "vec_id", "score", "leaf"]), k
            )


def _group_by_leaf(rows: pa.StructArray) -> Iterator[tuple[int, pa.StructArray]]:
    """Explode the ``leaves`` field and return a (leaf, rows) pair for each distinct leaf."""
    row_idx, leaves = flatten_lists(rows.field("leaves"))
    order = np.argsort(leaves.to_numpy())
    unique_leaves, starts = np.unique(leaves.to_numpy()[order], return_index=True)
    return zip(
        unique_leaves.tolist(), map(rows.take, np.split(row_idx[order], starts[1:]))
    )


def _search_blocks(
    blocks: DataFrame, k: int, queries: pa.StructArray | None = None
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each query.

    By default, each block's queries search their assigned leaves. Explicit ``queries`` search all leaves.
    """

    def iter_leaf_groups(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, pa.StructArray, pa.StructArray]]:
        for row_idx in range(len(batch)):
            members = dict(_group_by_leaf(batch["members"][row_idx].values))
            if queries is None:
                query_groups = _group_by_leaf(batch["queries"][row_idx].values)
            else:
                query_groups = ((leaf, queries) for leaf in members)
            yield from (
                (leaf, members[leaf], leaf_queries)
                for leaf, leaf_queries in query_groups
                if leaf in members
            )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if candidates := [
                chunk
                for group in iter_leaf_groups(batch)
                for chunk in _search_leaf(*group, k)
            ]:
                yield from _top_k_per_query(
                    pa.concat_tables(candidates), k
                ).to_batches()

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return (
        blocks.mapInArrow(search, _CANDIDATE_SCHEMA)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
    )


def _prepare_vectors(df: DataFrame, work: Workspace) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), "embedding").filter(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    unique, deduplicated = split_duplicate_ids(df, work)
    return unique.union(deduplicated)


def _sample_rows(df: DataFrame, size: int, work: Workspace) -> pa.StructArray:
    """Collect a deterministic sample of at most ``size`` rows, independent of partitioning."""
    ids = work.step(
        df.select("vec_id").orderBy(F.xxhash64("vec_id"), "vec_id").limit(size)
    )
    sample = filter_by_keys(df, ids).toArrow().sort_by("vec_id")
    return pa.StructArray.from_arrays(
        [c.combine_chunks() for c in sample.columns], sample.column_names
    )


def _assign_shards(tree: KMeansTree, sizes: dict, shard_rows: int) -> np.ndarray:
    """Return the shard of each leaf, indexed by node id.

    Neighbouring leaves share a shard up to ``shard_rows`` rows. An oversized leaf gets its own shard.
    """
    shards = np.zeros(len(tree.centres), np.int32)
    shard = 0
    n_rows = 0
    for leaf in filter(sizes.__contains__, tree.leaves()):
        if n_rows + sizes[leaf] > shard_rows:
            shard, n_rows = shard + 1, 0
        shards[leaf], n_rows = shard, n_rows + sizes[leaf]
    return shards


def _assign_leaves(
    tree: KMeansTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield batch.append_column(
            "leaf",
            pa.array(tree.leaves_of(_unpack_vectors(batch.to_struct_array())[1])),
        )


def _route_queries(
    tree: KMeansTree, sizes: dict, shards: np.ndarray, visits: int, k: int, batches
) -> Iterator[pa.RecordBatch]:
    """Emit one row per (query, shard) pair, listing the leaves to search.

    Each query gets its first ``visits`` leaves, plus any needed to cover more than ``k`` rows.
    """

    def select_leaves(query: np.ndarray) -> list[int]:
        leaves, n_rows = [], 0
        for leaf in filter(sizes.__contains__, tree.best_bins(query)):
            leaves.append(leaf)
            n_rows += sizes[leaf]
            if len(leaves) >= visits and n_rows > k:
                break
        return leaves

    batch_size = max(_MAX_BATCH_ELEMENTS // (visits * tree.centres.shape[1]), 1)
    for batch in (
        source[i : i + batch_size]
        for source in batches
        for i in range(0, len(source), batch_size)
    ):
        leaves_per_query = map(
            select_leaves, _unpack_vectors(batch.to_struct_array())[1]
        )
        query_idx, leaves = flatten_lists(
            pa.array(leaves_per_query, pa.list_(pa.int32()))
        )
        shard_ids = shards[leaves.to_numpy()]
        route_ids, first_idx = factorize_keys(query_idx, shard_ids)
        order = np.argsort(route_ids)
        routes = batch.take(query_idx[first_idx]).append_column(
            "shard", pa.array(shard_ids[first_idx])
        )
        yield routes.append_column(
            "leaves",
            build_list_array(route_ids[order], len(first_idx), leaves.take(order)),
        )


def _map_and_materialize(
    df: DataFrame, map_func, extra_schema: str, work: Workspace
) -> DataFrame:
    """Apply ``map_func``, which appends the ``extra_schema`` columns, and materialize the result."""
    schema = StructType([*df.schema, *StructType.fromDDL(extra_schema)]).toNullable()
    return work.step(df.mapInArrow(map_func, schema))


def _split_into_blocks(
    df: DataFrame, block_rows: int, col_name: str
) -> tuple[DataFrame, DataFrame]:
    """Split each shard into blocks of about ``block_rows`` rows.

    Returns the blocks, with their rows in the array column ``col_name``, and the block ids per shard.
    """
    block_counts = df.groupBy("shard").agg(
        F.ceil(F.count("*") / block_rows).alias("n_blocks")
    )
    block_id = F.pmod(F.xxhash64("vec_id", "shard"), F.col("n_blocks")).alias(
        f"{col_name}_block"
    )
    # Safe to broadcast: the tree's sample size bounds the number of leaves, and therefore of shards.
    blocks = df.join(F.broadcast(block_counts), "shard").groupBy("shard", block_id)
    return (
        blocks.agg(
            F.collect_list(F.struct("vec_id", "embedding", "leaves")).alias(col_name)
        ),
        block_counts.selectExpr(
            "shard", f"explode(sequence(0, n_blocks - 1)) AS {col_name}_block"
        ),
    )


def calibrate_leaf_visits(
    tree: KMeansTree,
    sizes: dict,
    queries: pa.StructArray,
    ground_truth: pa.Table,
    target_recall: float,
) -> tuple[int, float]:
    """Return the number of leaves to visit and the recall it achieves on ``queries``.

    The count grows by 10 percent per step until mean recall minus two standard errors reaches
    ``target_recall``.
    """
    leaf_ranks = []
    for query_id, point in zip(*_unpack_vectors(queries)):
        rank_by_leaf = {
            leaf: n
            for n, leaf in enumerate(
                filter(sizes.__contains__, tree.best_bins(point)), 1
            )
        }
        if len(
            leaves := ground_truth["leaf"].to_numpy()[
                ground_truth["query_id"].to_numpy() == query_id
            ]
        ):
            leaf_ranks.append(np.array([rank_by_leaf[leaf] for leaf in leaves]))
    visits = 1
    while True:
        recalls = np.array([np.mean(ranks <= visits) for ranks in leaf_ranks] or [1.0])
        if recalls.mean() - 2 * recalls.std() / np.sqrt(
            len(recalls)
        ) >= target_recall or visits == len(sizes):
            return visits, float(recalls.mean())
        visits = min(ceil(1.1 * visits), len(sizes))


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours in ``vectors`` for each row of ``queries``.

    Both inputs have the columns (vec_id, embedding). Returns query_id, rank (1-based), vec_id and score,
    the distance in double precision, with ties broken by the smaller id. A query never matches its own
    id, and matches all other rows if there are fewer than ``k``. ``leaf_visits`` and
    ``calibrated_recall`` report the calibration result.

    Rows are dropped if the id or vector is null, if the vector is empty, all zeros or has a null or
    non-finite element, or if its dimension is not the most common one in ``vectors``. Rows are
    deduplicated by id, keeping the greatest vector. Other columns are ignored. The result is empty if
    either input has no valid rows.
    """
    spark, k = vectors.sparkSession, settings.k
    with workspace(spark, "neighbours") as work:
        vectors, queries = _prepare_vectors(vectors, work), _prepare_vectors(
            queries, work
        )
        dimension_counts = vectors.groupBy(
            F.size("embedding").alias("dimension")
        ).count()
        dimension, n_rows = dimension_counts.orderBy(
            F.desc("count"), "dimension"
        ).first() or (0, 0)
        vectors, queries = (
            df.filter(F.size("embedding") == dimension) for df in (vectors, queries)
        )
        query_sample = _sample_rows(queries, settings.calibration_queries, work)
        if not len(query_sample):
            return spark.createDataFrame([], _RESULT_SCHEMA)

        _, points = _unpack_vectors(
            _sample_rows(vectors, max(settings.sample_numbers // dimension, 1), work)
        )
        leaf_points = max(settings.leaf_rows * len(points) / n_rows, _MIN_LEAF_POINTS)
        tree = KMeansTree(points, settings.branching, leaf_points)
        block_rows = max(settings.block_numbers // dimension, 1)
        assigned = _map_and_materialize(
            vectors, partial(_assign_leaves, tree), "leaf INT", work
        )
        sizes = dict(assigned.groupBy("leaf").count().collect())
        shards = _assign_shards(tree, sizes, block_rows)
        assigned = assigned.withColumns(
            {"shard": F.lit(shards)[F.col("leaf")], "leaves": F.array("leaf")}
        )
        index, index_block_ids = _split_into_blocks(assigned, block_rows, "members")
        index = work.step(index)

        visits, recall = calibrate_leaf_visits(
            tree,
            sizes,
            query_sample,
            _search_blocks(index, k, query_sample).toArrow(),
            settings.recall,
        )
        route = partial(_route_queries, tree, sizes, shards, visits, k)
        routed = _map_and_materialize(
            queries, route, "shard INT, leaves ARRAY<INT>", work
        )
        query_blocks, query_block_ids = _split_into_blocks(
            routed, block_rows, "queries"
        )
        join_keys = ["shard", "members_block", "queries_block"]
        block_pairs = index.join(query_block_ids, "shard").join(
            query_blocks.join(index_block_ids, "shard"), join_keys
        )
        calibration_cols = F.lit(visits).alias("leaf_visits"), F.lit(recall).alias(
            "calibrated_recall"
        )
        return work.result(
            _search_blocks(block_pairs, k).select(
                "query_id", "rank", "vec_id", "score", *calibration_cols
            )
        )
