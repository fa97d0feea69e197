"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockwright.functions.sql import literal
from stockwright.operators.frames import collect_if_small

MAX_PUSHED_KEYS = 100


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` onto ``df`` so that Spark can split a skewed key across tasks.

    Spark broadcasts the lookup table if it is small enough. Otherwise it is shuffled, and adaptive
    query execution (AQE) splits skewed partitions, but only if both sides come directly from a
    shuffle and nothing downstream relies on their partitioning. Neither holds in the usual pattern
    here, where the lookup table is aggregated on the join keys or the result is grouped by them
    again. Adding a hash of the keys to the join condition gives the join its own partitioning
    without changing the result.
    """
    key_hash = f"hash({', '.join(join_keys)}) AS _key_hash"
    left_df, right_df = (side.selectExpr("*", key_hash) for side in (df, lookup_df))
    return left_df.join(right_df, ["_key_hash", *join_keys], how).drop("_key_hash")


def semi_join(
    df: DataFrame, keys_df: DataFrame, limit: int = MAX_PUSHED_KEYS
) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys_df`` on all key columns.

    Up to ``limit`` keys are pushed down as a filter so the scan can skip files. Larger key sets use
    a left semi join.
    """
    key_rows = collect_if_small(keys_df, limit)
    if key_rows is None:
        return lookup_join(df, keys_df, keys_df.columns, "left_semi")
    predicates = (
        " AND ".join(
            f"{name} = {literal(value)}" for name, value in key.asDict().items()
        )
        for key in key_rows
    )
    return df.filter(" OR ".join(predicates) or "false")
