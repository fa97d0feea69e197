"""Deduplication and upserts by key.

These use aggregates rather than window functions: each task reduces its rows to one per key before
the shuffle, so a key with millions of versions does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockwright.operators.frames import with_columns, aggregate_by


def _pick_by_order_expr(
    agg_func: str, value_cols: Sequence[str], order_by: Sequence[str]
) -> str:
    return f"{agg_func}(struct({', '.join(value_cols)}), struct({', '.join(order_by)}))"


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Its nulls also overwrite earlier values."""
    value_cols = [name for name in df.columns if name not in keys]
    return aggregate_by(
        df, keys, _last=_pick_by_order_expr("max_by", value_cols, order_by)
    ).selectExpr(*keys, "_last.*")


def upsert_fields(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """Merge rows per key, taking ``update_cols`` from the last row and the rest from the first."""
    preserved_cols = [name for name in df.columns if name not in (*keys, *update_cols)]
    merged = aggregate_by(
        df,
        keys,
        _first=_pick_by_order_expr("min_by", preserved_cols, order_by),
        _last=_pick_by_order_expr("max_by", update_cols, order_by),
    )
    return merged.selectExpr(*keys, "_first.*", "_last.*")


def insert_missing(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all existing rows plus incoming rows with new keys. Keys must be unique in each input."""
    combined = with_columns(existing, _exists="true").unionByName(
        with_columns(incoming, _exists="false")
    )
    return deduplicate_keep_last(combined, keys, ["_exists"]).drop("_exists")
