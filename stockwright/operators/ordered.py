"""Row numbers, running totals and lags over groups too large for a single task.

A window function sends each group to one task. These operators instead range-partition the rows
evenly and apply the window within each partition. One summary row per partition and group carries
state across partition boundaries, so no task processes more than one partition regardless of skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockwright.functions.sql import columns
from stockwright.operators.frames import aggregate_by
from stockwright.sinks.scratch import checkpoint


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition the rows, add the partition ID as ``_slice`` and checkpoint the result.

    The checkpoint is needed because range boundaries are sampled and could change on recomputation.
    """
    partitioned_df = df.repartitionByRange(*columns(*group_cols, *order_cols))
    return checkpoint(partitioned_df.selectExpr("*", "spark_partition_id() AS _slice"))


def _over_clause(
    partition_cols: Sequence[str], order_cols: Sequence[str] = (), frame: str = ""
) -> str:
    partition_by = f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    order_by = f"ORDER BY {', '.join(order_cols)}" if order_cols else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], weight: str
) -> DataFrame:
    """Add 1-based ``position``, exclusive running total ``weight_before`` and group ``weight_total``.

    ``order_cols`` sort ascending and must uniquely identify each row within a group. If
    ``group_cols`` is empty, the whole table is one group. Group columns and weights must not be null.
    """
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    partition_cols = [*group_cols, "_slice"]
    partitioned_df = _range_partition(df, group_cols, order_cols)
    offsets_df = aggregate_by(
        partitioned_df, partition_cols, _rows="count(*)", _weight=f"sum({weight})"
    ).selectExpr(
        *partition_cols,
        f"coalesce(sum(_rows) {_over_clause(group_cols, ['_slice'], preceding_frame)}, 0) AS _rows_before",
        f"coalesce(sum(_weight) {_over_clause(group_cols, ['_slice'], preceding_frame)}, 0) AS _weight_before",
        f"sum(_weight) {_over_clause(group_cols)} AS weight_total",
    )
    local_sum_expr = f"coalesce(sum({weight}) {_over_clause(partition_cols, order_cols, preceding_frame)}, 0)"
    return partitioned_df.join(offsets_df, partition_cols).selectExpr(
        *df.columns,
        f"_rows_before + row_number() {_over_clause(partition_cols, order_cols)} AS position",
        f"_weight_before + {local_sum_expr} AS weight_before",
        "weight_total",
    )


def with_lag(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value: str
) -> DataFrame:
    """Add ``previous``: the ``value`` of the preceding row in the group, or null for the first row.

    ``order_cols`` sort ascending and must uniquely identify each row within a group. Group columns
    and values must not be null; wrap a nullable value in a struct.
    """
    partition_cols = [*group_cols, "_slice"]
    partitioned_df = _range_partition(df, group_cols, order_cols)
    last_values_df = aggregate_by(
        partitioned_df,
        partition_cols,
        _closing=f"max_by({value}, struct({', '.join(order_cols)}))",
    )
    boundary_df = last_values_df.selectExpr(
        *partition_cols,
        f"lag(_closing) {_over_clause(group_cols, ['_slice'])} AS _carried",
    )
    return partitioned_df.join(
        boundary_df.filter("_carried IS NOT NULL"), partition_cols, "left"
    ).selectExpr(
        *df.columns,
        f"coalesce(lag({value}) {_over_clause(partition_cols, order_cols)}, _carried) AS previous",
    )
