"""Helpers for composing DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockwright.functions.sql import columns, split_expressions

BATCH_ROWS = 1000


def project(df: DataFrame, select_list: str) -> DataFrame:
    """Select a comma-separated list of columns and aliased expressions, as in SQL."""
    return df.selectExpr(*split_expressions(select_list))


def aggregate_by(df: DataFrame, keys: Sequence[str], **aggregations: str) -> DataFrame:
    """Group by key expressions and compute named aggregate expressions."""
    aliased_exprs = (
        f"{expression} AS {name}" for name, expression in aggregations.items()
    )
    return df.groupBy(*columns(*keys)).agg(*columns(*aliased_exprs))


def with_columns(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns from SQL expression strings."""
    return df.withColumns(dict(zip(expressions, columns(*expressions.values()))))


def with_columns_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns, such as parsed text, evaluating each only once per row.

    Predicate pushdown inlines an ordinary derived column's expression at every reference in a
    filter. Using a generator prevents this, as filters on its output cannot be pushed below it.
    """
    aliased_exprs = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({aliased_exprs})))")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or run statistics, that needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_if_small(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect the rows if there are at most ``limit``, else return None so callers can fall back."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def iter_batches(df: DataFrame, batch_size: int | None = None) -> Iterator[list[Row]]:
    """Iterate over metadata rows, such as file names, in batches of at most ``batch_size``.

    Handles any number of rows, since the driver fetches only one partition at a time. An empty
    DataFrame yields a single empty batch.
    """
    batch_size = batch_size or BATCH_ROWS
    rows = collect_if_small(df, batch_size)
    if rows is not None:
        return iter([rows])
    row_iterator = df.toLocalIterator()
    return iter(lambda: list(islice(row_iterator, batch_size)), [])
