"""Helpers for document tables, which have ``doc_id``, ``text`` and any additional columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.llm.workspace import Workspace, filter_by_keys
from stockwright.sinks.store import Store

ROW_KEY = ["id", "row_hash"]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return Store(spark, data_dir).read(name)


def wrap_rows(docs: DataFrame, *cols: str | Column) -> DataFrame:
    """Select ``cols`` and nest the full row in an ``original`` struct to avoid name collisions."""
    return docs.select(*cols, F.struct("*").alias("original"))


def unwrap_rows(wrapped_df: DataFrame, text: Column | None = None) -> DataFrame:
    """Restore the rows nested by :func:`wrap_rows`, optionally replacing ``text``.

    If the rows have an ``n_chars`` column, it is recomputed wherever the text changed.
    """
    row = F.col("original")
    if text is not None:
        schema = wrapped_df.schema["original"].dataType
        if "n_chars" in schema.names:
            length = F.when(text.eqNullSafe(row["text"]), row["n_chars"]).otherwise(
                F.length(text)
            )
            row = row.withField("n_chars", length.cast(schema["n_chars"].dataType))
        row = row.withField("text", text)
    return wrapped_df.select(row.alias("original")).select("original.*")


def with_row_key(docs: DataFrame, *content_cols: str) -> DataFrame:
    """Add ``ROW_KEY``: two non-null longs that identify a row by its ID and ``content_cols``."""
    key_exprs = [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
        F.xxhash64("doc_id", *content_cols),
    ]
    return docs.withColumns(dict(zip(ROW_KEY, key_exprs)))


def split_duplicate_ids(df: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """Split (id, value) rows into those with a unique ID and the maximum value per duplicated ID.

    Rows with a null ID are dropped. Values are shuffled only for duplicated IDs.
    """
    key_col, value_col = df.columns
    df = df.filter(F.isnotnull(key_col))
    duplicate_keys_df = work.step(
        df.groupBy(key_col).count().filter("count > 1").select(key_col)
    )
    if duplicate_keys_df.isEmpty():
        return df, df.limit(0)
    deduplicated_df = (
        filter_by_keys(df, duplicate_keys_df)
        .groupBy(key_col)
        .agg(F.max(value_col).alias(value_col))
    )
    return filter_by_keys(df, duplicate_keys_df, "left_anti"), work.step(
        deduplicated_df
    )


def in_sample(key: Column, fraction: float | Column) -> Column:
    """Return a predicate that samples ``fraction`` of the keys by hash, independent of partitioning."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(2**52)) < fraction * 2**52
