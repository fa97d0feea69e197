"""A directory of Parquet tables with read, overwrite, append and upsert operations."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timezone
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StringType, StructType

from stockwright.functions.sql import columns, literal, is_in
from stockwright.operators.frames import with_columns, create_local_df
from stockwright.operators.upserts import deduplicate_keep_last
from stockwright.sinks.files import SUCCESS_MARKER, SharedPath

TABLE_SUFFIX = ".parquet"
METADATA_TABLE = "metadata"


def current_timestamp_str() -> str:
    """Return the current UTC time in the ISO 8601 format used for store metadata."""
    return datetime.now(timezone.utc).isoformat()


class Store:
    """Tables stored as ``<root>/<name>.parquet``. Concurrent writes to a table are not supported."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = SharedPath(spark, str(root))

    def path(self, table: str) -> SharedPath:
        return self.root / f"{table}{TABLE_SUFFIX}"

    def has(self, table: str) -> bool:
        return self.path(table).exists()

    @contextmanager
    def staging(self) -> Iterator["Store"]:
        """Yield a hidden nested store for temporary tables, which is deleted on exit."""
        with self.root.staging_area() as staging_dir:
            yield Store(self.spark, str(staging_dir))

    def tables(self) -> list[str]:
        names = self.root.names()
        return [
            name.removesuffix(TABLE_SUFFIX)
            for name in names
            if name.endswith(TABLE_SUFFIX)
        ]

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. A schema avoids an inference job and keeps partition values like 001 as strings."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(str(self.path(table)))

    def read_partitioned(
        self, table: str, schema: StructType, *partition_by: str
    ) -> DataFrame:
        """Read exactly the columns in ``schema``, restoring empty string partition values.

        Partition keys are never null, but Spark writes "" to the null partition.
        """
        string_keys = {
            name for name in partition_by if schema[name].dataType == StringType()
        }
        exprs = (
            f"coalesce({name}, '') AS {name}" if name in string_keys else name
            for name in schema.names
        )
        return self.read(table, schema).selectExpr(*exprs)

    def read_values(
        self, table: str, schema: StructType, partition_col: str, values: Iterable
    ) -> DataFrame:
        """Read the partitions for the given numeric or date values, without listing other partitions."""
        partition_dirs = (
            self.path(table) / f"{partition_col}={value}" for value in values
        )
        existing_paths = [str(path) for path in partition_dirs if path.exists()]
        if not existing_paths:
            return create_local_df(self.spark, [], schema.toDDL())
        return (
            self.spark.read.schema(schema)
            .option("basePath", str(self.path(table)))
            .parquet(*existing_paths)
        )

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return it as stored."""
        df.write.parquet(str(self.path(table)), mode="overwrite")
        return self.read(table, df.schema)

    def write_stamped(self, table: str, df: DataFrame) -> DataFrame:
        """Like :meth:`write`, but also store a ``calculated_at`` timestamp, which is not returned."""
        return self.write(
            table, with_columns(df, calculated_at="current_timestamp()")
        ).drop("calculated_at")

    def write_measured(
        self, table: str, df: DataFrame, **metrics: str
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`write`, but also compute aggregate metrics of the written rows in the same pass."""
        observed_df, observation = observe_metrics(df, **metrics)
        return self.write(table, observed_df), observation.get

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows. This is not idempotent, so readers must tolerate duplicates."""
        df.write.partitionBy(*partition_by).parquet(
            str(self.path(table)), mode="append"
        )

    def replace_partitions(
        self, table: str, df: DataFrame, *partition_by: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and return the full table.

        Spark stages the new files and commits them once all tasks have succeeded, so a failed
        job leaves the existing rows in place and ``df`` may be derived from the table itself.
        """
        writer = df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            *partition_by
        )
        writer.parquet(str(self.path(table)), mode="overwrite")
        return self.read_partitioned(table, df.schema, *partition_by)

    def replace_values(
        self, table: str, df: DataFrame, partition_col: str, values: Iterable
    ) -> DataFrame:
        """Like :meth:`replace_partitions`, but also truncate partitions in ``values`` absent from ``df``."""
        observed_df, observation = observe_metrics(
            df, written=f"collect_set({partition_col})"
        )
        self.replace_partitions(table, observed_df, partition_col)
        empty_partitions = {
            f"{partition_col}={value}"
            for value in set(values) - set(observation.get["written"])
        }
        dir_names = (
            {unquote(name): name for name in self.path(table).names()}
            if empty_partitions
            else {}
        )
        for partition in empty_partitions:
            partition_dir = self.path(table) / dir_names.get(
                partition, quote(partition, safe="=")
            )
            df.drop(partition_col).limit(0).write.parquet(
                str(partition_dir), mode="overwrite"
            )
        return self.read_partitioned(table, df.schema, partition_col)

    def write_snapshot(
        self, table: str, df: DataFrame, snapshot_date: date
    ) -> DataFrame:
        """Overwrite one ``snapshot_date`` partition of a history table and return that snapshot."""
        history = self.replace_values(table, df, "snapshot_date", [snapshot_date])
        return history.filter(f"snapshot_date = {literal(snapshot_date)}")

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        partition: str,
        keep_condition: str = "true",
    ) -> DataFrame:
        """Upsert ``df``, keeping the latest row per key by ``order_by``, and return the table.

        Incoming rows win ties. A key is deleted if its latest row fails ``keep_condition``.
        ``partition`` must be a column of bounded cardinality that is determined by the key; only
        the partitions present in ``df`` are read and rewritten. The operation is idempotent.

        Existing rows cannot be recomputed, so the merged partitions are first staged in
        ``_pending``. If a job is interrupted while committing them, the next upsert finishes the commit.
        """
        pending_store = Store(self.spark, str(self.root / "_pending"))
        staged_marker, applied_marker = (
            pending_store.path(table) / name for name in (SUCCESS_MARKER, "_APPLIED")
        )

        def merge_latest(target_df: DataFrame) -> DataFrame:
            versions = with_columns(df, _is_new="true").unionByName(
                with_columns(target_df, _is_new="false")
            )
            latest_df = deduplicate_keep_last(versions, keys, [*order_by, "_is_new"])
            return latest_df.drop("_is_new").hint("rebalance", partition)

        def commit_partitions(
            merged_df: DataFrame, affected_partitions: list
        ) -> DataFrame:
            committed_df = self.replace_values(
                table, merged_df.filter(keep_condition), partition, affected_partitions
            )
            applied_marker.create()
            return committed_df

        if not self.has(table):
            return self.replace_partitions(
                table, merge_latest(df.limit(0)).filter(keep_condition), partition
            )
        if staged_marker.exists() and not applied_marker.exists():
            uncommitted_df = pending_store.read(table)
            commit_partitions(
                uncommitted_df, _collect_partition_values(uncommitted_df, partition)
            )
        affected_partitions = _collect_partition_values(df, partition)
        existing_df = self.read_partitioned(table, df.schema, partition).filter(
            is_in(partition, affected_partitions)
        )
        merged_df = pending_store.write(table, merge_latest(existing_df))
        pending_store.path(table).mark_finished()
        return commit_partitions(merged_df, affected_partitions)

    def write_metadata(self, **entries) -> None:
        """Write the store's build metadata. Jobs call this as their final step."""
        rows = [(key, str(value)) for key, value in entries.items()]
        metadata_df = create_local_df(self.spark, rows, "key STRING, value STRING")
        self.write(METADATA_TABLE, metadata_df.coalesce(1))

    def begin_rebuild(self) -> None:
        """Invalidate the previous build metadata, so a partially rebuilt store does not look complete."""
        if self.has(METADATA_TABLE):
            self.write_metadata(rebuild_started_at=current_timestamp_str())

    def metadata(self) -> dict[str, str]:
        """Return the latest build metadata; ``built_at`` is present only if that build finished."""
        if not self.has(METADATA_TABLE):
            return {}
        return dict(self.read(METADATA_TABLE, "key STRING, value STRING").collect())


def observe_metrics(df: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics that are computed during the DataFrame's next action."""
    observation = Observation()
    metric_exprs = (f"{expr} AS {name}" for name, expr in metrics.items())
    return df.observe(observation, *columns(*metric_exprs)), observation


def _collect_partition_values(df: DataFrame, partition_col: str) -> list:
    """Collect distinct partition values. The driver holds the same list anyway to commit a write."""
    return [row[0] for row in df.select(partition_col).distinct().collect()]
