"""Streaming job that updates the import audit as CSV export records arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockwright.loading.audit import AUDIT_SCHEMA
from stockwright.loading.feeds import LIVE_FEEDS
from stockwright.loading.records import validate_records
from stockwright.operators.frames import with_columns, project, aggregate_by
from stockwright.sinks.store import Store
from stockwright.sources.csv_records import Layouts
from stockwright.sources.snapshots import parse_file_names, feed_name_expr
from stockwright.streaming.runner import read_result, start

AUDIT_TABLE = "landed_export_audit"
BATCH_COUNTS_TABLE = "landed_export_counts"

_FILE_KEY = ["folder", "file_name"]


def write_audit(store: Store, records: DataFrame, batch_id: int) -> None:
    """Update the audit table. Counts are partitioned by ``batch_id``, so replays are idempotent."""
    validated = validate_records(
        with_columns(records, feed=feed_name_expr("file_name")),
        Layouts.of(records),
        LIVE_FEEDS,
    )
    batch_counts = aggregate_by(
        validated,
        _FILE_KEY,
        records="count(*)",
        rejected="count(reason)",
        batch_id=f"{batch_id}L",
    )
    all_counts = store.replace_partitions(BATCH_COUNTS_TABLE, batch_counts, "batch_id")
    file_totals = aggregate_by(
        all_counts, _FILE_KEY, row_count="sum(records)", rows_rejected="sum(rejected)"
    )
    audit = project(
        parse_file_names(file_totals).filter("stamp IS NOT NULL"),
        """folder, file_name, feed AS import_type, company, stamp AS batch_date, row_count,
        row_count - rows_rejected AS rows_inserted, rows_rejected""",
    )
    store.write(AUDIT_TABLE, audit)


def watch_exports(
    export_rows: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains read, accepted and rejected row counts for each loadable file."""
    return start(AUDIT_TABLE, export_rows, store, write_audit, every)


def read_audit(store: Store) -> DataFrame:
    return read_result(store, AUDIT_TABLE, AUDIT_SCHEMA)
