"""Quarantine rejected records and write a per-file import audit."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation

from stockwright.functions.sql import choose, literal, is_in
from stockwright.loading.feeds import LIVE_FEEDS, NOT_PURCHASE
from stockwright.loading.records import validate_records
from stockwright.operators.frames import with_columns, create_local_df, project
from stockwright.sinks.store import Store, observe_metrics
from stockwright.sources.csv_records import Layouts
from stockwright.sources.landing import Export, LandedTable, Landing

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantine"
QUARANTINE_SCHEMA = """folder STRING, file_name STRING, row_no BIGINT, company STRING, feed STRING,
    reason STRING, record STRING"""
AUDIT_TABLE = "import_audit"
AUDIT_SCHEMA = """folder STRING, file_name STRING, import_type STRING, company STRING,
    batch_date DATE, row_count BIGINT, rows_inserted BIGINT, rows_rejected BIGINT"""


class FileAudit(NamedTuple):
    folder: str
    file_name: str
    import_type: str
    company: str
    batch_date: date
    row_count: int
    rows_inserted: int
    rows_rejected: int


def quarantine_rejects(
    landing: Landing,
    exports: Sequence[Export],
    store: Store,
    keep_non_purchases: bool = False,
) -> list[FileAudit]:
    """Overwrite the quarantine and import audit tables, and return the audit records.

    Three in four value entries are rejected only because they are not purchases. They need no
    correction, so they are always counted but quarantined only if ``keep_non_purchases`` is set.
    """
    validated_df, observation = _validate_exports(landing, exports, keep_non_purchases)
    _write_quarantine(store, validated_df)
    return _write_audit(store, exports, observation.get)


class ValidatedExports:
    """Exports read, validated and written to a table in ``staging`` in a single pass.

    Only accepted records are split into fields, at load time. A header shared by all records of an
    export is not stored on each row.
    """

    def __init__(self, landing: Landing, exports: Sequence[Export], staging: Store):
        validated_df, observation = _validate_exports(
            landing, exports, keep_non_purchases=False
        )
        headers = {
            export.file_name: export.header
            for export in exports
            if export.header is not None
        }
        validated_df = with_columns(
            validated_df, header=f"if({is_in('file_name', headers)}, NULL, header)"
        )
        self._records = staging.write("records", validated_df)
        self._exports = exports
        self._counts = observation.get
        accepted_df = self._records.filter("reason IS NULL")
        accepted_df = with_columns(
            accepted_df, header=choose("file_name", headers, "header")
        )
        self.accepted = LandedTable(
            project(accepted_df, "folder, file_name, row_no, header, record")
        )

    def quarantine_rejects(self, store: Store) -> list[FileAudit]:
        """Like :func:`quarantine_rejects`, without reading the exports again."""
        _write_quarantine(store, self._records)
        return _write_audit(store, self._exports, self._counts)


def _validate_exports(
    landing: Landing, exports: Sequence[Export], keep_non_purchases: bool
) -> tuple[DataFrame, Observation]:
    """Return accepted records and rejects to quarantine, with a ``reason`` column and row counts.

    The counts are observed while the DataFrame is written. Spark counts each task once, even if it
    is retried.
    """
    present_feeds = [
        feed for feed in LIVE_FEEDS if any(e.feed == feed.name for e in exports)
    ]
    layouts = Layouts(export.header for export in exports)
    output_filter = (
        "true" if keep_non_purchases else f"reason IS DISTINCT FROM '{NOT_PURCHASE}'"
    )
    validated_df = project(
        validate_records(
            landing.records(exports), layouts, present_feeds or LIVE_FEEDS
        ),
        "folder, file_name, row_no, company, feed, reason, record, header",
    )
    metric_exprs = {
        name: f"array({', '.join(_file_count_expr(export, value_expr) for export in exports)})"
        for name, value_expr in (("read", "1"), ("rejected", "reason"))
    }
    observed_df, observation = observe_metrics(validated_df, **metric_exprs)
    return observed_df.filter(output_filter), observation


def _write_quarantine(store: Store, validated_df: DataFrame) -> None:
    rejected_df = validated_df.filter("reason IS NOT NULL AND record IS NOT NULL")
    store.write(QUARANTINE_TABLE, rejected_df.drop("header"))


def _write_audit(
    store: Store, exports: Sequence[Export], counts: dict
) -> list[FileAudit]:
    audits = [
        FileAudit(
            e.folder,
            e.file_name,
            e.feed,
            e.company,
            e.stamp,
            total,
            total - rejected,
            rejected,
        )
        for e, total, rejected in zip(
            exports, counts["read"], counts["rejected"], strict=True
        )
    ]
    for audit in audits:
        log.info("%s: %d accepted, %d rejected", audit.file_name, *audit[-2:])
    audit_df = create_local_df(store.spark, audits, AUDIT_SCHEMA).coalesce(1)
    store.write(
        AUDIT_TABLE, audit_df.selectExpr("*", "current_timestamp() AS imported_at")
    )
    return audits


def _file_count_expr(export: Export, value_expr: str) -> str:
    return f"count(if(file_name = {literal(export.file_name)}, {value_expr}, NULL))"
