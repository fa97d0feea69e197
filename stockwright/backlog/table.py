"""The persisted backlog table, refreshed with a full overwrite per source."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stockwright.backlog.lines import (
    SPREADSHEET_FEED,
    build_api_lines,
    parse_pull_records,
    build_spreadsheet_lines,
)
from stockwright.operators.frames import with_columns, iter_batches, create_local_df
from stockwright.operators.joins import semi_join
from stockwright.session import run_concurrently
from stockwright.sinks.store import Store
from stockwright.sources.api_pages import PULL_SCHEMA, get_current_pulls, parse_pages
from stockwright.sources.landing import Landing

log = logging.getLogger(__name__)

BACKLOG_TABLE = "backlog"
BACKLOG_SCHEMA = """
    source_system STRING, document_no STRING, line_no INT, customer_no STRING, customer_name STRING,
    location_code STRING, branch_name STRING, salesperson STRING, buyer_name STRING,
    vendor_no STRING, vendor_name STRING, item_no STRING, description STRING, quantity DOUBLE,
    outstanding_quantity DOUBLE, uom STRING, outstanding_amount DOUBLE, shipment_date DATE,
    order_date DATE, qty_on_hand DOUBLE, status STRING, is_drop_ship BOOLEAN, pull_date DATE,
    origin STRING, refreshed_at TIMESTAMP"""

# Spreadsheet amounts can have any precision, so they are stored as doubles. Cent values round-trip exactly.
AMOUNT_IN_CENTS = "CAST(outstanding_amount AS DECIMAL(15, 2))"


def replace_sources(
    store: Store, lines: DataFrame, sources: Iterable[str]
) -> DataFrame:
    """Overwrite all backlog rows for ``sources`` with ``lines`` and return the table."""
    timestamped_lines = with_columns(lines, refreshed_at="current_timestamp()")
    conformed_lines = timestamped_lines.to(StructType.fromDDL(BACKLOG_SCHEMA))
    return store.replace_values(
        BACKLOG_TABLE, conformed_lines, "source_system", sources
    )


def refresh_from_api(pages: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
    """Overwrite the lines of each source with a complete API pull; return the table and those pulls.

    A source with incomplete sales lines keeps its existing rows. Unreadable header pages only
    leave some lines without a salesperson and order date, so they are counted and skipped.
    """
    log.info("Backlog refresh started")
    pulls = get_current_pulls(pages, "sales_lines")
    for batch in iter_batches(pulls):
        sources = sorted(pull.source_system for pull in batch)
        current_pages = semi_join(
            pages, create_local_df(store.spark, batch, PULL_SCHEMA)
        )
        unreadable_headers = parse_pages(
            current_pages.filter("endpoint = 'sales_orders'")
        ).filter("records IS NULL")
        try:
            backlog, skipped_count = run_concurrently(
                store.spark,
                [
                    partial(
                        replace_sources,
                        store,
                        build_api_lines(parse_pull_records(current_pages)),
                        sources,
                    ),
                    unreadable_headers.select("page_id").distinct().count,
                ],
            )
        except Exception:
            log.exception("Backlog refresh failed")
            raise
        log.info(
            "Backlog refreshed for %s; %d unreadable header pages skipped",
            sources,
            skipped_count,
        )
    return backlog, pulls


def import_spreadsheets(
    landing: Landing,
    store: Store,
    skip: DataFrame | None = None,
    in_cents: bool = False,
) -> DataFrame:
    """Overwrite the lines of each source that has a spreadsheet export and return the table.

    Sources in the ``source_system`` column of ``skip`` are left unchanged. Amounts are stored as
    received, or rounded to two decimal places if ``in_cents`` is set.
    """
    latest_exports = landing.candidates([SPREADSHEET_FEED], newest=1)
    if skip is not None:
        latest_exports = latest_exports.join(
            skip.selectExpr("source_system AS company"), "company", "left_anti"
        )
    for exports in landing.batches(latest_exports):
        sources = [export.company for export in exports]
        lines = build_spreadsheet_lines(landing, exports)
        if in_cents:
            lines = with_columns(
                lines, outstanding_amount="round(outstanding_amount, 2)"
            )
        backlog = replace_sources(store, lines, sources)
        log.info("Backlog imported from spreadsheets for %s", sources)
    return backlog
