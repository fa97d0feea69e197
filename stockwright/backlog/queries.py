"""Backlog jobs and reports that run on a directory of input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.backlog import board, lines, pacing, reviews, summaries, supply, table
from stockwright.config import DEFAULT_AS_OF, SPREADSHEET_SOURCES
from stockwright.operators.frames import with_columns
from stockwright.sinks.scratch import resolve_output_store
from stockwright.sources.api_pages import get_current_pages
from stockwright.sources.landing import LandedTable
from stockwright.sources.tables import read_table, read_tables


def _read_current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_pages(read_table(spark, data_dir, "api_pages"))


def _read_current_records(spark: SparkSession, data_dir: str) -> lines.PullRecords:
    return lines.parse_pull_records(_read_current_pages(spark, data_dir))


def backlog_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload each source's open order lines from its current API pull, classified by supply status."""
    pages = read_table(spark, data_dir, "api_pages")
    backlog, _ = table.refresh_from_api(pages, resolve_output_store(spark, output))
    return with_columns(backlog, outstanding_amount=table.AMOUNT_IN_CENTS).drop(
        "branch_name",
        "buyer_name",
        "vendor_no",
        "vendor_name",
        "pull_date",
        "origin",
        "refreshed_at",
    )


def backlog_csv_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload each source's open order lines from its latest spreadsheet export."""
    landing = LandedTable(read_table(spark, data_dir, "export_rows"))
    backlog = table.import_spreadsheets(landing, resolve_output_store(spark, output))
    return backlog.drop("customer_name", "pull_date", "origin", "refreshed_at")


def backlog_all_sources(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the full backlog from the API, falling back to spreadsheets for sources without a pull."""
    pages, export_rows = read_tables(spark, data_dir, "api_pages", "export_rows")
    store = resolve_output_store(spark, output)
    _, pulls = table.refresh_from_api(pages, store)
    backlog = table.import_spreadsheets(LandedTable(export_rows), store, skip=pulls)
    return backlog.drop("origin", "refreshed_at")


def backlog_review_board(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    spreadsheet_sources: Sequence[str] = SPREADSHEET_SOURCES,
    output: str | None = None,
) -> DataFrame:
    """Build the open order review grid for all sources, with buyers, vendors and the month-end projection."""
    pages, export_rows, edits, settings = read_tables(
        spark, data_dir, "api_pages", "export_rows", "planner_edits", "app_settings"
    )
    landing = LandedTable(export_rows)
    store = resolve_output_store(spark, output)
    return board.refresh_review_board(
        pages, landing, edits, settings, store, as_of, spreadsheet_sources
    )


def supply_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items and locations with an open purchase, assembly or production order."""
    return supply.aggregate_supply_keys(_read_current_records(spark, data_dir).supply)


def backlog_order_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize each open sales order: amounts by supply status, ship dates and budget group."""
    records = _read_current_records(spark, data_dir)
    settings = read_table(spark, data_dir, "app_settings")
    backlog = lines.classify_open_lines(records)
    return summaries.build_order_summary(
        backlog, lines.get_order_headers(records), settings, as_of
    )


def backlog_by_budget_group(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate the open and overdue backlog by budget group and supply status."""
    backlog = lines.classify_open_lines(_read_current_records(spark, data_dir))
    return summaries.aggregate_by_budget_group(
        backlog, read_table(spark, data_dir, "app_settings"), as_of
    )


def backlog_shortage(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the shortage quantity and the next purchase order due per item and location."""
    pages = _read_current_pages(spark, data_dir)
    backlog = lines.get_open_lines(lines.parse_pull_records(pages))
    return summaries.compute_shortages(backlog, supply.get_open_purchases(pages), as_of)


def backlog_purchase_due_dates(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return PO due dates and the at-risk amount for each sales order awaiting purchases."""
    pages = _read_current_pages(spark, data_dir)
    backlog = lines.classify_open_lines(lines.parse_pull_records(pages))
    return summaries.compute_purchase_due_dates(
        backlog, supply.get_open_purchases(pages), as_of
    )


def _read_reviewed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = reviews.compute_order_amounts(
        lines.get_open_lines(_read_current_records(spark, data_dir))
    )
    return reviews.with_latest_review(
        orders, read_table(spark, data_dir, "planner_edits")
    )


def order_review_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current open orders, each with its latest review."""
    return _read_reviewed_orders(spark, data_dir).drop("location_code")


def order_review_priority(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank all open orders by review priority and list the reasons."""
    orders = summaries.compute_order_totals(
        lines.classify_open_lines(_read_current_records(spark, data_dir)), as_of
    )
    return reviews.build_review_queue(
        orders, read_table(spark, data_dir, "planner_edits"), as_of
    )


def review_change_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the order review audit trail with the user, old value and new value of each field change.

    The table is rebuilt rather than appended to, because a late-arriving edit changes the next edit's diff.
    """
    audit = reviews.build_change_audit(read_table(spark, data_dir, "planner_edits"))
    return resolve_output_store(spark, output).write("review_audit", audit)


def invoiced_sales_pace(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute daily sales, month-to-date sales and run rate per budget group from the ledger."""
    return pacing.compute_sales_run_rate(
        *read_tables(spark, data_dir, "value_entries", "app_settings"), as_of
    )


def daily_invoiced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily invoiced amounts per budget group from manually entered month-to-date totals."""
    return pacing.compute_daily_invoiced(read_table(spark, data_dir, "app_settings"))


def month_end_projection(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Snapshot each budget group's month-end projection; a rerun overwrites only that day's snapshot."""
    settings = read_table(spark, data_dir, "app_settings")
    projection_snapshot = pacing.compute_month_end_projection(
        _read_reviewed_orders(spark, data_dir), settings, as_of
    )
    return resolve_output_store(spark, output).write_snapshot(
        board.PROJECTION_TABLE, projection_snapshot, as_of
    )
