"""End-to-end loads from the ERP to the combined store: initial full load and daily live refresh."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from stockwright.config import COMPANIES, Companies
from stockwright.functions.dates import format_year_month, month_index
from stockwright.functions.sql import as_decimal, decimal_sum, total
from stockwright.loading import feeds
from stockwright.loading.feeds import HISTORY_FEEDS, Feed
from stockwright.operators.frames import project, union_by_name, aggregate_by
from stockwright.plans.erp_export import export_feeds
from stockwright.plans.stores import Warehouse, build
from stockwright.session import run_concurrently
from stockwright.sinks.store import Store
from stockwright.sources.erp import ErpSource
from stockwright.sources.landing import ExportFolders

LIVE_ONLY_FEEDS = (feeds.PURCHASE_ORDERS, feeds.STOCK, feeds.LOCATIONS)
DAILY_FEEDS = (*HISTORY_FEEDS, *LIVE_ONLY_FEEDS)

# Per feed, the column whose sum is reconciled with the ERP to verify that a load is complete.
CONTROL_COLUMNS = {
    feeds.ITEM_LEDGER.name: "quantity",
    feeds.VALUE_ENTRIES.name: "cost_amount_actual",
    feeds.PURCHASE_ORDERS.name: "outstanding_quantity",
}


def _export_or_raise(
    source: ErpSource,
    exports: str,
    as_of: date,
    live: str,
    wanted: tuple[Feed, ...],
    companies: Sequence[str],
) -> None:
    """Export the feeds and raise on any failure, so a stale file is not loaded as current data."""
    results = export_feeds(
        source, exports, as_of, feeds.names(wanted), companies, live=live
    )
    if errors := {result.file_name: result.error for result in results if result.error}:
        raise RuntimeError(f"Stopped before loading, because exports failed: {errors}")


def run_initial_load(
    source: ErpSource,
    exports: str,
    warehouse: Warehouse,
    as_of: date,
    companies: Companies = COMPANIES,
) -> None:
    """Export all companies, build the history and live stores from the exports, and merge them."""
    export = partial(_export_or_raise, source, exports, as_of, companies.live)
    run_concurrently(
        source.spark,
        [
            partial(export, HISTORY_FEEDS, companies.all),
            partial(export, LIVE_ONLY_FEEDS, [companies.live]),
        ],
    )
    build(ExportFolders(source.spark, exports), warehouse, "full", companies)


def refresh(
    source: ErpSource,
    exports: str,
    warehouse: Warehouse,
    as_of: date,
    companies: Companies = COMPANIES,
) -> None:
    """Export the live company's daily feeds, rebuild its store and merge it with the history store.

    Other feeds are loaded from their latest existing export. The history store is not modified.
    """
    _export_or_raise(
        source, exports, as_of, companies.live, DAILY_FEEDS, [companies.live]
    )
    build(ExportFolders(source.spark, exports), warehouse, "live", companies)


def compute_control_totals(store: Store) -> DataFrame:
    """Return each daily feed's row count and the sum of its control column, if it has one."""

    def compute_feed_totals(feed: Feed) -> DataFrame:
        column = CONTROL_COLUMNS.get(feed.name)
        total_expr = f"coalesce({decimal_sum(column)}, 0)" if column else "NULL"
        return project(
            store.read(feed.table, f"{column} DOUBLE" if column else "item_no STRING"),
            f"'{feed.name}' AS feed, count(*) AS row_count, double({total_expr}) AS control_total",
        )

    return union_by_name(map(compute_feed_totals, DAILY_FEEDS))


def compute_monthly_control_totals(store: Store) -> DataFrame:
    """Return row counts and control totals per ledger, company and month for ERP reconciliation."""

    def read_entries(feed: Feed) -> DataFrame:
        column = CONTROL_COLUMNS[feed.name]
        return project(
            store.read(
                feed.table, f"company_source STRING, posting_date DATE, {column} DOUBLE"
            ),
            f"'{feed.name}' AS feed, company_source AS company, posting_date, {column} AS control",
        )

    monthly_totals = aggregate_by(
        union_by_name(map(read_entries, feeds.LEDGER_FEEDS)),
        ["feed", "company", f"{month_index('posting_date')} AS month"],
        row_count="count(*)",
        total=total(as_decimal("control")),
    )
    return project(
        monthly_totals,
        f"feed, company, {format_year_month('month')} AS year_month, row_count, total",
    )
