"""Batch job entry points. Each reads a folder of input tables and returns a summary of its output.

Jobs write under ``output``, or to a new folder if it is omitted.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.config import COMPANIES, DEFAULT_AS_OF, LEDGER_YEARS
from stockwright.functions import dates
from stockwright.functions.sql import literal
from stockwright.loading.feeds import HISTORY_FEEDS, ITEMS
from stockwright.operators.frames import create_local_df, aggregate_by
from stockwright.plans import (
    analysis,
    api_export,
    api_refresh,
    erp_export,
    refresh,
    rollup,
    stores,
)
from stockwright.sinks.scratch import resolve_output_store
from stockwright.sinks.store import Store
from stockwright.sources.erp import ParquetErp
from stockwright.sources.landing import LandedTable
from stockwright.sources.tables import read_table, read_tables


def erp_extract_all(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    feeds: Sequence[str] = erp_export.ERP_FEEDS,
    companies: Sequence[str] = COMPANIES.all,
    years: int = LEDGER_YEARS,
    output: str | None = None,
) -> DataFrame:
    """Export each company's feeds as dated CSV files and count the records read back from each."""
    output_dir = resolve_output_store(spark, output).root
    source = ParquetErp(spark, data_dir)
    results = erp_export.export_feeds(
        source, str(output_dir), as_of, feeds, companies, years
    )
    return erp_export.export_report(output_dir, results)


def api_extract(
    spark: SparkSession,
    data_dir: str,
    endpoints: Sequence[str] = tuple(api_export.API_FEEDS),
    since: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export the landed API pulls as CSV feeds. Incomplete pulls are not published."""
    pages = read_table(spark, data_dir, "api_pages")
    if since:
        pages = pages.filter(f"pull_date >= {literal(since)}")
    return api_export.export_pages(
        pages, str(resolve_output_store(spark, output).root), endpoints
    )


def build_live(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the live store from the latest exports; report rows read, rejected and stored per feed."""
    landing = LandedTable(read_table(spark, data_dir, "export_rows"))
    return stores.build_live(landing, resolve_output_store(spark, output)).live_account(
        spark, COMPANIES.live
    )


def api_store_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the live company's API pulls and rebuild its store from them and the landed exports."""
    pages, export_rows = read_tables(spark, data_dir, "api_pages", "export_rows")
    root = resolve_output_store(spark, output).root
    live_store = stores.Warehouse(spark, str(root)).live
    return api_refresh.refresh_from_pages(
        pages, LandedTable(export_rows), str(root / "exports"), live_store
    )


def build_historical(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the history store from legacy exports; report rows read, rejected and added per file."""
    landing = LandedTable(read_table(spark, data_dir, "export_rows"))
    report = stores.build_history(landing, resolve_output_store(spark, output))
    item_counts_df = aggregate_by(
        report.tables[ITEMS.name], ["company"], items="count(*)"
    )
    new_item_counts = dict(item_counts_df.collect())
    rows = []
    for company in COMPANIES.legacy:
        for feed in HISTORY_FEEDS:
            audit = report.file(feed, company)
            rows_added = (
                new_item_counts.get(company, 0)
                if feed is ITEMS
                else audit.rows_inserted
            )
            counts = (audit.row_count, audit.rows_rejected, rows_added)
            rows.append((company, feed.name, audit.file_name, *counts))
    schema = """company STRING, feed STRING, file_name STRING, rows_read BIGINT,
        rows_rejected BIGINT, rows_added BIGINT"""
    return create_local_df(spark, rows, schema)


def merge_live_and_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and merge both stores; report the live, history and combined row counts per table."""
    landing = LandedTable(read_table(spark, data_dir, "export_rows"))
    warehouse = stores.Warehouse(spark, str(resolve_output_store(spark, output).root))
    row_counts = stores.build(landing, warehouse, "full")
    rows = []
    for feed, merged_count in row_counts["combined"].items():
        live_count = row_counts["live"][feed]
        history_count = row_counts["history"].get(feed, 0)
        rows.append(
            (
                feed,
                live_count,
                history_count,
                merged_count,
                live_count + history_count - merged_count,
            )
        )
    schema = """feed STRING, live_rows BIGINT, history_rows BIGINT, merged_rows BIGINT,
        history_ignored BIGINT"""
    return create_local_df(spark, rows, schema)


def first_time_setup(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Build the combined store from the ERP tables; report each feed's row count and control total."""
    root = resolve_output_store(spark, output).root
    warehouse = stores.Warehouse(spark, str(root))
    refresh.run_initial_load(
        ParquetErp(spark, data_dir), str(root / "exports"), warehouse, as_of
    )
    return refresh.compute_control_totals(warehouse.combined)


def store_spend_reconciliation(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    period: str = "rolling_12m",
    output: str | None = None,
) -> DataFrame:
    """Build the combined store from the CSV exports, and reconcile vendor spend on its tables."""
    date_range = dates.period(period, as_of)
    warehouse = stores.Warehouse(spark, str(resolve_output_store(spark, output).root))
    stores.build(
        LandedTable(read_table(spark, data_dir, "export_rows")), warehouse, "full"
    )
    return analysis.reconcile_spend(warehouse.combined, date_range)


def historical_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up the legacy ledgers to monthly demand and value; report the compression per table."""
    return rollup.roll_up_history(
        Store(spark, data_dir), resolve_output_store(spark, output)
    )
