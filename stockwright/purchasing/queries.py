"""Purchasing reports that run against a directory of input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.config import DEFAULT_AS_OF
from stockwright.extracts import purchase_documents as documents
from stockwright.functions import dates
from stockwright.loading.enrichment import write_with_location_coverage
from stockwright.purchasing import crosschecks, delivery, kpis, lateness, spend
from stockwright.sinks.scratch import resolve_output_store
from stockwright.sources.tables import PURCHASE_DOCUMENTS, read_table, read_tables


def _read_timed_receipts(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return documents.get_receipts_with_plausible_lead_time(
        *read_tables(spark, data_dir, *PURCHASE_DOCUMENTS), as_of
    )


def spend_diagnosis(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    period: str = "ytd",
    vendors: Sequence[str] = (),
) -> DataFrame:
    """Report how much receipts overstate spend for the given vendors, or the top 20 by default."""
    date_range = dates.period(period, as_of)
    headers, lines, value_entries = read_tables(
        spark, data_dir, *PURCHASE_DOCUMENTS, "value_entries"
    )
    lead_times = documents.observed_lead_times(headers, lines, as_of)
    if vendors:
        return spend.diagnose_vendors(lead_times, value_entries, [date_range], vendors)
    return spend.diagnose_top_vendors(lead_times, value_entries, date_range)


def spend_selected_vendors(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    vendors: Sequence[str] = (),
) -> DataFrame:
    """Return display-ready spend diagnostics for the given vendors in all four standard periods."""
    if not vendors:
        raise ValueError("Name at least one vendor")
    headers, lines, value_entries = read_tables(
        spark, data_dir, *PURCHASE_DOCUMENTS, "value_entries"
    )
    periods = [dates.period(name, as_of) for name in dates.PERIOD_NAMES]
    lead_times = documents.observed_lead_times(headers, lines, as_of)
    return spend.diagnose_vendors(lead_times, value_entries, periods, vendors)


def vendor_spend_four_ways(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    period: str = "rolling_12m",
) -> DataFrame:
    """Compare vendor spend from raw receipts, deduplicated receipts, the ledger and open orders."""
    headers, lines, value_entries = read_tables(
        spark, data_dir, *PURCHASE_DOCUMENTS, "value_entries"
    )
    return spend.reconcile_spend(
        documents.observed_lead_times(headers, lines, as_of),
        value_entries,
        documents.open_order_lines(headers, lines, as_of),
        dates.period(period, as_of),
    )


def ledger_value_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile vendor spend in the value ledger with the spend on the vendor's stock movements."""
    movements, value_entries = read_tables(
        spark, data_dir, "item_ledger", "value_entries"
    )
    return crosschecks.reconcile_values_with_movements(movements, value_entries)


def vendor_invoice_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile monthly vendor invoices with costs posted to inventory, and report overdue amounts."""
    payables, value_entries = read_tables(
        spark, data_dir, "vendor_ledger", "value_entries"
    )
    return crosschecks.reconcile_invoices_with_purchases(payables, value_entries, as_of)


def receipt_location_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Backfill each received item's location from the item ledger and log the coverage."""
    receipt_locations = delivery.receipt_locations(
        _read_timed_receipts(spark, data_dir, as_of),
        read_table(spark, data_dir, "item_ledger"),
    )
    return write_with_location_coverage(
        resolve_output_store(spark, output), "receipt_locations", receipt_locations
    )


def order_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each purchase order's latest archived version."""
    headers, lines = read_tables(spark, data_dir, *PURCHASE_DOCUMENTS)
    return delivery.compute_fill_rates(
        headers, lines, documents.get_receipt_lines(headers, lines)
    )


def supplier_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the scorecard of on-time delivery, fill rate and returns by vendor, location and month."""
    headers, lines, ledger = read_tables(
        spark, data_dir, *PURCHASE_DOCUMENTS, "item_ledger"
    )
    store = resolve_output_store(spark, output)
    with store.staging() as staging:
        receipt_lines = staging.write(
            "received", documents.get_receipt_lines(headers, lines)
        )
        scorecard = delivery.build_scorecard(
            documents.match_receipts_to_orders(receipt_lines, headers, as_of).filter(
                documents.IS_PLAUSIBLE_LEAD_TIME
            ),
            delivery.compute_fill_rates(headers, lines, receipt_lines),
            documents.returned_lines(headers, lines, as_of),
            ledger,
        )
        return store.write_stamped("supplier_scorecard", scorecard)


def vendor_lead_time_gap(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare observed lead times with promised and quoted lead times, per item and vendor."""
    return delivery.compute_lead_time_gaps(
        _read_timed_receipts(spark, data_dir, as_of),
        read_table(spark, data_dir, "item_master"),
    )


def lead_time_percentiles(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the median, 90th and 95th percentile of each vendor's lead time."""
    return delivery.compute_lead_time_percentiles(
        _read_timed_receipts(spark, data_dir, as_of)
    )


def kpi_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write the daily purchasing KPIs to the history table; a rerun overwrites only that date."""
    headers, lines, settings = read_tables(
        spark, data_dir, *PURCHASE_DOCUMENTS, "app_settings"
    )
    daily_kpis = kpis.compute_daily_kpis(
        documents.open_order_lines(headers, lines, as_of), settings, as_of
    )
    return resolve_output_store(spark, output).write_snapshot(
        "kpi_history", daily_kpis, as_of
    )


def late_receipt_model(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score deliveries in the ``as_of`` year with a lateness model trained on earlier years."""
    headers, lines = read_tables(spark, data_dir, *PURCHASE_DOCUMENTS)
    receipts = documents.match_receipts_to_orders(
        documents.get_receipt_lines(headers, lines), headers, as_of
    )
    return lateness.backtest(receipts, date(as_of.year, 1, 1))


def open_order_late_risk(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate the late probability of outstanding purchase order lines to prioritize follow-up."""
    headers, lines = read_tables(spark, data_dir, *PURCHASE_DOCUMENTS)
    receipts = documents.match_receipts_to_orders(
        documents.get_receipt_lines(headers, lines), headers, as_of
    )
    return lateness.score_open_orders(
        receipts, documents.open_order_lines(headers, lines, as_of), as_of
    )
